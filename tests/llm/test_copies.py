"""Exact and near copies against brute force, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from cardlake.llm import simhash
from cardlake.llm.exact_dedup import exact_copies
from cardlake.llm.simhash import near_copies

ODD = [None, "", " ", "  \t", "one", "one two", "one  two", "one\ttwo", " one two", "ONE two three", "one two three",
       " ", "é è", "x " * 3000, "x  " * 3000]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ODD + [rng.choice(["same text", "same\ntext", "another", f"only {i}"]) for i in range(300)]
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, "same text", "y")] + [(5000, "twice", "a")] * 2
    rng.shuffle(rows)
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)).collect()
    groups = {}
    for k, t, _ in rows:
        groups.setdefault(hashlib.sha256(plain(t).encode()).hexdigest(), []).append(k)
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min((k for k in group if k is not None), default=None), len(group))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


def test_exact_copies_of_an_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def slow_simhash(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition():
    rng = random.Random(4)
    for text in ODD + [" ".join(rng.choice("ab Cd éF g".split()) for _ in range(rng.randrange(40))) for _ in range(60)]:
        assert simhash.simhash((text or "").encode(), 3) % 2**64 == slow_simhash(text, 3)


def test_linked_values_equal_brute_force():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = list(seeds)
    for _ in range(400):  # walks of single bit flips, so that groups are longer than the radius
        values.append(values[rng.integers(len(values))] ^ np.uint64(1 << int(rng.integers(64))))
    values = np.unique(np.array(values, np.uint64))
    for radius in (0, 1, 2, 3, 5):
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        want = np.arange(len(values))
        while True:
            new = np.where(near, want[None, :], len(values)).min(axis=1)
            if (new == want).all():
                break
            want = new
        assert (simhash.link(values, radius) == want).all()


def test_near_copies_equal_brute_force_also_when_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)  # every larger group is split again, over its other bits
    rng = random.Random(6)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(30)]
    texts = ODD + base + [t.replace(" a b", " b a", 1) + rng.choice(["", " z"]) for t in base for _ in range(6)]
    rows = [(i * 11 % 1013, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {k: slow_simhash(t, 3) for k, t in rows}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == prints
    left, want = set(prints), {}
    while left:
        first = min(left)
        reached, group = [first], {first}
        while reached:
            a = reached.pop()
            new = {b for b in left - group if (prints[a] ^ prints[b]).bit_count() <= 2}
            group |= new
            reached += new
        want |= dict.fromkeys(group, first)
        left -= group
    assert {k: r.component_id for k, r in found.items()} == want


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
