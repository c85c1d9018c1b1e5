"""Near copies by shared shingles against brute force, with groups in one task and in several."""

from __future__ import annotations

import random
import re

import numpy as np

from cardlake.llm import shingle_copies

ODD = [None, "", " \t", "one", "ONE", "one two", "one\ttwo", "one two three four five", "five four three two one", "é É", "word " * 40_000]


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    name = [k for k, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and name[i] != name[j] and 100 * len(a & b) >= percent * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
                    changed = True
    return {k: (len(s), n, k == n) for (k, _), s, n in zip(rows, sets, name)}


def made_up_copies(rng, groups, copies, words=80):
    """Texts with copies in which some words differ, and copies of copies."""
    texts = []
    for _ in range(groups):
        family = [[str(rng.randrange(10**6)) for _ in range(words)]]
        for _ in range(copies):
            text = list(rng.choice(family))
            for _ in range(rng.randrange(4)):
                text[rng.randrange(words)] = str(rng.randrange(10**6))
            family.append(text)
        texts += [" ".join(t) for t in family]
    return texts


def found(frame, **settings):
    rows = shingle_copies.near_copies(frame, **settings).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def test_near_copies_equal_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    texts = ODD + made_up_copies(rng, 25, 9)
    rows = [(i * 17 % 1009, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, print string, node string").repartition(5)
    want = brute_force(rows, 5, 85)
    assert len({n for _, n, _ in want.values()}) < len(want) - 50
    assert found(frame) == want
    monkeypatch.setattr(shingle_copies, "BLOCK", 200)  # most groups now take several tasks
    assert found(frame) == want


def test_rows_without_a_key_or_with_the_same_one(spark):
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (7, text + " more"), (5, "something else"), (5, text), (None, "alone"), (None, "alone"), (None, None), (9, None)]
    got = shingle_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 56, 5, False), (7, 57, 5, False), (5, 1, 5, True), (5, 56, 5, True), (None, 1, None, True), (None, 1, None, True), (None, 0, None, True), (9, 0, 9, True)], key=str)


def test_no_rows(spark):
    assert shingle_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_links_of_a_group_equal_brute_force():
    rng = np.random.default_rng(3)
    for n, kinds, percent in ((1, 5, 85), (60, 30, 85), (200, 22, 70), (150, 400, 60)):
        sets = [set(rng.choice(kinds, rng.integers(1, min(kinds, 21)), replace=False).tolist()) for _ in range(n)]
        near = np.array([[100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets])
        want = np.arange(n)
        for _ in range(n):
            want = np.where(near, want[None, :], n).min(axis=1)
        got = shingle_copies.link(np.array([x for s in sets for x in s]), np.array([len(s) for s in sets]), percent)
        assert (got == want).all()
