"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cardlake.llm import passages


def brute_force(rows, size):
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                covered[i:i + size] = [True] * size
            seen.add(window)
        found[key] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    return found


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "_CHUNK", 500)
    rng = random.Random(14)
    passage = [rng.choices("abcdefgh", k=rng.randint(4, 40)) for _ in range(12)]
    rows = [(i * 7 % 1009, rng.choice([" ", "\n", " \t "]).join(w for _ in range(rng.randrange(6)) for w in rng.choice(passage + [[f"w{i}"]])))
            for i in range(300)]
    rows += [(2001, None), (2002, ""), (2003, "x " * 500), (-5, "é " * 9 + "b"), (2004, "é " * 9 + "b"), (2005, "é " * 9 + "B")]
    for size in (1, 5, 20):
        docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(3)
        found = docs.select("doc_id", passages.without_repeats(docs, size).alias("f")).collect()
        assert {r.doc_id: (r.f.n_words, r.f.n_removed, r.f.kept) for r in found} == brute_force(rows, size)
        assert all(sum(b - a for a, b in r.f.spans) == r.f.n_removed for r in found)


def test_different_texts_under_one_id_do_not_share_their_repeats(spark):
    texts = ["a b c d", "v w x y z", "a b c d e f g", "h i j"]
    docs = spark.createDataFrame([(1, texts[0]), *[(2, t) for t in texts[1:]], (3, texts[1])], "doc_id long, text string").repartition(2)
    found = docs.select("doc_id", "text", passages.without_repeats(docs, 3).alias("f")).collect()
    assert {(r.doc_id, r.text): r.f.kept for r in found} == {(1, texts[0]): texts[0], (2, texts[1]): texts[1], (2, texts[2]): "e f g",
                                                             (2, texts[3]): texts[3], (3, texts[1]): ""}


def test_a_very_long_text_is_searched_whole(spark):
    words = [f"w{i}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[-25:])), (3, " ".join(words[:10]))], "doc_id long, text string")
    found = docs.select("doc_id", passages.without_repeats(docs, 20).alias("f")).collect()
    assert {r.doc_id: (r.f.n_words, r.f.n_removed) for r in found} == {1: (300_000, 0), 2: (25, 25), 3: (10, 0)}


def test_window_hashes_tell_orders_apart():
    words = passages.word_hashes([b"a", b"b"] * 30 + [b"b", b"a"])
    for size in (1, 2, 3, 20, 61):
        hashes = passages.window_hashes(words, size)
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        assert len(np.unique(hashes)) == len(set(windows)) and len(hashes) == len(windows)


def test_ids_that_are_missing_or_repeated_and_an_empty_table(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", passages.without_repeats(docs, 3).alias("f")).collect()
    assert {(r.doc_id, r.f.n_removed) for r in found} == {(None, 4), (1, 0)}
    none = docs.limit(0)
    assert none.select(passages.without_repeats(none, 3)).collect() == []


def handed_on(texts, size, bits):
    """What one task hands on for documents with the ids 0, 1, 2, ..."""
    batch = pa.record_batch({"key": pa.array(range(len(texts)), pa.int64()), "text": pa.array([t.encode() for t in texts])})
    return pa.Table.from_batches(passages._deal(size, bits)(iter([batch])))


def test_short_documents_in_many_shards_stay_small():
    texts = [" ".join(f"{i}-{k}" for k in range(30)) for i in range(3000)]
    assert handed_on(texts, 20, 11).nbytes < 100 * 11 * len(texts)


def test_a_passage_in_all_documents_reaches_its_shard_once():
    found = handed_on(["a b c d e"] * 500, 5, 4)
    assert [len(h) for h in found.column("hashes").to_pylist() if h] == [8]
