"""Nearest vectors against exact cosines: order, ties, recall and odd vectors."""

from __future__ import annotations

import numpy as np

from cardlake.llm import nearest, queries


def exact(ids, vectors, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = np.round(units @ units[q], 12)
        found[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -scores)) if i != q][:k]
    return found


def test_recall_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS", 700)
    monkeypatch.setattr(nearest, "QUERIES", 30)
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(4000, 70)).astype(np.float32)
    vectors[1000:1400] = vectors[50]  # copies: ties that the smaller id wins
    ids = rng.permutation(4000)
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)]
    codes = nearest.index(spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string"))
    found = {}
    for r in nearest.search(codes, codes.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = exact(ids, vectors.astype(float), 5)
    assert found.keys() == want.keys()
    assert sum(len(set(found[q]) & set(want[q])) for q in want) > 0.98 * 5 * len(want)
    tied = [q for q in want if q in set(ids[1000:1400])]
    assert tied and all(found[q] == want[q] for q in tied)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (50, None), (100, [0.0, 0.0]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, [None, 1.0]), (4, [1.0, 1.0]),
            (5, [1.0, 1.0]), (6, [1.0]), (None, [1.0, 0.0]), (7, []), (4, [1.0, 1.0]), (8, [1e-30, 0.0])]
    codes = nearest.index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest.search(codes, codes.where("id % 50 = 0"), 5).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in found] == [
        (0, 1, 8, 1.0), (0, 2, 4, 0.707107), (0, 3, 4, 0.707107), (0, 4, 5, 0.707107)]
    none = nearest.index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest.search(none, none, 5).collect() == []


def test_vectors_of_two_lengths_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS", 100)
    rng = np.random.default_rng(14)
    rows = [(int(rng.integers(0, 300)), rng.normal(size=size).tolist()) for size, n in ((6, 400), (9, 60)) for _ in range(n)]
    rows += [(50, [1.0] * 6), (50, [1.0] * 6), (50, [1.0] * 9), (100, [1.0])]
    codes = nearest.index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = nearest.search(codes, codes.where("id % 50 = 0"), 5).collect()
    want = []
    for q, (name, query) in enumerate(rows):
        if name % 50 == 0:
            near = [(-round(float(np.dot(v, query) / np.linalg.norm(v) / np.linalg.norm(query)), 9), i)
                    for r, (i, v) in enumerate(rows) if r != q and len(v) == len(query)]
            want += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(near)[:5], 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in found) == sorted(want) and len(want) == 50


def test_queries_of_one_small_table(spark, data_root):
    """Recall over whole tables that fit into one block, odd rows included."""
    for folder in ("odd", "sf0.001"):
        rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
                if r.vec_id is not None and r.embedding and None not in r.embedding]
        rows = [(i, v / np.linalg.norm(v)) for i, v in rows if np.isfinite(v).all() and v.any()]
        want = {(i, round(s, 6)) for q, (i, v) in enumerate(rows) if i % 50 == 0 for s in sorted((v @ w for r, (_, w) in enumerate(rows) if r != q), reverse=True)[:5]}
        found = {(r.query_id, round(r.score, 6)) for r in queries.nearest_vectors(spark, f"{data_root}/{folder}").collect()}
        assert want and len(found & want) >= 0.9 * len(want)
