"""Hard negatives against brute force: several vector lengths, ties, repeated ids, odd vectors."""

from __future__ import annotations

import math

import numpy as np

from cardlake.llm import hard_negatives

NAN, INF = float("nan"), float("inf")


def brute_force(rows, divisor):
    clean = [(i, k, [math.floor(256 * x) for x in v], c) for i, (k, v, c) in enumerate(rows)
             if k is not None and c is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, k, v, c in clean:
        if k % divisor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), m, j, d) for j, m, w, d in clean if j != i and len(w) == len(v))
        for p, positive, _, _ in [s for s in scored if s[3] == c][:5]:
            band = [s for s in scored if s[3] != c and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found += [(k, positive, r, m, -p, -s) for r, (s, m, _, _) in enumerate(band[:3], 1)]
    return sorted(found)


def mined(spark, rows, divisor, parts=4):
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, label int, row int, code string")
    codes = hard_negatives.index(frame.repartition(parts))
    return sorted(map(tuple, hard_negatives.mine(codes, codes.where(f"id % {divisor} = 0")).collect()))


def test_mined_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "HELD", 20_000)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 70))
    vectors = [(centres[i % 6] + rng.normal(size=70) * 0.7).round(3).astype(np.float32) for i in range(400)]
    vectors[50:90] = [vectors[7]] * 40  # ties, which the smaller id wins
    rows = [(int(k), v.tolist(), int(rng.integers(3))) for k, v in zip(rng.permutation(400), vectors)]
    rows += [(1000 + i, rng.normal(size=3).round(2).tolist(), i % 2) for i in range(60)]
    rows = [(k, [float(np.float32(x)) for x in v], c) for k, v, c in rows]
    want = brute_force(rows, 20)
    assert len(want) > 200
    assert mined(spark, rows, 20) == want


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (10, None, 1), (20, [0.0, 0.0], 1), (1, [NAN, 1.0], 1), (2, [INF, 1.0], 2), (3, [None, 1.0], 2),
            (4, [0.75, 0.5], 2), (5, [0.75, 0.5], 2), (6, [1.0], 2), (None, [1.0, 0.0], 2), (7, [], 2), (8, [0.5, 0.5], None), (30, [-1.0, -1.0], 2)]
    assert mined(spark, rows, 10) == brute_force(rows, 10) != []
    assert mined(spark, [], 10) == []
    assert mined(spark, [(1, [1.0], 1)], 10) == []


def test_bounds_hold():
    rng = np.random.default_rng(1)
    for d in (1, 2, 64, 100):
        vectors = rng.integers(-300, 300, (200, d))
        vectors[:3] = [[0], [1], [-1]]
        turned = vectors @ hard_negatives.rotation(d)
        along = np.abs(turned).sum(axis=1) / np.sqrt(d)
        rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0))
        low, high = hard_negatives.bounds(vectors[:40], hard_negatives._pack((turned > 0).astype(np.uint8)), along, rest)
        exact = vectors[:40] @ vectors.T
        assert (low <= exact).all() and (exact <= high).all()
