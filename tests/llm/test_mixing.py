"""Budgets, thresholds and copies of the source mix."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardlake.llm.mixing import mix, take

SCHEMA = "doc_id long, text string, source string, target string"  # a column whose name clashes with a result


def mixed(spark, rows, **options):
    sizes, plan = mix(spark.createDataFrame(rows, SCHEMA), **options)
    return take(sizes, plan).withColumn("taken", F.round(F.col("copies") * F.col("size")).cast("long")).collect()


def test_each_source_meets_its_target(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice([0, 1, 5, 60]), rng.choice(["a", "a", "a", "a", "Ab", "é", None, "tiny"][:8 if i % 50 == 0 else 7]), "x")
            for i in range(3000)] + [(9000, None, "a", None), (9001, " \t\n", "empty", None), (None, "a b", "a", None)]
    found = mixed(spark, rows)
    assert len(found) == len(rows)
    sources = sorted({r.source for r in found}, key=lambda s: (s is None, (s or "").encode()))
    size = {s: sum(r.size for r in found if r.source == s) for s in sources}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    target, left, open_sources = {}, 1.5 * sum(size.values()), set(sources)
    while open_sources:
        per = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if per * weight[s] >= 2 * size[s]}
        for s in above or open_sources:
            target[s] = 2 * size[s] if above else per * weight[s]
        left -= sum(2 * size[s] for s in above)
        open_sources = open_sources - above if above else set()
    for s in sources:
        own = [r for r in found if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == size[s] and 0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 2
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1])))


def test_equal_ids_share_what_is_left(spark):
    found = mixed(spark, [(1, "a b c d", "s", None)] * 10, share=1.25)
    assert [r.taken for r in found] == [5] * 10


def test_empty_table(spark):
    assert mixed(spark, []) == []
