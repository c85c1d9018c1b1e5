"""The filter in front of a join keeps every row that matches, and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlake.operators.membership import likely_members, sure_strangers


def test_members_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("hash"), "id", F.lit("x").alias("count"))
    wanted = rows.where("id % 10 = 3").select("hash").union(spark.createDataFrame([(None,), (5,)], "hash long"))
    kept = likely_members(rows, "hash", wanted)
    assert kept.columns == rows.columns
    ids = {r.id for r in kept.collect()}
    assert {i for i in range(20_000) if i % 10 == 3} <= ids and 0 not in ids
    assert len(ids) < 2100


def test_nothing_wanted(spark):
    rows = spark.range(5).withColumn("hash", F.xxhash64("id"))
    assert likely_members(rows, "hash", rows.select("hash").limit(0)).collect() == []


def test_every_row_is_a_likely_member_or_a_stranger(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("hash"), "id")
    for wanted in (rows.where("id % 10 = 3").select("hash"), rows.select("hash").limit(0)):
        parts = [part(rows, "hash", wanted) for part in (likely_members, sure_strangers)]
        assert parts[1].columns == rows.columns
        assert sorted(r.id for part in parts for r in part.collect()) == list(range(3000))
