"""Scalable numbering agrees with a plain window, also when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlake.operators.numbering import dense_index, key_sequence, trailing_sums


def skewed(spark):
    # Key 'hot' holds 90% of the rows; ties in 'ts' are broken by 'id'.
    return spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), (F.col("id") % 37).cast("string"))).otherwise(F.lit("hot"))
        .alias("key"),
        (F.col("id") % 500).alias("ts"), F.col("id"), (F.col("id") % 7).alias("v"),
    )


def test_key_sequence_matches_row_number(spark):
    df = skewed(spark)
    order = [F.col("ts").desc(), F.col("id").desc()]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # keep all 8 range partitions so the hot key spans several
    try:
        got = key_sequence(df, "key", order, "n").checkpoint(eager=True)
        hot_parts = (df.repartitionByRange("key", *order).where(F.col("key") == "hot")
                     .select(F.spark_partition_id()).distinct().count())
    finally:
        spark.conf.set(key, "true")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    assert got.select("key", "id", "n").exceptAll(want.select("key", "id", "n")).count() == 0
    assert got.count() == df.count()
    assert hot_parts > 1


def test_trailing_sums_match_window(spark):
    df = key_sequence(skewed(spark), "key", [F.col("ts"), F.col("id")], "n")
    got = trailing_sums(df, "key", "n", F.col("v"), 3)
    w = Window.partitionBy("key").orderBy("n").rowsBetween(-2, 0)
    want = df.select("key", "n", F.sum("v").over(w).alias("_sum"), F.count("v").over(w).alias("_count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dense_index_is_dense(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = dense_index(df, [F.col("k")], "i").select("k", "i")
    want = df.withColumn("i", F.row_number().over(Window.orderBy("k")))
    assert got.exceptAll(want).count() == 0 and got.count() == 5000
