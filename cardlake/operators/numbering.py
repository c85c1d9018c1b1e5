"""Row numbering: per-key sequences and a dense global index that scales.

``row_number`` over an unpartitioned window moves every row into one task.
``dense_index`` instead range-partitions on the ordering, numbers rows inside
each partition and adds the row counts of the partitions before it, so the
work stays spread over all tasks and only one small row per partition meets
on the driver side of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order``, which must be unique per row.

    The range partitioning samples its bounds, so the partitioned and numbered
    rows are checkpointed to reliable storage (``spark.checkpoint.dir``)
    before the offsets are computed: a re-run task then sees the same
    partitions and the numbering cannot change under retries.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count, not the data.
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + 1).cast("int"))
        .drop("_part", "_mono", "_offset")
    )


def sequence_number(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """1, 2, 3, ... per key in the given order (ties must be broken by the caller)."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def last_n(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column], n: int, name: str = "recency") -> DataFrame:
    """The n most recent rows per key, numbered from 1 (newest). Spark plans this as a
    per-group limit (WindowGroupLimit) ahead of the shuffle."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_desc))
    return df.withColumn(name, rn).where(F.col(name) <= n)


def key_sequence(df: DataFrame, key: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... per ``key`` following ``order`` (unique within a key; key not NULL).

    Unlike ``row_number`` over ``Window.partitionBy(key)``, a key holding a
    large share of the rows is not sent to one task: rows are range-
    partitioned on (key, order), so a hot key spans several partitions.
    Each partition numbers its run of each key locally, and the counts of
    the key's runs in earlier partitions (one small row per run) give the
    offset. The partitioned rows are checkpointed because range bounds are
    sampled.
    """
    order = list(order)
    k = F.col(key)
    ranged = df.repartitionByRange(k, *order).sortWithinPartitions(k, *order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    runs = tagged.groupBy("_part", key).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", key, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        tagged.join(runs, ["_part", key])
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def trailing_sums(numbered: DataFrame, key: str, number: str, value: Column, width: int) -> DataFrame:
    """Per (key, number): sum and count of ``value`` over this row and up to ``width - 1`` before it.

    Each row is sent to its own position and the next ``width - 1``; one
    grouped aggregation on (key, position) then adds them up. Positions are
    unique within a key, so no group is large, whatever the key's size.
    """
    spread = numbered.select(
        F.col(key), F.col(number), value.alias("_v"),
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_shift"),
    )
    return spread.groupBy(F.col(key), (F.col(number) + F.col("_shift")).alias(number)).agg(
        F.sum("_v").alias("_sum"), F.count("_v").alias("_count"), F.max((F.col("_shift") == 0).cast("int")).alias("_self"),
    ).where(F.col("_self") == 1).drop("_self")
