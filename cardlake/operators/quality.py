"""Data-quality checks that return their findings as DataFrames.

Constraints the storage cannot enforce (lengths, types, keys, foreign keys)
become jobs that list or count violations, one pass over each table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column name, 1-based position, stored type and table row count, per column."""
    out = None
    for name, df in tables.items():
        spark = df.sparkSession
        meta = spark.createDataFrame(
            [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, data_type string",
        )
        count = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        part = meta.join(count, "table_name")
        out = part if out is None else out.unionByName(part)
    return out


def violation_counts(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows breaking each (column, rule, condition) in one pass; keep nonzero counts.

    A NULL condition (NULL input) never counts as a violation.
    """
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)
    ])).alias("v")).select("v.*")
    return stacked.where(F.col("violations") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint"))


def length_rules(limits: Mapping[str, int]) -> list[tuple[str, str, Column]]:
    return [(c, "length", F.char_length(F.col(c)) > n) for c, n in limits.items()]


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL keys, and distinct keys on two or more rows with the rows they cover."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") >= 2)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") >= 2), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("repeated_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "repeated_keys", "repeated_rows")


def check_foreign_key(child: DataFrame, parent: DataFrame, link: str, allow_null: bool = True) -> DataFrame:
    """Distinct child keys (column ``k``) without a parent (column ``k``); NULL allowed unless told otherwise."""
    keys = child.select("k").distinct()
    if allow_null:
        keys = keys.where(F.col("k").isNotNull())
    orphans = keys.join(parent.select("k").where(F.col("k").isNotNull()).distinct(), "k", "left_anti")
    return orphans.select(F.lit(link).alias("link"), F.col("k").cast("string").alias("key_value"))


def check_nulls(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For (clean column, raw column) pairs: NULLs after cleaning and how many had raw text."""
    rows = [
        F.struct(
            F.lit(clean).alias("column_name"),
            F.count_if(F.col(clean).isNull()).cast("bigint").alias("null_count"),
            F.count_if(F.col(clean).isNull() & F.col(raw).isNotNull()).cast("bigint").alias("lost_values"),
        )
        for clean, raw in pairs
    ]
    return df.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def check_time_range(df: DataFrame, ts: str, as_of, days: int = 50) -> DataFrame:
    """Rows before as_of minus days, after as_of, and in between."""
    hi = F.lit(str(as_of)).cast("timestamp_ntz")  # as text: a datetime literal would be read in this machine's time zone
    lo = hi - F.make_dt_interval(F.lit(days))
    c = F.col(ts)
    return df.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(c < lo).cast("bigint").alias("too_old"),
        F.count_if(c > hi).cast("bigint").alias("in_future"),
    ).withColumn("in_window", F.col("rows_total") - F.col("too_old") - F.col("in_future"))


def reconcile_dimension(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Dimension rows beside the distinct fact keys and how many of those the dimension holds."""
    keys = fact.select(F.col(fact_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    dim_keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_in_dim", F.lit(True))
    matched = keys.join(dim_keys, "_k", "left").agg(
        F.count(F.lit(1)).alias("fact_keys"), F.count_if(F.col("_in_dim")).cast("bigint").alias("matched_keys"))
    rows = dim.agg(F.count(F.lit(1)).alias("dimension_rows"))
    return _side_by_side(rows, matched).select(
        F.lit(name).alias("dimension"), "dimension_rows", "fact_keys", "matched_keys")


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row aggregates as one row (joined on a constant key)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def reconcile_nested(tx: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Basket elements in nested form beside flattened rows and elements naming no product."""
    nested = tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.coalesce(F.size("product_ids"), F.lit(0))), F.lit(0)).cast("bigint").alias("nested_elements"),
    )
    flat = lines.agg(F.count(F.lit(1)).alias("flat_rows"))
    elements = tx.select(F.explode("product_ids").alias("product_id"))
    unresolved = elements.join(products.select("product_id"), "product_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("unresolved_elements"))
    return _side_by_side(_side_by_side(nested, flat), unresolved)
