"""Table changes expressed as "next state" DataFrames.

Parquet tables cannot be updated in place. Each change returns the table's
next state, which the caller writes to a new version of the table; only
appending rows is done in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holds(condition: Column) -> Column:
    """True only where the condition is true; a NULL condition does not hold."""
    return F.coalesce(condition, F.lit(False))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows given by name; columns the rows lack are NULL."""
    return df.unionByName(rows.select(*[c for c in rows.columns if c in df.columns]), allowMissingColumns=True)


def missing_parents(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row."""
    keys = child.select(F.col(child_key).alias(parent_key)).where(F.col(parent_key).isNotNull()).distinct()
    return keys.join(parent.select(parent_key), parent_key, "left_anti")


def parent_stubs(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Key-only parent rows (other columns NULL) for the child keys the parent lacks."""
    keys = missing_parents(parent, parent_key, child, child_key)
    return keys.select(*[F.col(f.name) if f.name == parent_key else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in parent.schema.fields])


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where the condition holds; rows where it is false or NULL are unchanged."""
    return df.withColumns({c: F.when(_holds(condition), v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from_pairs(df: DataFrame, key: str, column: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Set ``column`` for the rows whose ``key`` is listed; an id listed twice is an error."""
    ids = [k for k, _ in pairs]
    if len(set(ids)) != len(ids):
        raise ValueError(f"{key} listed more than once in the update")
    spark = df.sparkSession
    field = df.schema[column]
    changes = spark.createDataFrame(list(pairs), f"{key} string, _new string") \
        .withColumn("_new", F.col("_new").cast(field.dataType)).withColumn("_hit", F.lit(True))
    joined = df.join(changes, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition holds; a NULL condition keeps the row."""
    return df.where(~_holds(condition))


def split_where(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where the condition holds, all other rows)."""
    return df.where(_holds(condition)), delete_where(df, condition)


def add_derived_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.withColumn(name, expr)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    return df.drop(name)


def retype_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Strict cast (fails on a value that does not convert), column kept in place."""
    return df.withColumn(name, F.col(name).cast(data_type))


def replace_column_last(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``* EXCEPT(name)`` followed by the new ``name``, which moves to the end."""
    return df.withColumn(f"__{name}", expr).drop(name).withColumnRenamed(f"__{name}", name)
