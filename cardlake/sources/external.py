"""Text exports queried where they lie, under table names in Spark's catalog.

An external table is a name, a schema and a folder; no row is copied. Files
that land in the folder later belong to the table once it is refreshed, and
dropping the name leaves all files in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.schemas import CSV_LAYOUT, RAW_SCHEMAS, RAW_TABLES


def declare_csv_table(spark: SparkSession, name: str, folder: str, schema: StructType, sep: str = ",", quote: str = '"') -> None:
    """Name the delimited files in ``folder``; a table that had the name before loses it, not its files.

    Every file starts with a header row that names the schema's columns in
    order. Quoted values may hold separators, line breaks and doubled quotes,
    and empty text is NULL. A record with missing or surplus fields fails the
    query that reads it.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="csv", schema=schema, header="true", sep=sep, quote=quote, escape='"',
                              multiLine="true", mode="FAILFAST", enforceSchema="false")


def declare_exports(spark: SparkSession, folder: str, database: str = "default") -> dict[str, str]:
    """Name the six payment exports, each a folder of text files in ``folder``; returns the full name of each table."""
    names = {table: f"spark_catalog.{database}.{table}" for table in RAW_TABLES}
    for table, name in names.items():
        declare_csv_table(spark, name, f"{folder.rstrip('/')}/{table}", RAW_SCHEMAS[table], sep=CSV_LAYOUT[table]["sep"])
    return names


def refresh(spark: SparkSession, names: Iterable[str]) -> None:
    """Look again at which files the tables' folders hold."""
    for name in names:
        spark.catalog.refreshTable(name)


def text_profile(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """One row per table and column: position, rows of the table, values that are neither NULL nor empty, and their characters.

    Each table is read once, through its name.
    """
    profiles = None
    for name in names:
        table = spark.table(name)
        columns = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.count_if(F.col(c) != "").alias("filled"),
                            F.coalesce(F.sum(F.char_length(c)), F.lit(0)).alias("characters")) for i, c in enumerate(table.columns, 1)]
        rows = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("_columns"))
        rows = rows.select(F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "row_count", F.explode("_columns").alias("_c"))
        rows = rows.select("table_name", "_c.column_name", "_c.position", "row_count", "_c.filled", "_c.characters")
        profiles = rows if profiles is None else profiles.unionByName(rows)
    return profiles
