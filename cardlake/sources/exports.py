"""Raw payment exports: delimited text or Parquet, read with declared all-text schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.schemas import CSV_LAYOUT, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source does not deliver the declared columns."""


def csv_load(spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ",",
             quote: str = '"', header: bool = True, line_breaks: bool = False,
             check_header: bool = False) -> DataFrame:
    """Delimited text as an all-text staging table.

    One header row is skipped; ``quote=""`` turns quoting off; a doubled quote
    inside a quoted field is one quote; LF and CRLF line ends are accepted. A
    row with too few or too many fields fails the load instead of being
    silently padded or cut. ``line_breaks`` allows them inside quoted values;
    each file is then read by one task, so deliver large exports as many files.
    ``check_header`` fails the load of a file whose header names other columns.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", '"' if quote else "\\")
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("enforceSchema", not check_header)
    )
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv(paths)


def csv_load_mapped(spark: SparkSession, path: str, schema: StructType, sep: str = ";", quote: str = '"',
                    line_breaks: bool = False) -> DataFrame:
    """Delimited files whose column order differs from the table's, mapped by the names in their header.

    All files of one export share one order; a file with another header fails the load.
    """
    names = spark.read.options(header=True, sep=sep, quote=quote, escape='"').csv(path).columns
    if sorted(names) != sorted(schema.names):
        raise SchemaMismatch(f"{path}: columns {names} differ from the declared {schema.names}")
    files = csv_load(spark, path, StructType([schema[n] for n in names]), sep, quote, line_breaks=line_breaks,
                     check_header=True)
    return files.select(*schema.names)


def csv_load_many(spark: SparkSession, paths: Sequence[str], schema: StructType, sep: str = ",",
                  quote: str = '"', line_breaks: bool = False) -> DataFrame:
    """Several files of one layout appended into one staging table."""
    return csv_load(spark, list(paths), schema, sep, quote, line_breaks=line_breaks, check_header=True)


def parquet_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet export checked against its declared schema.

    The stored columns must be exactly the declared ones, in order and of the
    declared types; a missing, extra or retyped column fails the load.
    """
    stored = spark.read.parquet(path).schema
    got = [(f.name, f.dataType.simpleString()) for f in stored]
    want = [(f.name, f.dataType.simpleString()) for f in schema]
    if got != want:
        raise SchemaMismatch(f"{path}: columns {got} differ from the declared {want}")
    return spark.read.schema(schema).parquet(path)


def export_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return f"{source_dir.rstrip('/')}/{table}{suffix}"


def load_export(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw export with its declared schema, from Parquet or from delimited text."""
    schema = RAW_SCHEMAS[table]
    path = export_path(source_dir, table, fmt)
    if fmt == "parquet":
        return parquet_load(spark, path, schema)
    layout = CSV_LAYOUT[table]
    return csv_load(spark, path, schema, sep=layout["sep"], quote=layout["quote"])
