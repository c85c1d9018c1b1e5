"""Writing and reading the library's Parquet tables.

Parquet tables cannot be updated in place, so every change writes the next
state of a table to a new location, or adds files to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Create or replace (or append to, with ``mode='append'``) a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """``INSERT ... SELECT`` by name: rows are aligned to the table's columns and appended."""
    df.select(*columns).write.mode("append").parquet(path)


def write_day_clustered(df: DataFrame, path: str, day: str, cluster_by: str, unique: str) -> None:
    """One partition folder per day, rows ordered by ``cluster_by`` inside each file.

    Rows are range-partitioned on (day, cluster key, unique key): each task
    writes a contiguous run of days and companies, so files are few per day,
    a hot company is split over several tasks instead of one, and the sort
    lets Parquet row-group statistics skip other companies.
    """
    laid_out = df.repartitionByRange(day, cluster_by, unique).sortWithinPartitions(day, cluster_by, unique)
    laid_out.write.mode("overwrite").partitionBy(day).parquet(path)


def read_table(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table from its folder, or from the folders that together hold it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so that it can be read back with ``spark.table(name)`` or SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (used by restartable jobs to record finished steps)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete or not at all; fails if ``path`` exists."""
    unfinished = f"{path}.{uuid.uuid4().hex}"
    write_text_file(spark, unfinished, text)
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(unfinished), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def file_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and time of the last change of a file or folder (zeros if there is none); differs after a rewrite."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0, 0, 0
    held = fs.getContentSummary(p)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(p).getModificationTime()
