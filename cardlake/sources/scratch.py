"""Intermediate tables, written once to the session's shared folder and read back.

Writing cuts the lineage: a lost executor costs the tasks that were running,
never the steps before the table. The folder is the one ``spark.checkpoint.dir``
names, which every executor reaches.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import checkpoint_root

_FOLDERS: dict[str, str] = {}


def scratch_folder(spark: SparkSession) -> str:
    """This session's own folder for intermediate tables; it goes when the process ends."""
    app = spark.sparkContext.applicationId
    if app not in _FOLDERS:
        _FOLDERS[app] = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"
        atexit.register(remove_folder, spark, _FOLDERS[app])
    return _FOLDERS[app]


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet and return it as read back, so later plans start from the files."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    jsc = spark.sparkContext._jsc
    if jsc is None:  # the session has ended, and with it the way to its storage
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(jsc.hadoopConfiguration()).delete(path, True)
