"""Every version of a user's details, with the time it was valid, as user files are delivered.

Each delivery adds one folder to the history. It holds the versions that the
delivery closed and all that are open after it, so closed versions are written
once and never touched again. A folder counts once Spark has marked it as
complete; a delivery that was stopped midway is simply applied again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources.tables import list_names, path_exists

# A delivery's smallest row by these columns counts, if it has several for a user.
CHOICE = ("email", "address", "phone", "name", "surname", "birth_date", "postal_code", "country", "city")
DETAILS = ("name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address")
COLUMNS = ("user_id", "version", "valid_from", "valid_to", *DETAILS)
_SCHEMA = "user_id string, version int, valid_from date, valid_to date, " + ", ".join(f"{c} string" for c in DETAILS)


def _deliveries(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_names(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def _read(spark: SparkSession, root: str, deliveries: list[str]) -> DataFrame:
    if not deliveries:
        return spark.createDataFrame([], f"{_SCHEMA}, delivery string, is_open boolean")
    return spark.read.schema(f"{_SCHEMA}, delivery string, is_open boolean").option("basePath", root).parquet(*(f"{root}/{d}" for d in deliveries))


def _open_after(delivery: str) -> F.Column:
    return F.col("is_open") & (F.col("delivery") == delivery.removeprefix("delivery="))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all users: numbered from 1, each valid until the next begins, the latest without an end."""
    found = _deliveries(spark, root)
    rows = _read(spark, root, found)
    return (rows.where(~F.col("is_open") | _open_after(found[-1])) if found else rows).select(*COLUMNS)


def apply_delivery(spark: SparkSession, root: str, users: DataFrame, delivered: dt.date) -> DataFrame:
    """Add a delivery of user rows to the history in ``root``; the whole history after it.

    New users, and users with any detail changed (NULL equals NULL), get a new
    version from ``delivered`` on. Users who are not delivered stay as they
    are. Deliveries come in order of their dates, one at a time; applying the
    latest one again changes nothing.
    """
    found = _deliveries(spark, root)
    if found and str(delivered) < (last := found[-1].split("=")[1].split("_")[1]):
        raise ValueError(f"the delivery of {delivered} comes after that of {last}")
    before = _read(spark, root, found[-1:]).where("is_open").select(*COLUMNS)
    new = users.groupBy(F.col("id").alias("_id")).agg(F.min(F.struct(*CHOICE)).alias("_new"))
    same = F.lit(True)
    for c in DETAILS:
        same = same & F.col(c).eqNullSafe(F.col(f"_new.{c}"))
    stays, day = F.col("_id").isNull() | (F.col("user_id").isNotNull() & same), F.lit(delivered)
    old = [F.col(c) for c in COLUMNS if c != "valid_to"]

    def version(valid_to: F.Column, is_open: bool) -> F.Column:
        return F.struct(*old, valid_to.alias("valid_to"), F.lit(is_open).alias("is_open"))

    no_end = F.lit(None).cast("date")
    opened = F.struct(F.col("_id").alias("user_id"), (F.coalesce("version", F.lit(0)) + 1).alias("version"), day.alias("valid_from"),
                      *[F.col(f"_new.{c}").alias(c) for c in DETAILS], no_end.alias("valid_to"), F.lit(True).alias("is_open"))
    versions = F.when(stays, F.array(version(no_end, True))).when(F.col("user_id").isNull(), F.array(opened)) \
        .otherwise(F.array(version(day, False), opened))
    after = before.join(new, F.col("user_id") == F.col("_id"), "full").select(F.inline(versions))
    name = f"delivery={len(found):06d}_{delivered}_{uuid.uuid4().hex[:8]}"
    after.select(*COLUMNS, "is_open").write.partitionBy("is_open").parquet(f"{root}/{name}")
    return user_history(spark, root)
