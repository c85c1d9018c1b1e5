"""Changes to the user tables: continents by pattern, real birth dates, and erasing users on request."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import trim_ws
from cardlake.plans.layers import bronze_load
from cardlake.plans.warehouse import Warehouse
from cardlake.sources.tables import read_table, write_table

CONTINENTS = (("United States", "America"), ("Canada", "America"))
USER_TABLES = ("american_users", "european_users", "credit_cards_raw", "transactions_raw")


def _ascii_lower(c: str | Column) -> Column:
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def classify_by_pattern(text: str, patterns: Sequence[tuple[str, str]], default: str) -> Column:
    """The label of the first pattern found anywhere in ``text``, else ``default`` (also for NULL or empty text).

    A to Z match in either case, everything else exactly; there are no wildcards.
    """
    label = F.when(F.coalesce(F.col(text), F.lit("")) == "", F.lit(default))
    for pattern, name in patterns:
        label = label.when(F.contains(_ascii_lower(text), _ascii_lower(F.lit(pattern))), F.lit(name))
    return label.otherwise(F.lit(default))


def classify_users(users: DataFrame, patterns: Sequence[tuple[str, str]] = CONTINENTS, default: str = "Europe") -> DataFrame:
    """Every user row with the continent its country text stands for."""
    return users.select("user_id", "origin", "country", classify_by_pattern("country", patterns, default).alias("continent"))


def strict_birth_date(c: str) -> Column:
    """``Mon d, yyyy`` with a three-letter English month in any case, as a date; any other text gives NULL."""
    months = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
    written = F.col(c).rlike(rf"\A(?i:{months}) [0-9]{{1,2}}, [0-9]{{4}}\z")
    return F.when(written, F.try_to_date(F.col(c), "MMM d, yyyy"))


def retype_birth_date(wh: Warehouse) -> DataFrame:
    """Turn the silver users' birth date into a real date; returns the changed table.

    Rows whose text was no date are kept with NULL, and listed with their text
    in ``silver/users_lost_birth_dates``. The change takes effect only if
    filled dates and listed rows together equal the filled texts before. A table
    that has real dates already stays as it is.
    """
    users = wh.table("silver/users")
    if dict(users.dtypes)["birth_date"] == "date":
        return users
    version = uuid.uuid4().hex[:8]
    target, lost = wh.path(f"silver/users_{version}"), wh.path(f"silver/users_lost_birth_dates_{version}")
    write_table(users.withColumn("birth_date", strict_birth_date("birth_date")), target)
    write_table(users.where(F.col("birth_date").isNotNull() & strict_birth_date("birth_date").isNull()), lost)
    filled = F.count("birth_date")
    before, after = users.agg(filled).first()[0], read_table(wh.spark, target).agg(filled).first()[0]
    listed = read_table(wh.spark, lost).count()
    if before != after + listed:
        raise ValueError(f"{before} birth dates became {after}, but {listed} are listed as lost")
    wh.replace("silver/users_lost_birth_dates", lost)
    wh.replace("silver/users", target)
    wh.mark_written("silver/users_lost_birth_dates", "silver/users")
    return wh.table("silver/users")


def _without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose trimmed ``column`` is none of ``keys.key``; NULL matches nothing."""
    return rows.join(keys, trim_ws(rows[column]) == keys["key"], "left_anti")


def erase_users(wh: Warehouse, ids: Iterable[str]) -> DataFrame:
    """Delete users with their cards and transactions, and rebuild the silver and gold tables without them.

    Ids match apart from white space around them. All four tables are written
    to a new folder before the warehouse turns to them, so a run that stops
    changes nothing and can be repeated. The exports themselves stay as they are.
    The old files stay readable until ``wh.remove_unused()`` deletes them, which
    completes a deletion on request.
    """
    spark = wh.spark
    for table in USER_TABLES:
        if not wh.is_built(f"bronze/{table}"):
            bronze_load(wh, (table,))
    old = {t: read_table(spark, wh.path(f"bronze/{t}")) for t in USER_TABLES}
    users = spark.createDataFrame([(i,) for i in ids], "key string").select(trim_ws("key").alias("key")).distinct()
    cards = old["credit_cards_raw"]
    erased_cards = cards.join(users, trim_ws(cards["user_id"]) == users["key"], "left_semi").select(
        trim_ws("id").alias("key")).distinct()
    left = {
        "american_users": _without(old["american_users"], "id", users),
        "european_users": _without(old["european_users"], "id", users),
        "credit_cards_raw": _without(cards, "user_id", users),
        "transactions_raw": _without(_without(old["transactions_raw"], "user_id", users), "card_id", erased_cards),
    }
    target, counts = f"{wh.root}/erased-{uuid.uuid4().hex[:8]}", []
    for table, rows in left.items():
        write_table(rows, f"{target}/{table}")
        before, after = old[table].count(), read_table(spark, f"{target}/{table}").count()
        counts.append((table, before, before - after, after))
    wh.derive_from({t: f"{target}/{t}" for t in left})
    wh.mark_written(*(f"bronze/{t}" for t in left))
    for name in ("silver/transactions", "silver/users", "silver/cards", "gold/transactions", "gold/transaction_lines",
                 "gold/product_sales", "gold/daily_sales"):
        wh.ensure(name)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_deleted bigint, rows_left bigint")
