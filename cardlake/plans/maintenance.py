"""Changes to the star tables: archiving, corrections, stub parents, dropping a column.

Each change writes the table's next state, or the rows it adds, to a new
location (Parquet has no in-place update) and never deletes its inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.dates import date_key, date_parts
from cardlake.operators.changes import parent_stubs, split_where, update_from_pairs
from cardlake.operators.membership import likely_members, sure_strangers
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import FACT_COLUMNS
from cardlake.sources.tables import append_rows, path_exists, read_table, write_table

ARCHIVE_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "date_key")


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose transaction id is not among ``ids``; only those that may be are joined."""
    hashed, hashes = rows.withColumn("_hash", F.xxhash64("transaction_id")), ids.select(F.xxhash64("transaction_id"))
    # An anti join would be moved ahead of the look into the bitmap, and shuffle all rows.
    marked = ids.withColumn("_found", F.lit(True))
    unsure = likely_members(hashed, "_hash", hashes).join(marked, "transaction_id", "left").where("_found is null").drop("_found")
    return sure_strangers(hashed, "_hash", hashes).unionByName(unsure).select(*rows.columns)


def archive_transactions(fact: DataFrame, archive_path: str, next_fact_path: str, condition: Column) -> DataFrame:
    """Move fact rows where ``condition`` holds into the archive, then write the fact without them.

    Step 1 appends matching rows whose id is not archived yet, so a repeated
    run adds nothing twice. Step 2 writes the next fact state without every
    archived id. A stop between the steps is repaired by running again. Most
    rows that stay are told from archived ones without being shuffled.
    """
    spark = fact.sparkSession
    matched, others = split_where(fact, condition)
    if path_exists(spark, archive_path):
        done = read_table(spark, archive_path).select("transaction_id")
        matched = matched.join(done, "transaction_id", "left_anti")
    append_rows(matched, archive_path, ARCHIVE_COLUMNS)
    archived = read_table(spark, archive_path).select("transaction_id")
    write_table(_without(others, archived), next_fact_path)
    return read_table(spark, archive_path)


def update_card_iban(cards: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The card dimension with the listed cards' IBAN replaced; other rows unchanged."""
    return update_from_pairs(cards, "card_id", "iban", pairs)


def drop_card_number(cards: DataFrame) -> DataFrame:
    return cards.drop("pan")


def new_fact_rows(spark: SparkSession, rows: Sequence[dict], as_of: dt.datetime) -> DataFrame:
    """Literal fact rows (as the caller gives them); the time is ``as_of`` when not given."""
    schema = ("transaction_id string, card_id string, company_id string, user_key int, transaction_ts timestamp_ntz, "
              "amount decimal(10,2), declined boolean, product_ids string, lat decimal(10,8), longitude decimal(11,8)")
    filled = [{**r, "transaction_ts": r.get("transaction_ts") or as_of} for r in rows]
    df = spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS[:-1]) for r in filled], schema)
    return df.withColumn("date_key", date_key(F.col("transaction_ts")))


def insert_transactions(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Add key-only company and card rows for unknown keys, then the fact rows, then their missing dates.

    Rows whose id the fact holds already are left out, so a repeated run adds
    nothing. The cost is one look through the fact's ids; no table is
    rewritten. Returns one row per stub added.
    """
    ids = rows.select("transaction_id")
    known = wh.table("star/fact_transactions").select("transaction_id").join(ids, "transaction_id", "left_semi")
    new = rows.join(known, "transaction_id", "left_anti").checkpoint()
    stubs = []
    for table, key in (("dim_companies", "company_id"), ("dim_cards", "card_id")):
        added = parent_stubs(wh.table(f"star/{table}"), key, new, key).checkpoint()
        wh.append(f"star/{table}", added)
        stubs.append(added.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value")))
    days = new.select(F.to_date("transaction_ts").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    missing = days.join(wh.table("star/dim_date").select("full_date"), "full_date", "left_anti")
    dates = missing.select(*[c.alias(n) for n, c in date_parts(F.col("full_date")).items()]).checkpoint()
    wh.append("star/fact_transactions", new)
    wh.append("star/dim_date", dates)
    return stubs[0].unionByName(stubs[1])
