"""The star schema: four dimensions and one transaction fact, loaded from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import parse_month_first_date, parse_month_name_date, truncate_text
from cardlake.functions.dates import date_key, date_parts
from cardlake.operators.numbering import dense_index
from cardlake.plans.layers import classify_transactions
from cardlake.plans.warehouse import Warehouse, builds
from cardlake.schemas import FACT_COLUMNS
from cardlake.sources.tables import write_table

AMERICAN_COUNTRIES = ("United States", "Canada")


def dim_companies(raw: DataFrame) -> DataFrame:
    """Company dimension: columns taken by name from the export, values as delivered."""
    return raw.select("company_id", "company_name", "phone", "email", "country", "website")


def dim_users(american: DataFrame, european: DataFrame) -> DataFrame:
    """User dimension: one row per distinct id, dense surrogate key in numeric id order.

    An id with several different rows keeps the American-file row if any,
    then the smallest by (email, address, phone, name, surname, birth_date,
    postal_code), NULLs first. The choice is a grouped ``min`` over a struct,
    which Spark combines map-side before the shuffle by id.
    """
    cols = ["name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address"]
    both = american.select("id", F.lit(0).alias("_file"), *cols).unionByName(
        european.select("id", F.lit(1).alias("_file"), *cols)
    )
    preference = ["_file", "email", "address", "phone", "name", "surname", "birth_date", "postal_code",
                  "country", "city"]
    chosen = both.groupBy("id").agg(F.min(F.struct(*preference)).alias("_best")).select("id", "_best.*")
    numbered = dense_index(
        chosen,
        [F.col("id").try_cast("decimal(38,0)").asc_nulls_last(), F.col("id").asc()],
        "user_key",
    )
    return numbered.select(
        "user_key",
        F.col("id").alias("source_user_id"),
        "name", "surname", "phone", "email",
        parse_month_name_date("birth_date").alias("birth_date"),
        "address", "postal_code",
        F.when(F.col("country").isin(*AMERICAN_COUNTRIES), F.lit("America")).otherwise(F.lit("Europe"))
        .alias("continent"),
    )


def dim_cards(raw: DataFrame) -> DataFrame:
    """Card dimension: PIN cut to 4 characters, CVV to 3, expiry parsed month first."""
    return raw.select(
        F.col("id").alias("card_id"), "user_id", "iban", "pan",
        truncate_text("pin", 4).alias("pin"), truncate_text("cvv", 3).alias("cvv"),
        "track1", "track2", parse_month_first_date("expiring_date").alias("expiring_date"),
    )


def _bounded_decimal(c: str, precision: int, scale: int, limit: int) -> F.Column:
    rounded = F.round(F.col(c), scale)
    return F.when(F.abs(rounded) < limit, rounded.try_cast(f"decimal({precision},{scale})"))


def fact_transactions(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Transaction fact: clean rows typed, user key looked up, yyyymmdd date key added."""
    clean = classified.where(F.col("reason").isNull())
    keys = users.select(F.col("source_user_id").alias("user_id"), "user_key")
    return clean.join(keys, "user_id", "left").select(
        "transaction_id", "card_id", F.col("business_id").alias("company_id"), "user_key",
        "transaction_ts", "amount", "declined", F.col("raw_product_ids").alias("product_ids"),
        _bounded_decimal("lat", 10, 8, 100).alias("lat"),
        _bounded_decimal("longitude", 11, 8, 1000).alias("longitude"),
        date_key(F.col("transaction_ts")).alias("date_key"),
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per calendar day present in the fact (not a full calendar)."""
    days = fact.select(F.to_date("transaction_ts").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    parts = date_parts(F.col("full_date"))
    return days.select(*[c.alias(n) for n, c in parts.items()])


STAR_TABLES = ("dim_companies", "dim_users", "dim_cards", "dim_date", "fact_transactions")


@builds("star/dim_companies")
def write_dim_companies(wh: Warehouse) -> None:
    write_table(dim_companies(wh.raw("companies_raw")), wh.path("star/dim_companies"))


@builds("star/dim_users")
def write_dim_users(wh: Warehouse) -> None:
    write_table(dim_users(wh.raw("american_users"), wh.raw("european_users")), wh.path("star/dim_users"))


@builds("star/dim_cards")
def write_dim_cards(wh: Warehouse) -> None:
    write_table(dim_cards(wh.raw("credit_cards_raw")), wh.path("star/dim_cards"))


@builds("star/fact_transactions")
def write_fact_transactions(wh: Warehouse) -> None:
    fact = fact_transactions(classify_transactions(wh.raw("transactions_raw")), wh.table("star/dim_users"))
    write_table(fact.select(*FACT_COLUMNS), wh.path("star/fact_transactions"))


@builds("star/dim_date")
def write_dim_date(wh: Warehouse) -> None:
    write_table(dim_date(wh.table("star/fact_transactions")), wh.path("star/dim_date"))


def star_schema_load(wh: Warehouse) -> DataFrame:
    """Load the star schema and report row counts and foreign-key orphans."""
    for name in ("dim_companies", "dim_users", "dim_cards", "fact_transactions", "dim_date"):
        wh.rebuild(f"star/{name}")
    t = {name: wh.table(f"star/{name}") for name in STAR_TABLES}
    counts = [
        t[name].agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("table_name"), F.lit("rows").alias("check_name"), "value")
        for name in STAR_TABLES
    ]
    fact = t["fact_transactions"]

    def orphans(check: str, child: DataFrame, parent: DataFrame) -> DataFrame:
        missing = child.where(F.col("k").isNotNull()).distinct().join(parent, "k", "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("fact_transactions").alias("table_name"), F.lit(check).alias("check_name"), "value")

    silver = wh.table("silver/transactions")
    checks = [
        orphans("orphan_card_id", fact.select(F.col("card_id").alias("k")),
                t["dim_cards"].select(F.col("card_id").alias("k"))),
        orphans("orphan_company_id", fact.select(F.col("company_id").alias("k")),
                t["dim_companies"].select(F.col("company_id").alias("k"))),
        orphans("orphan_user_id", silver.select(F.col("user_id").alias("k")),
                t["dim_users"].select(F.col("source_user_id").alias("k"))),
        orphans("orphan_date_key", fact.select(F.col("date_key").alias("k")),
                t["dim_date"].select(F.col("date_key").alias("k"))),
    ]
    out = counts[0]
    for df in counts[1:] + checks:
        out = out.unionByName(df)
    return out.select("table_name", "check_name", F.col("value").cast("bigint"))
