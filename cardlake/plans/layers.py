"""Bronze, silver and gold tables of the layered warehouse.

Bronze keeps the raw exports unchanged; silver cleans them; gold lays out
complete transactions by day, flattens baskets and counts product sales.
Builders take and return DataFrames; the ``write_*`` steps store them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardlake.functions.cleaning import (
    clean_amount,
    clean_currency,
    extract_digits,
    flag_from_integer,
    number_or_null,
    parse_transaction_ts,
    split_id_list,
    stable_bucket,
    tax_inclusive,
    trim_ws,
)
from cardlake.operators.membership import likely_members, sure_strangers
from cardlake.plans.warehouse import Warehouse, builds
from cardlake.schemas import GOLD_TRANSACTION_COLUMNS, RAW_TABLES, SILVER_TRANSACTION_COLUMNS
from cardlake.sources.scratch import stored
from cardlake.sources.tables import read_table, write_day_clustered, write_table

RAW_TX_COLUMNS = ("id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids",
                  "user_id", "lat", "longitude")


# ---------------------------------------------------------------- bronze

def bronze_load(wh: Warehouse, tables=RAW_TABLES) -> DataFrame:
    """Copy each raw export unchanged into a bronze table; rows read beside rows written.

    Every column is written, so a malformed row cannot slip through a pruned
    scan; re-running overwrites the bronze tables.
    """
    spark = wh.spark
    rows = []
    for t in tables:
        src = wh.raw(t)
        rows_read = src.count()
        write_table(src, wh.path(f"bronze/{t}"))
        rows_written = read_table(spark, wh.path(f"bronze/{t}")).count()
        rows.append((t, rows_read, rows_written))
    wh.mark_written(*(f"bronze/{t}" for t in tables))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


# ---------------------------------------------------------------- silver transactions

def cleaned_transaction() -> list[Column]:
    """The silver columns of a raw transaction row; the time is NULL where it does not parse."""
    return [
        F.col("id").alias("transaction_id"),
        trim_ws("card_id").alias("card_id"),
        trim_ws("business_id").alias("business_id"),
        trim_ws("user_id").alias("user_id"),
        parse_transaction_ts("timestamp").alias("transaction_ts"),
        clean_amount("amount").alias("amount"),
        flag_from_integer("declined").alias("declined"),
        split_id_list("product_ids").alias("product_ids"),
        number_or_null("lat").alias("lat"),
        number_or_null("longitude").alias("longitude"),
    ]


def classify_transactions(raw: DataFrame) -> DataFrame:
    """Distinct raw transaction rows with their cleaned values and quarantine reason.

    Exact repeats count once. An id with two or more different rows is
    ``conflicting_id``; otherwise a row whose time does not parse is
    ``bad_timestamp``; the rest (reason NULL) are clean. Most ids come once,
    so hashes of the ids are counted first, and only rows whose id may come
    again are shuffled and compared.
    """
    rows = raw.select(*RAW_TX_COLUMNS, F.xxhash64("id").alias("_hash"))
    again = stored(rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash"), "repeated-ids")
    single = sure_strangers(rows, "_hash", again).withColumn("_rows", F.lit(1).cast("bigint"))
    # One shuffle by id serves both the deduplication and the count per id.
    distinct = likely_members(rows, "_hash", again).repartition("id").dropDuplicates()
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("id")))
    cleaned = single.unionByName(counted).select(*cleaned_transaction(), *[F.col(c).alias(f"raw_{c}") for c in RAW_TX_COLUMNS], "_rows")
    reason = F.when(F.col("_rows") > 1, F.lit("conflicting_id")).when(F.col("transaction_ts").isNull(), F.lit("bad_timestamp"))
    return cleaned.withColumn("reason", reason).drop("_rows")


def silver_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*SILVER_TRANSACTION_COLUMNS)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.col("raw_id").alias("id"), F.col("raw_timestamp"), "reason"
    )


def silver_transactions(raw: DataFrame) -> DataFrame:
    """Clean transactions: one row per id that is neither conflicting nor untimed."""
    return silver_from_classified(classify_transactions(raw))


def transactions_quarantine(raw: DataFrame) -> DataFrame:
    """The distinct raw rows set aside by the cleaning, with the reason."""
    return quarantine_from_classified(classify_transactions(raw))


@builds("silver/transactions", "silver/transactions_quarantine")
def write_silver_transactions(wh: Warehouse) -> None:
    classified = classify_transactions(wh.raw("transactions_raw"))
    write_table(silver_from_classified(classified), wh.path("silver/transactions"))
    write_table(quarantine_from_classified(classified), wh.path("silver/transactions_quarantine"))
    wh.mark_built("silver/transactions", "silver/transactions_quarantine")


# ---------------------------------------------------------------- other silver tables

def silver_products(raw: DataFrame) -> DataFrame:
    """Integer id (a non-integer fails the job), price without '$', digits-only warehouse id."""
    pid = trim_ws("id")
    checked_id = F.when(pid.rlike(r"^[+-]?\d+$"), pid.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("product id is not an integer: "), F.coalesce(F.col("id"), F.lit("NULL"))))
    )
    return raw.select(
        checked_id.alias("product_id"),
        F.col("product_name").alias("name"),
        clean_currency("price").alias("price"),
        F.col("colour"),
        F.col("weight"),
        extract_digits("warehouse_id").alias("warehouse_id"),
    )


def silver_users(european: DataFrame, american: DataFrame) -> DataFrame:
    """Both user files stacked with their origin; nothing deduplicated."""
    cols = ["name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address"]

    def tag(df: DataFrame, origin: str) -> DataFrame:
        return df.select(F.col("id").alias("user_id"), *cols, F.lit(origin).alias("origin"))

    return tag(european, "Europe").unionByName(tag(american, "America"))


def silver_companies(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("company_id").alias("business_id"), "company_name", "phone", "email", "country", "website")


def silver_cards(raw: DataFrame) -> DataFrame:
    return raw.withColumnRenamed("id", "card_id").select(
        "card_id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date"
    )


@builds("silver/products")
def write_silver_products(wh: Warehouse) -> None:
    write_table(silver_products(wh.raw("products_raw")), wh.path("silver/products"))


@builds("silver/users")
def write_silver_users(wh: Warehouse) -> None:
    write_table(silver_users(wh.raw("european_users"), wh.raw("american_users")), wh.path("silver/users"))


@builds("silver/companies")
def write_silver_companies(wh: Warehouse) -> None:
    write_table(silver_companies(wh.raw("companies_raw")), wh.path("silver/companies"))


@builds("silver/cards")
def write_silver_cards(wh: Warehouse) -> None:
    write_table(silver_cards(wh.raw("credit_cards_raw")), wh.path("silver/cards"))


# ---------------------------------------------------------------- gold

GOLD_SCHEMA = StructType([
    StructField("transaction_id", StringType()), StructField("card_id", StringType()),
    StructField("business_id", StringType()), StructField("declined", BooleanType()),
    StructField("product_ids", ArrayType(LongType())), StructField("user_id", StringType()),
    StructField("lat", DoubleType()), StructField("longitude", DoubleType()),
    StructField("transaction_ts", TimestampNTZType()), StructField("amount", DecimalType(28, 9)),
    StructField("transaction_date", DateType()),
])


def gold_transactions(silver: DataFrame) -> DataFrame:
    """Complete rows only; timestamp then amount (as decimal(28,9)) moved last, plus the day."""
    return silver.where(
        F.col("transaction_ts").isNotNull() & F.col("business_id").isNotNull() & F.col("amount").isNotNull()
    ).select(
        "transaction_id", "card_id", "business_id", "declined", "product_ids", "user_id", "lat", "longitude",
        "transaction_ts",
        F.col("amount").cast("decimal(28,9)").alias("amount"),
        F.to_date("transaction_ts").alias("transaction_date"),
    )


@builds("gold/transactions", schema=GOLD_SCHEMA)
def write_gold_transactions(wh: Warehouse) -> None:
    gold = gold_transactions(wh.table("silver/transactions")).select(*GOLD_TRANSACTION_COLUMNS)
    write_day_clustered(gold, wh.path("gold/transactions"), "transaction_date", "business_id", "transaction_id")


def redate_transactions(silver: DataFrame, as_of, days: int = 50, seed: int = 0) -> DataFrame:
    """Each transaction moved to midnight of as_of minus b days, b in 0..days-1 fixed by id and seed."""
    b = stable_bucket("transaction_id", days, seed)
    moved = F.date_sub(F.lit(as_of).cast("date"), b).cast("timestamp_ntz")
    return silver.drop("transaction_ts").withColumn("transaction_ts", moved)


def gold_transaction_lines(gold: DataFrame, products: DataFrame, rate: str = "0.21") -> DataFrame:
    """One row per basket element that names a product; repeats stay, unknown ids vanish."""
    elements = gold.select(
        "transaction_id", "transaction_ts", F.col("amount").alias("total_ticket"),
        F.explode("product_ids").alias("product_sku"),
    )
    catalogue = products.select(
        F.col("product_id").alias("product_sku"), F.col("name").alias("product_name"),
        F.col("price").cast("decimal(28,9)").alias("product_price"),
    )
    return elements.join(catalogue, "product_sku", "inner").select(
        "transaction_id", "transaction_ts", "total_ticket", "product_sku", "product_name", "product_price",
        tax_inclusive("product_price", rate).alias("product_price_tax_inc"),
    )


def gold_product_sales(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product over every basket element (declined included); unsold products get 0.

    Units are counted per id before the join, so the shuffle carries one row
    per distinct product id per task instead of one per element.
    """
    units = (gold.select(F.explode("product_ids").alias("product_id"))
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("total_sold")))
    return products.join(units, "product_id", "left").select(
        "product_id", "name", "price", "colour", F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold")
    )


@builds("gold/transaction_lines")
def write_gold_transaction_lines(wh: Warehouse) -> None:
    lines = gold_transaction_lines(wh.table("gold/transactions"), wh.table("silver/products"))
    write_table(lines, wh.path("gold/transaction_lines"))


@builds("gold/product_sales")
def write_gold_product_sales(wh: Warehouse) -> None:
    sales = gold_product_sales(wh.table("gold/transactions"), wh.table("silver/products"))
    write_table(sales, wh.path("gold/product_sales"))
