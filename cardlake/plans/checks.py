"""Data-quality jobs over the raw exports and the cleaned transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import number_or_null, parse_transaction_ts, split_id_list, trim_ws
from cardlake.operators import quality
from cardlake.plans.layers import classify_transactions
from cardlake.schemas import DECLARED_LENGTHS

# Trimmed amount text the star schema's decimal(10,2) accepts.
AMOUNT_FITS = r"^-?\d{1,8}(\.\d{0,2})?$"
INTEGER_TEXT = r"^[+-]?\d+$"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw values breaking the star schema's declared lengths and types (NULL never does)."""
    parts = []
    for table, limits in DECLARED_LENGTHS.items():
        rules = quality.length_rules(limits)
        if table == "transactions_raw":
            lat, lon = number_or_null("lat"), number_or_null("longitude")
            rules += [
                ("amount", "type", F.col("amount").isNotNull() & ~trim_ws("amount").rlike(AMOUNT_FITS)),
                ("declined", "type", F.col("declined").isNotNull() & ~trim_ws("declined").rlike(INTEGER_TEXT)),
                ("lat", "type", F.col("lat").isNotNull() & ~F.coalesce(F.abs(lat) < 100, F.lit(False))),
                ("longitude", "type", F.col("longitude").isNotNull() & ~F.coalesce(F.abs(lon) < 1000, F.lit(False))),
                ("timestamp", "type", F.col("timestamp").isNotNull() & parse_transaction_ts("timestamp").isNull()),
            ]
        parts.append(quality.violation_counts(raw[table], table, rules))
    return _union(parts)


PRIMARY_KEYS = {
    "transactions_raw": "id",
    "companies_raw": "company_id",
    "american_users": "id",
    "european_users": "id",
    "credit_cards_raw": "id",
    "products_raw": "id",
}


def primary_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and repeated keys per raw table, plus both user files taken together as 'users'."""
    parts = [quality.check_primary_key(raw[t], t, k) for t, k in PRIMARY_KEYS.items()]
    users = raw["american_users"].select("id").unionByName(raw["european_users"].select("id"))
    parts.append(quality.check_primary_key(users, "users", "id"))
    return _union(parts)


def foreign_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct trimmed child keys without a parent, per link; NULL children are allowed."""
    tx, cards = raw["transactions_raw"], raw["credit_cards_raw"]
    user_ids = raw["american_users"].select(trim_ws("id").alias("k")).unionByName(
        raw["european_users"].select(trim_ws("id").alias("k")))
    products = raw["products_raw"].select(trim_ws("id").try_cast("bigint").alias("k"))
    elements = tx.select(F.explode(split_id_list("product_ids")).alias("k"))
    return _union([
        quality.check_foreign_key(tx.select(trim_ws("card_id").alias("k")),
                                  cards.select(trim_ws("id").alias("k")), "transaction_card"),
        quality.check_foreign_key(tx.select(trim_ws("business_id").alias("k")),
                                  raw["companies_raw"].select(trim_ws("company_id").alias("k")), "transaction_company"),
        quality.check_foreign_key(tx.select(trim_ws("user_id").alias("k")), user_ids, "transaction_user"),
        quality.check_foreign_key(cards.select(trim_ws("user_id").alias("k")), user_ids, "card_user"),
        quality.check_foreign_key(elements, products, "basket_product"),
    ])


NULL_CHECK_PAIRS = (
    ("card_id", "raw_card_id"), ("business_id", "raw_business_id"), ("user_id", "raw_user_id"),
    ("transaction_ts", "raw_timestamp"), ("amount", "raw_amount"), ("declined", "raw_declined"),
    ("product_ids", "raw_product_ids"), ("lat", "raw_lat"), ("longitude", "raw_longitude"),
)


def nulls_after_cleaning(raw_tx: DataFrame) -> DataFrame:
    """NULLs per silver column and how many came from raw text the cleaning could not read."""
    clean = classify_transactions(raw_tx).where(F.col("reason").isNull())
    return quality.check_nulls(clean, NULL_CHECK_PAIRS)
