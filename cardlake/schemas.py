"""Declared schemas of the raw exports and of the typed tables built from them.

Raw exports are all text, in delivered column order: nothing is inferred, so
PINs and postal codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType


def text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


RAW_SCHEMAS: dict[str, StructType] = {
    "transactions_raw": text_schema(
        "id", "card_id", "business_id", "timestamp", "amount", "declined",
        "product_ids", "user_id", "lat", "longitude",
    ),
    "companies_raw": text_schema("company_id", "company_name", "phone", "email", "country", "website"),
    "american_users": text_schema(
        "id", "name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address",
    ),
    "european_users": text_schema(
        "id", "name", "surname", "phone", "email", "birth_date", "country", "city", "postal_code", "address",
    ),
    "credit_cards_raw": text_schema(
        "id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2", "expiring_date",
    ),
    "products_raw": text_schema("id", "product_name", "price", "colour", "weight", "warehouse_id"),
}

# Delimited-text layout of each export when it arrives as a file: separator and
# quote character ("" turns quoting off).
CSV_LAYOUT: dict[str, dict[str, str]] = {
    "transactions_raw": {"sep": ";", "quote": ""},
    "companies_raw": {"sep": ",", "quote": ""},
    "american_users": {"sep": ",", "quote": '"'},
    "european_users": {"sep": ",", "quote": '"'},
    "credit_cards_raw": {"sep": ",", "quote": '"'},
    "products_raw": {"sep": ",", "quote": '"'},
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The warehouse's own log of when each transaction row arrived.
RECEIPT_SCHEMA = text_schema("transaction_id", "received_at")

SILVER_TRANSACTION_COLUMNS = (
    "transaction_id", "card_id", "business_id", "user_id", "transaction_ts", "amount",
    "declined", "product_ids", "lat", "longitude",
)

GOLD_TRANSACTION_COLUMNS = (
    "transaction_id", "card_id", "business_id", "declined", "product_ids", "user_id", "lat",
    "longitude", "transaction_ts", "amount", "transaction_date",
)

FACT_COLUMNS = (
    "transaction_id", "card_id", "company_id", "user_key", "transaction_ts", "amount", "declined",
    "product_ids", "lat", "longitude", "date_key",
)

# Declared maximum lengths of the star schema's text columns, per raw table.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "companies_raw": {
        "company_id": 15, "company_name": 255, "phone": 30, "email": 100, "country": 100, "website": 255,
    },
    "credit_cards_raw": {"id": 20, "user_id": 20, "iban": 34, "pan": 30, "pin": 4, "cvv": 3},
    "transactions_raw": {"id": 36, "card_id": 20, "business_id": 15, "product_ids": 255},
}
