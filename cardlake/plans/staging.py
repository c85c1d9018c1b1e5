"""Loading the exports from delimited text files into all-text staging tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardlake.schemas import RAW_SCHEMAS
from cardlake.sources.exports import csv_load_many, csv_load_mapped
from cardlake.sources.tables import read_table, write_table


def load_staging(spark: SparkSession, folder: str, root: str) -> dict[str, int]:
    """Replace the staging tables under ``root`` by the exports in ``folder``; returns each table's row count.

    ``folder`` holds one file or folder ``<table>.csv`` per export with a
    header row in every file: transactions separated by ``;`` with columns in
    any order, the others by ``,``. Both user files go into one table. Values
    may hold separators, quotes and line breaks if they are quoted. Empty text
    becomes NULL; a record with missing or surplus fields fails the load.
    """
    def file(table: str) -> str:
        return f"{folder}/{table}.csv"

    loads = {"transactions": csv_load_mapped(spark, file("transactions_raw"), RAW_SCHEMAS["transactions_raw"], line_breaks=True)}
    for name, tables in {"users": ["american_users", "european_users"], "companies": ["companies_raw"],
                         "credit_cards": ["credit_cards_raw"], "products": ["products_raw"]}.items():
        loads[name] = csv_load_many(spark, [file(t) for t in tables], RAW_SCHEMAS[tables[0]], line_breaks=True)
    counts = {}
    for name, rows in loads.items():
        write_table(rows, f"{root}/{name}")
        counts[name] = read_table(spark, f"{root}/{name}").count()
    return counts
