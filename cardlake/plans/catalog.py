"""Lasting names for the warehouse's tables and views, which any later session can read.

A catalog is a folder of small numbered files. Each lists where every table's
files lie, and the one with the highest number counts. Publishing writes the
tables first and the list last, so readers see either the old state or the new.
Files of older states are kept, for readers that opened them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import aggregates, layers, reports
from cardlake.plans.warehouse import Warehouse
from cardlake.sources.tables import create_text_file, list_names, read_table, read_text_file

TABLES = {
    "silver_transactions": "silver/transactions", "silver_products": "silver/products", "silver_users": "silver/users",
    "silver_companies": "silver/companies", "silver_cards": "silver/cards", "gold_transactions": "gold/transactions",
    "gold_transaction_lines": "gold/transaction_lines", "gold_product_sales": "gold/product_sales",
    "dim_companies": "star/dim_companies", "dim_users": "star/dim_users", "dim_cards": "star/dim_cards",
    "dim_date": "star/dim_date", "fact_transactions": "star/fact_transactions", "daily_sales": "gold/daily_sales",
}
# A view is a report over published tables, worked out whenever it is read.
VIEWS = {
    "marketing_summary": (reports.marketing_summary, ("fact_transactions", "dim_companies")),
    "marketing_tiers": (reports.marketing_tiers, ("silver_transactions", "silver_companies")),
    "card_history": (reports.card_history, ("fact_transactions",)),
}


def publish(wh: Warehouse, root: str) -> None:
    """Build what is missing in the warehouse and make its current tables those that the catalog names."""
    for table in TABLES.values():
        wh.ensure(table)
    paths = {name: wh.paths(table) for name, table in TABLES.items()}
    if _current(wh.spark, root) != paths:
        lists = _lists(wh.spark, root)
        number = int(lists[-1].split(".")[0]) + 1 if lists else 0
        create_text_file(wh.spark, f"{root}/{number:09d}.json", json.dumps(paths))


def _lists(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_names(spark, root) if name.endswith(".json")]


def _current(spark: SparkSession, root: str) -> dict[str, list[str]] | None:
    lists = _lists(spark, root)
    return json.loads(read_text_file(spark, f"{root}/{lists[-1]}")) if lists else None


def _table(spark: SparkSession, paths: dict[str, list[str]], name: str) -> DataFrame:
    return read_table(spark, paths[name], layers.GOLD_SCHEMA if name == "gold_transactions" else None)


def open_catalog(spark: SparkSession, root: str) -> dict[str, str]:
    """Make every published name readable in this session with ``spark.table(name)`` or SQL; returns their kinds."""
    paths = _current(spark, root)
    if paths is None:
        raise ValueError(f"nothing has been published in {root}")
    for name in TABLES:
        _table(spark, paths, name).createOrReplaceTempView(name)
    for name, (report, inputs) in VIEWS.items():
        report(*[_table(spark, paths, t) for t in inputs]).createOrReplaceTempView(name)
    return {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read every published name back in a new session and count its rows."""
    later = spark.newSession()
    counts = [(name, kind, later.table(name).count()) for name, kind in open_catalog(later, root).items()]
    return spark.createDataFrame(counts, "name string, kind string, row_count bigint")
