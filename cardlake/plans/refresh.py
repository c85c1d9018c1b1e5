"""The layered warehouse refresh: bronze, silver, gold, stored aggregate and views, in order.

Each run writes its tables to a folder of its own and records its finished
steps there. A run stopped midway is resumed by the next start, in any
session: it skips the recorded steps and repeats the one that was cut off.
After a complete run, or if the export has changed since, the next start
begins a new run; the tables of earlier runs stay readable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans import layers, reports
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import RAW_TABLES
from cardlake.sources.tables import file_state, list_names, publish_view, write_text_file

# Step -> the tables it writes.
STEPS: dict[str, tuple[str, ...]] = {
    "bronze_load": tuple(f"bronze/{t}" for t in RAW_TABLES),
    "silver_transactions": ("silver/transactions", "silver/transactions_quarantine"),
    "silver_products": ("silver/products",),
    "silver_users": ("silver/users",),
    "silver_companies": ("silver/companies",),
    "silver_cards": ("silver/cards",),
    "gold_transactions": ("gold/transactions",),
    "gold_transaction_lines": ("gold/transaction_lines",),
    "gold_product_sales": ("gold/product_sales",),
    "daily_sales_materialize": ("gold/daily_sales",),
}
_COMPLETE = "complete"


def _steps_done(spark: SparkSession, run: str) -> set[str]:
    return set(list_names(spark, f"{run}/_steps"))


def _open_run(spark: SparkSession, source_dir: str, run: str) -> Warehouse:
    """The tables that the run's finished steps wrote; later layers are built from the run's bronze copies."""
    wh = Warehouse(spark, source_dir, run)
    done = _steps_done(spark, run)
    wh.mark_built(*(table for step, tables in STEPS.items() if step in done for table in tables))
    if "bronze_load" in done:
        wh.read_raw_from({t: wh.path(f"bronze/{t}") for t in RAW_TABLES})
    return wh


def export_mark(spark: SparkSession, source_dir: str) -> str:
    """A short text that changes whenever the export does."""
    state = repr([file_state(spark, f"{source_dir}/{t}.parquet") for t in RAW_TABLES])
    return hashlib.sha256(state.encode()).hexdigest()[:12]


def _current_run(spark: SparkSession, source_dir: str, root: str) -> str:
    """The folder of the unfinished run over the export as it is now, or of a new run."""
    mark = export_mark(spark, source_dir)
    runs = list_names(spark, root)
    if runs and runs[-1].endswith(mark) and _COMPLETE not in _steps_done(spark, f"{root}/{runs[-1]}"):
        return f"{root}/{runs[-1]}"
    return f"{root}/run-{len(runs):06d}-{mark}"


def last_refresh(spark: SparkSession, source_dir: str, root: str) -> Warehouse | None:
    """The tables of the last complete run under ``root``, for any session to read; None before the first."""
    complete = [run for run in list_names(spark, root) if _COMPLETE in _steps_done(spark, f"{root}/{run}")]
    return _open_run(spark, source_dir, f"{root}/{complete[-1]}") if complete else None


def refresh_all(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Run every step in dependency order; one row per written table or view with its row count.

    ``root`` is a folder that outlasts the session, for this export alone. One
    refresh of it runs at a time.
    """
    run = _current_run(spark, source_dir, root)
    done = _steps_done(spark, run)
    for step, tables in STEPS.items():
        if step not in done:
            wh = _open_run(spark, source_dir, run)
            if step == "bronze_load":
                layers.bronze_load(wh)
            else:
                wh.ensure(tables[0])
            write_text_file(spark, f"{run}/_steps/{step}", "")
    wh = _open_run(spark, source_dir, run)
    written = {table.replace("/", "_"): wh.table(table) for step, tables in STEPS.items() for table in tables}
    written["transactions_quarantine"] = written.pop("silver_transactions_quarantine")
    written["daily_sales_materialize"] = written.pop("gold_daily_sales")
    written["marketing_tiers"] = publish_view(reports.marketing_tiers(wh.table("silver/transactions"), wh.table("silver/companies")), "marketing_tiers")
    written["marketing_summary"] = publish_view(
        reports.marketing_summary(wh.table("star/fact_transactions"), wh.table("star/dim_companies")), "marketing_summary")
    counts = [(name, df.count()) for name, df in written.items()]
    write_text_file(spark, f"{run}/_steps/{_COMPLETE}", "")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
