"""The stored daily sales aggregate and its refresh.

The aggregate has one row per day, so it stays small whatever the number of
transactions. A refresh of chosen days reads only those days' transactions,
and writes the aggregate anew with all its other days as they were stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import functions as F

from cardlake.plans.reports import daily_sales
from cardlake.plans.warehouse import Warehouse, builds
from cardlake.sources.tables import write_table


@builds("gold/daily_sales")
def write_daily_sales(wh: Warehouse) -> None:
    write_table(daily_sales(wh.table("gold/transactions")), wh.path("gold/daily_sales"))


def refresh_daily_sales(wh: Warehouse, days: Iterable[dt.date | str]) -> None:
    """Recompute exactly the given days; a day left without accepted sales disappears."""
    chosen = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in days]
    fresh = daily_sales(wh.table("gold/transactions").where(F.col("transaction_date").isin(chosen)))
    others = wh.table("gold/daily_sales").where(~F.col("sales_date").isin(chosen))
    target = f"{wh.root}/gold/daily_sales-{uuid.uuid4().hex[:8]}"
    write_table(others.unionByName(fresh), target)
    wh.replace("gold/daily_sales", target)
