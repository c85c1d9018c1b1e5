"""Changes to the star tables that last: a list of named changes, each applied once.

The star tables lie in a folder that outlasts the session. A finished change
leaves a marker that names the files of every table as it left them. The next
start, in any session, goes on after the last marker. A change only adds files,
so one that was stopped midway leaves no trace in the tables and is repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.changes import split_where
from cardlake.plans import maintenance
from cardlake.plans.star import STAR_TABLES
from cardlake.plans.warehouse import Warehouse
from cardlake.sources.tables import create_text_file, list_names, read_table, read_text_file, write_table

Change = Callable[[Warehouse], None]
FACT, CARDS, ARCHIVE = "star/fact_transactions", "star/dim_cards", "star/transactions_backup"
KEYS = {"dim_companies": "company_id", "dim_users": "user_key", "dim_cards": "card_id", "dim_date": "date_key",
        "fact_transactions": "transaction_id", "transactions_backup": "transaction_id"}
_LOAD = "load"


def _replace(wh: Warehouse, name: str, rows: DataFrame) -> None:
    path = f"{wh.root}/{name}-{uuid.uuid4().hex[:8]}"
    write_table(rows, path)
    wh.replace(name, path)


def _load(wh: Warehouse) -> None:
    for table in STAR_TABLES:
        wh.rebuild(f"star/{table}")
    _replace(wh, ARCHIVE, wh.table(FACT).select(*maintenance.ARCHIVE_COLUMNS).limit(0))


def insert(rows: Sequence[dict], as_of: dt.datetime) -> Change:
    """Add transactions with their missing companies, cards and dates, unless the fact or the archive holds them."""
    def change(wh: Warehouse) -> None:
        new = maintenance.new_fact_rows(wh.spark, rows, as_of)
        maintenance.insert_transactions(wh, new.join(wh.table(ARCHIVE).select("transaction_id"), "transaction_id", "left_anti").select(*new.columns))
    return change


def correct_ibans(pairs: Sequence[tuple[str, str]]) -> Change:
    return lambda wh: _replace(wh, CARDS, maintenance.update_card_iban(wh.table(CARDS), pairs))


def archive(before: dt.datetime) -> Change:
    """Move the transactions before a time from the fact to the archive."""
    def change(wh: Warehouse) -> None:
        old, rest = split_where(wh.table(FACT), F.col("transaction_ts") < F.lit(str(before)).cast("timestamp_ntz"))
        wh.append(ARCHIVE, old.join(wh.table(ARCHIVE).select("transaction_id"), "transaction_id", "left_anti"))
        _replace(wh, FACT, rest)
    return change


def _markers(spark: SparkSession, root: str) -> dict[str, str]:
    """Finished changes in order, each with its marker's path."""
    names = [n for n in list_names(spark, f"{root}/finished") if n.count(".") == 0]
    return {name.split("-", 1)[1]: f"{root}/finished/{name}" for name in names}


def _state(spark: SparkSession, marker: str) -> dict[str, list[str]]:
    return json.loads(read_text_file(spark, marker))


def open_star(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    """The star tables as the last finished change left them."""
    wh = Warehouse(spark, source_dir, root)
    for marker in list(_markers(spark, root).values())[-1:]:
        for name, paths in _state(spark, marker).items():
            wh.restore(name, paths)
    return wh


def _difference(spark: SparkSession, table: str, before: list[str], after: list[str]) -> tuple[int, int, int, int, int]:
    """Rows before, added, changed, removed and after. Files that both states share are only counted."""
    rows = read_table(spark, before).count()
    if after[:len(before)] == before:
        more = read_table(spark, after[len(before):]).count() if len(after) > len(before) else 0
        return rows, more, 0, 0, rows + more
    sides = []
    for side, paths in (("old", before), ("new", after)):
        df = read_table(spark, paths)
        digest = F.md5(F.to_json(F.struct(*df.columns)))
        sides.append(df.select(F.col(KEYS[table]).alias("key"), *[(digest if s == side else F.lit(None).cast("string")).alias(s) for s in ("old", "new")]))
    rows_of = sides[0].unionAll(sides[1]).groupBy("key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    found = rows_of.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("old") != F.col("new")), F.count_if(F.col("new").isNull())).first()
    return rows, *found, rows + found[0] - found[2]


def apply_changes(spark: SparkSession, source_dir: str, root: str, changes: Mapping[str, Change]) -> DataFrame:
    """Apply the changes that have not been applied yet, in order, to the star tables in ``root``.

    The tables are loaded from the export first if ``root`` holds none. One
    row per table compares the state before the first change of the list with
    that after the last: table_name, rows_before, rows_added, rows_changed,
    rows_removed, rows_after. One list is applied at a time. A change is known
    by its name, in letters, digits and hyphens.
    """
    for name, change in {_LOAD: _load, **changes}.items():
        finished = _markers(spark, root)
        if name not in finished:
            wh = open_star(spark, source_dir, root)
            change(wh)
            state = {f"star/{table}": wh.paths(f"star/{table}") for table in KEYS}
            create_text_file(spark, f"{root}/finished/{len(finished):06d}-{name}", json.dumps(state))
    finished = _markers(spark, root)
    places = [list(finished).index(name) for name in changes] or [0]
    before, after = (_state(spark, list(finished.values())[i]) for i in (max(0, min(places) - 1), max(places)))
    rows = [(table, *_difference(spark, table, before[f"star/{table}"], after[f"star/{table}"])) for table in KEYS]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_added long, rows_changed long, rows_removed long, rows_after long")
