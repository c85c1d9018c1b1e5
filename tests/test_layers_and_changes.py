"""Round trips, restarts and laws of the layer, change and stream jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlake.operators import quality
from cardlake.operators.sketches import approx_distinct
from cardlake.plans import aggregates, jobs, layers, maintenance, reports
from cardlake.plans.analytics import approx_amount_quantiles, approx_distinct_cards_per_company, shared_iban_groups
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import RAW_SCHEMAS
from cardlake.sources.exports import SchemaMismatch, csv_load, parquet_load
from cardlake.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def wh(spark, data_root, tmp_path_factory):
    return Warehouse(spark, f"{data_root}/sf0.01", str(tmp_path_factory.mktemp("wh")))


def test_csv_load_quotes_crlf_and_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "cards.csv")
    with open(path, "w", newline="") as f:  # made-up card rows for the test
        f.write('id,pin,note\r\nCcU-1,0042,"x ""y"", z"\r\nCcU-2,0001,\r\n')
    df = csv_load(spark, path, spark.createDataFrame([], "id string, pin string, note string").schema)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("CcU-1", "0042", 'x "y", z'), ("CcU-2", "0001", None)]


def test_csv_load_fails_on_surplus_fields(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n3,4,5\n")
    df = csv_load(spark, path, spark.createDataFrame([], "a string, b string").schema)
    with pytest.raises(Exception):
        write_table(df, os.path.join(scratch, "out"))


def test_parquet_load_rejects_other_columns(spark, data_root):
    with pytest.raises(SchemaMismatch):
        parquet_load(spark, f"{data_root}/sf0.001/companies_raw.parquet", RAW_SCHEMAS["products_raw"])


def test_bronze_load_counts_and_rerun(wh):
    first = {r.table_name: (r.rows_read, r.rows_written) for r in layers.bronze_load(wh).collect()}
    second = {r.table_name: (r.rows_read, r.rows_written) for r in layers.bronze_load(wh).collect()}
    assert first == second and all(a == b for a, b in first.values())


def test_silver_law_and_gold_layout(spark, wh):
    raw = wh.raw("transactions_raw")
    silver = wh.table("silver/transactions")
    quarantine = wh.table("silver/transactions_quarantine")
    assert silver.select("transaction_id").distinct().count() == silver.count()
    assert silver.count() + quarantine.distinct().count() == raw.distinct().count()
    gold_path = wh.path("gold/transactions")
    wh.ensure("gold/transactions")
    assert all(n.startswith("transaction_date=") for n in os.listdir(gold_path.replace("file:", "")) if not n.startswith(("_", ".")))
    recent = reports.trailing_days(wh.table("gold/transactions"), "2024-12-31", 30)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_date" in plan


def test_only_rows_with_repeated_ids_are_moved_for_the_cleaning(spark):
    row = ("CcU-1", "b-1", "2021-03-04 11:00:00", "5.00", "0", "1", "1", "1.5", "2.5")  # made up for the test
    ids = [f"id-{i}" for i in range(300)]
    rows = [(i, *row) for i in ids] + [("twice", *row)] * 2 + [("other", *row), ("other", "CcU-2", *row[1:])]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["transactions_raw"]).select(*layers.RAW_TX_COLUMNS).coalesce(1)
    found = [(r.transaction_id, r.reason) for r in layers.classify_transactions(raw).collect()]
    assert found[:300] == [(i, None) for i in ids]  # a shuffle would have changed their order
    assert sorted(found[300:], key=str) == [("other", "conflicting_id")] * 2 + [("twice", None)]


def test_redate_spreads_days(spark, wh):
    moved = layers.redate_transactions(wh.table("silver/transactions"), dt.date(2024, 12, 31), 50, seed=1)
    days = moved.groupBy(F.to_date("transaction_ts").alias("d")).count().collect()
    fair = moved.count() / 50
    assert len(days) == 50 and all(fair / 2 <= r["count"] <= fair * 2 for r in days)
    assert min(r.d for r in days) == dt.date(2024, 11, 12) and max(r.d for r in days) == dt.date(2024, 12, 31)
    again = layers.redate_transactions(wh.table("silver/transactions").repartition(5), dt.date(2024, 12, 31), 50, seed=1)
    assert moved.exceptAll(again).count() == 0


def test_refresh_changes_exactly_the_given_days(spark, wh, scratch):
    """Two days of one month lose their transactions; each keeps its stored total until its own refresh."""
    own = wh.fork(scratch)
    first, second = dt.date(2020, 6, 15), dt.date(2020, 6, 16)
    before = {r.sales_date: r.total_sales for r in own.table("gold/daily_sales").collect()}
    own.ensure("gold/transactions")
    gold = own.table("gold/transactions").where(~F.col("transaction_date").isin(first, second))
    write_table(gold, f"{scratch}/changed", ["transaction_date"])
    own.replace("gold/transactions", f"{scratch}/changed")
    for days, gone in (([first, "2030-01-01"], {first}), ([second], {first, second})):
        aggregates.refresh_daily_sales(own, days)
        stored = {r.sales_date: r.total_sales for r in own.table("gold/daily_sales").collect()}
        assert gone <= set(before) and stored == {d: v for d, v in before.items() if d not in gone}


def test_archive_is_restartable(spark, wh, scratch):
    fact = wh.table("star/fact_transactions")
    cond = F.col("transaction_ts") < F.lit(dt.datetime(2016, 1, 1))
    archive, nxt = os.path.join(scratch, "archive"), os.path.join(scratch, "next")
    maintenance.archive_transactions(fact, archive, nxt, cond)
    again = maintenance.archive_transactions(fact, archive, nxt, cond)
    remaining = read_table(spark, nxt)
    assert again.count() == fact.where(cond).count()
    assert remaining.count() + again.count() == fact.count()
    assert remaining.join(again, "transaction_id").count() == 0


def test_rows_that_stay_are_not_shuffled_to_archive_others(spark):
    rows = spark.sql("SELECT concat('t-', id) AS transaction_id, id AS amount FROM range(2000)")
    gone = spark.sql("SELECT concat('t-', id * 3) AS transaction_id FROM range(400)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rest = maintenance._without(rows, gone)
        shuffled = rest._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(transaction_id")[1]
        assert "BroadcastHashJoin" in shuffled  # the look into the bitmap comes before the shuffle
        assert sorted(r.amount for r in rest.collect()) == [i for i in range(2000) if i % 3 or i >= 1200]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_inserted_transactions_reach_fact_dimensions_and_dates_once(spark, wh, scratch):
    """Made-up rows: one with unknown keys on a new day, one with known keys, one whose id the fact holds."""
    own = wh.fork(scratch)
    held = own.table("star/fact_transactions").where("card_id is not null and company_id is not null").first()
    known = {"card_id": own.table("star/dim_cards").first().card_id, "company_id": own.table("star/dim_companies").first().company_id}
    rows = maintenance.new_fact_rows(spark, [
        {"transaction_id": "new-1", "card_id": "CcU-none", "company_id": "b-none"}, {"transaction_id": "new-2", **known},
        {"transaction_id": held.transaction_id, "card_id": "CcU-other"},
    ], dt.datetime(2031, 5, 6, 7))
    tables = ("fact_transactions", "dim_companies", "dim_cards", "dim_date")
    before, files = {t: own.table(f"star/{t}").count() for t in tables}, files_under(wh.root)
    stubs = {tuple(r) for r in maintenance.insert_transactions(own, rows).collect()}
    assert stubs == {("dim_companies", "b-none"), ("dim_cards", "CcU-none")}
    assert maintenance.insert_transactions(own, rows).isEmpty()
    gained = {t: own.table(f"star/{t}").count() - before[t] for t in tables}
    assert gained == {"fact_transactions": 2, "dim_companies": 1, "dim_cards": 1, "dim_date": 1}
    assert own.table("star/dim_date").where("full_date = '2031-05-06'").count() == 1
    assert files_under(wh.root) == files and wh.table("star/dim_cards").count() == before["dim_cards"]


def test_update_and_drop_leave_other_rows(spark, wh):
    cards = wh.table("star/dim_cards")
    updated = maintenance.update_card_iban(cards, [("CcU-1000", "ZZ00123456789012345678"), ("nope", "x")])
    assert updated.count() == cards.count()
    assert updated.where("card_id = 'CcU-1000'").first().iban == "ZZ00123456789012345678"
    assert updated.where("card_id <> 'CcU-1000'").exceptAll(cards.where("card_id <> 'CcU-1000'")).count() == 0
    with pytest.raises(ValueError):
        maintenance.update_card_iban(cards, [("a", "1"), ("a", "2")])
    dropped = maintenance.drop_card_number(cards)
    assert "pan" not in dropped.columns and dropped.count() == cards.count()


def test_foreign_key_null_handling(spark):
    child = spark.createDataFrame([("a",), ("zz",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert quality.check_foreign_key(child, parent, "l").count() == 1
    assert quality.check_foreign_key(child, parent, "l", allow_null=False).count() == 2


def test_sketch_error_bounds(spark, wh):
    gold = wh.table("gold/transactions")
    approx = approx_distinct_cards_per_company(gold)
    exact = gold.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.countDistinct("card_id").alias("cards"), F.countDistinct("user_id").alias("users"))
    for r in approx.join(exact, "business_id").collect():
        for est, true in ((r.approx_cards, r.cards), (r.approx_users, r.users)):
            assert est == true if true < 100 else abs(est - true) <= 0.06 * true
    amounts = reports.accepted(gold).where(F.col("business_id").isNotNull())
    q = approx_amount_quantiles(gold).collect()
    ranks = {b: sorted(x.amount for x in rows) for b, rows in
             _group(amounts.select("business_id", "amount").collect()).items()}
    for r in q:
        vals = ranks[r.business_id]
        for target, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v) / len(vals)
            at_or_below = sum(1 for x in vals if x <= v) / len(vals)
            assert v in vals and below <= target + 0.01 and at_or_below >= target - 0.01


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r.business_id, []).append(r)
    return out


def test_shared_iban_groups_match_union_find(spark):
    # Made-up card rows for the test: users 1-2-3 linked through two IBANs, 10 alone, 'x' non-integer.
    cards = spark.createDataFrame([
        ("c1", "1", "ZZ 11"), ("c2", "2", "zz11"), ("c3", "2", "ZZ22"), ("c4", "3", "ZZ22"),
        ("c5", "10", "ZZ33"), ("c6", "x", "ZZ44"), ("c7", "3 ", "ZZ44"), ("c8", None, "ZZ11"), ("c9", "7", None),
    ], "id string, user_id string, iban string")
    got = {r.user_id: (r.group_id, r.group_size) for r in shared_iban_groups(cards).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "x": ("1", 4), "10": ("10", 1)}


def same(got, expected):
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def silent_cards(silver, days):
    uses = silver.where("card_id is not null").select("card_id", F.col("transaction_ts").alias("last_use")).distinct()
    following = F.lead("last_use").over(Window.partitionBy("card_id").orderBy("last_use"))
    alerts = uses.withColumns({"alert_at": F.expr(f"last_use + INTERVAL {days} DAYS"), "following": following})
    return alerts.where("(following is null or following > alert_at) and alert_at <= timestamp_ntz'2025-01-01'").drop("following")


def assert_store_equals_batch(store, raw):
    silver = layers.silver_transactions(raw)
    daily = reports.daily_sales(layers.gold_transactions(silver))
    assert same(store.silver(), silver) and same(store.quarantine(), layers.transactions_quarantine(raw))
    assert same(store.daily_sales(), daily) and same(store.card_status(), reports.card_status(silver))
    assert same(store.silent_cards(dt.datetime(2025, 1, 1)), silent_cards(silver, 90))
    hours = silver.where("business_id is not null").groupBy("business_id", F.date_trunc("hour", "transaction_ts").alias("h"))
    assert same(store.company_hourly().select("business_id", F.col("window_start").cast("timestamp").alias("h"), "attempts"),
                hours.agg(F.count("*").alias("attempts")))


def with_conflicts(raw):
    """The rows, and made-up second versions of some of them, which come in other batches."""
    changed = raw.where(F.crc32("id") % 20 == 0).withColumn("amount", F.lit("1.23"))
    return raw.unionByName(changed).checkpoint()


def files_under(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs
            if f.endswith(".parquet")}


def test_distinct_estimates_do_not_depend_on_partitions(spark):
    rows = spark.range(30_300).select(F.when(F.col("id") < 300, "few").otherwise("many").alias("k"), F.col("id").cast("string").alias("v"))
    found = [{r.k: r.n for r in rows.repartition(n).groupBy("k").agg(approx_distinct("v").alias("n")).collect()} for n in (1, 3, 8)]
    assert found[0] == found[1] == found[2] and found[0]["few"] == 300 and abs(found[0]["many"] - 30_000) < 1_500


def test_changed_tables_take_the_place_of_the_old_ones(spark, data_root, scratch):
    own = Warehouse(spark, f"{data_root}/sf0.001", scratch)
    rows = own.table("star/fact_transactions").count()
    for _ in range(2):
        archive = jobs.archive_in(own, dt.datetime(2016, 1, 1))
        fact = own.table("star/fact_transactions")
        assert archive.count() + fact.count() == rows and archive.count() > 0
        assert fact.join(archive, "transaction_id").isEmpty()
    jobs.replace_cards(own, maintenance.drop_card_number(own.table("star/dim_cards")))
    assert "pan" not in own.table("star/dim_cards").columns
