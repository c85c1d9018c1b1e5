"""User changes, lasting names, text staging and the forecast, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
from decimal import Decimal

import pytest

from cardlake.plans import catalog, sales_insight, users
from cardlake.plans.staging import load_staging
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import RAW_SCHEMAS
from cardlake.sources.tables import read_table

# One row per list; columns that are not given are NULL. All values are made up.
EXPORTS = {
    "transactions_raw": [
        {"id": "T1", "card_id": "C1", "business_id": "b-1", "timestamp": "2024-01-01 10:00:00", "amount": "10.00",
         "declined": "0", "product_ids": "1, 2", "user_id": "1"},
        {"id": "T2", "card_id": " C1 ", "business_id": "b-1", "timestamp": "2024-01-02 10:00:00", "amount": "20.00",
         "declined": "0", "product_ids": "2", "user_id": None},
        {"id": "T3", "card_id": "C2", "business_id": "b-1", "timestamp": "2024-01-02 11:00:00", "amount": "30.00",
         "declined": "0", "product_ids": "1", "user_id": "2"},
        {"id": "T4", "card_id": None, "business_id": "b-1", "timestamp": "2024-01-03 11:00:00", "amount": "40.00",
         "declined": "1", "product_ids": None, "user_id": None},
    ],
    "companies_raw": [{"company_id": "b-1", "company_name": 'Say "hi"; Ltd', "phone": "a,b\nc", "country": " Spain"}],
    "american_users": [{"id": "1 ", "name": "Ab", "birth_date": "feb 07, 1988", "country": "canada "},
                       {"id": "3", "name": "Ef", "birth_date": "Feb 30, 1988", "country": "U%"}],
    "european_users": [{"id": "2", "name": "Cd", "birth_date": "n/a", "country": "Spain"}],
    "credit_cards_raw": [{"id": "C1", "user_id": "1", "pan": "0"}, {"id": "C2", "user_id": None}],
    "products_raw": [{"id": "1", "price": "$1.00"}, {"id": "2", "price": "$2.00"}],
}


def write_exports(spark, folder, tables=EXPORTS):
    for table, rows in tables.items():
        names = RAW_SCHEMAS[table].names
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table]).write.mode("overwrite") \
            .parquet(f"{folder}/{table}.parquet")


@pytest.fixture()
def wh(spark, scratch):
    write_exports(spark, f"{scratch}/exports")
    return Warehouse(spark, f"{scratch}/exports", f"{scratch}/warehouse")


def test_erasing_reaches_cards_transactions_and_derived_tables(wh):
    before = wh.table("gold/transactions")
    counts = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_left) for r in users.erase_users(wh, ["1", "1", "99"]).collect()}
    assert counts == {"american_users": (2, 1, 1), "european_users": (1, 0, 1), "credit_cards_raw": (2, 1, 1),
                      "transactions_raw": (4, 2, 2)}
    assert {r.transaction_id for r in wh.table("gold/transactions").collect()} == {"T3", "T4"}
    assert {r.transaction_id for r in wh.table("star/fact_transactions").collect()} == {"T3", "T4"}
    assert before.count() == 4  # a reader of the old state can finish
    again = users.erase_users(wh, ["1"]).where("rows_deleted > 0")
    assert again.count() == 0


def test_erased_rows_leave_the_disk_once_unused_files_go(spark, wh):
    def files_with_erased_rows():
        files = glob.glob(f"{wh.root.split('/derived-')[0]}/**/*.parquet", recursive=True)
        return {f for f in files if {"T1", "T2", "C1", "1 "} & {str(v) for row in spark.read.parquet(f).collect() for v in row}}

    wh.ensure("gold/transactions")
    wh.ensure("star/dim_cards")
    users.retype_birth_date(wh)
    users.erase_users(wh, ["1"])
    assert files_with_erased_rows()
    left = {t: wh.table(t).count() for t in ("silver/transactions", "silver/transactions_quarantine", "silver/users", "gold/transactions")}
    assert wh.remove_unused() and not files_with_erased_rows()
    assert {t: wh.table(t).count() for t in left} == left and wh.table("star/fact_transactions").count() == 2
    assert wh.remove_unused() == []


def test_birth_dates_are_retyped_once_and_lost_texts_listed(wh):
    changed = users.retype_birth_date(wh)
    assert {r.user_id: r.birth_date for r in changed.collect()} == {"1 ": dt.date(1988, 2, 7), "3": None, "2": None}
    assert {r.birth_date for r in wh.table("silver/users_lost_birth_dates").collect()} == {"Feb 30, 1988", "n/a"}
    assert users.retype_birth_date(wh).collect() == changed.collect()


def test_patterns_are_plain_text_and_the_first_fit_counts(wh):
    found = users.classify_users(wh.table("silver/users"), [("CANADA", "A"), ("can", "B"), ("%", "C")], "D").collect()
    assert {r.user_id: r.continent for r in found} == {"1 ": "A", "3": "C", "2": "D"}


def test_published_names_show_new_content_and_spare_readers(spark, scratch, wh):
    root = f"{scratch}/catalog"
    catalog.publish(wh, root)
    counts = {r.name: r.row_count for r in catalog.row_counts(spark, root).collect()}
    assert counts["silver_transactions"] == 4 and counts["daily_sales"] == 2 and counts["card_history"] == 3
    reader = spark.newSession()
    catalog.open_catalog(reader, root)
    opened = reader.table("silver_transactions")

    write_exports(spark, f"{scratch}/later", EXPORTS | {"transactions_raw": EXPORTS["transactions_raw"][:1]})
    catalog.publish(Warehouse(spark, f"{scratch}/later", f"{scratch}/warehouse-2"), root)
    counts = {r.name: r.row_count for r in catalog.row_counts(spark, root).collect()}
    assert counts["silver_transactions"] == 1 and counts["card_history"] == 1 and counts["marketing_summary"] == 1
    assert opened.count() == 4


def test_rebuilding_a_table_leaves_its_old_files(wh):
    old = wh.table("star/dim_users")
    wh.rebuild("star/dim_users")
    assert old.count() == wh.table("star/dim_users").count() == 3


def write_text_files(spark, folder):
    for table in EXPORTS:
        rows = spark.createDataFrame([tuple(r.get(n) for n in RAW_SCHEMAS[table].names) for r in EXPORTS[table]], RAW_SCHEMAS[table])
        sep = ","
        if table == "transactions_raw":
            rows, sep = rows.select(*sorted(rows.columns)).repartition(3), ";"
        rows.write.options(header=True, sep=sep, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
                           ignoreTrailingWhiteSpace=False).csv(f"{folder}/{table}.csv")


def test_text_exports_come_back_unchanged(spark, scratch):
    write_text_files(spark, f"{scratch}/files")
    for _ in range(2):  # a second load replaces the first
        counts = load_staging(spark, f"{scratch}/files", f"{scratch}/staging")
        assert counts == {"transactions": 4, "users": 3, "companies": 1, "credit_cards": 2, "products": 2}
    company = read_table(spark, f"{scratch}/staging/companies").first()
    assert (company.company_name, company.phone, company.email, company.country) == ('Say "hi"; Ltd', "a,b\nc", None, " Spain")
    got = {r.id: r.card_id for r in read_table(spark, f"{scratch}/staging/transactions").collect()}
    assert got == {"T1": "C1", "T2": " C1 ", "T3": "C2", "T4": None}


@pytest.mark.parametrize("record", ["p9;only two", "1;2;3;4;5;6;7;8;9;10;11"])
def test_malformed_text_records_fail_the_load(spark, scratch, record):
    write_text_files(spark, f"{scratch}/files")
    header = ";".join(sorted(RAW_SCHEMAS["transactions_raw"].names))
    with open(f"{scratch}/files/transactions_raw.csv/part-extra.csv", "w") as f:
        f.write(f"{header}\n{record}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_staging(spark, f"{scratch}/files", f"{scratch}/staging")


def test_forecast_follows_trend_and_week(spark):
    start = dt.date(2023, 1, 2)

    def sales(i):
        return 1000 + i + 200 * math.sin(2 * math.pi * (i % 7) / 7)

    daily = spark.createDataFrame([(start + dt.timedelta(i), Decimal(f"{sales(i):.2f}")) for i in range(420)],
                                  "sales_date date, total_sales decimal(38,2)")
    got = sales_insight.daily_sales_forecast(daily).collect()
    assert [r.sales_date for r in got] == [start + dt.timedelta(420 + i) for i in range(30)]
    assert all(abs(float(r.expected_sales) - sales(420 + i)) < 20 and r.low <= r.expected_sales <= r.high for i, r in enumerate(got))
    assert sales_insight.daily_sales_forecast(daily.limit(0)).collect() == []
