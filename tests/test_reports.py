"""Report rules on tiny hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cardlake.plans import reports

T = dt.datetime


def gold_rows(spark, rows):
    schema = ("transaction_id string, card_id string, business_id string, declined boolean, product_ids array<bigint>, "
              "user_id string, lat double, longitude double, transaction_ts timestamp_ntz, amount decimal(28,9), "
              "transaction_date date")
    return spark.createDataFrame([(*r, r[-2].date()) for r in rows], schema)


def test_card_status_needs_n_declines(spark):
    rows = []
    for card, flags in {"A": [1, 1, 1, 0], "B": [1, 1, 0], "C": [1, 1]}.items():
        for i, f in enumerate(flags):  # newest first
            rows.append((f"{card}{i}", card, "b-1", bool(f), [], "u", None, None, T(2024, 1, 10 - i), D(1)))
    fact = gold_rows(spark, rows).withColumnRenamed("business_id", "company_id")
    got = {r.card_id: r.status for r in reports.card_status(fact).collect()}
    assert got == {"A": "inactive", "B": "active", "C": "active"}


def test_nth_purchase_and_moving_average(spark):
    amounts = [10, 20, 60, 99]
    rows = [(f"t{i}", "c", "b", False, [], "u1", None, None, T(2024, 1, i + 1), D(a)) for i, a in enumerate(amounts)]
    rows += [("x1", "c", "b", False, [], "u2", None, None, T(2024, 1, 1), D(5)),
             ("x2", "c", "b", False, [], "u2", None, None, T(2024, 1, 2), D(6)),
             ("x3", "c", "b", None, [], "u2", None, None, T(2024, 1, 3), D(7))]
    gold = gold_rows(spark, rows)
    users = spark.createDataFrame([("u1", "Ann", "Lee", "a@x"), ("u2", "Bo", None, "b@x")],
                                  "user_id string, name string, surname string, email string")
    got = reports.nth_purchase(gold, users).collect()
    assert [(r.user_id, r.full_name, r.nth_amount, r.avg_first_n) for r in got] == [("u1", "Ann Lee", D("60"), D("30.00"))]
    avg = {r.transaction_id: r.moving_avg for r in reports.user_moving_average(gold).collect()}
    assert avg["t0"] == D("10.00") and avg["t1"] == D("15.00") and avg["t3"] == D("59.67")


def test_velocity_and_year_to_date(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 1), D(100)), (dt.date(2020, 1, 5), D(150)), (dt.date(2020, 1, 6), D(0)),
         (dt.date(2020, 1, 7), D(10))], "sales_date date, total_sales decimal(38,2)")
    v = [r.pct_change for r in reports.sales_velocity(daily).orderBy("sales_date").collect()]
    assert v == [None, D("50.00"), D("-100.00"), None]
    ytd = spark.createDataFrame([(dt.date(2020, 12, 30), D(10)), (dt.date(2020, 12, 31), D(20)),
                                 (dt.date(2021, 1, 1), D(5))], "sales_date date, total_sales decimal(38,2)")
    assert [r.ytd_total for r in reports.sales_year_to_date(ytd).orderBy("sales_date").collect()] == [
        D("10.00"), D("30.00"), D("5.00")]


def test_thresholds_are_strict(spark):
    rows = [(f"t{i}", "c", "b", False, [], "u1", None, None, T(2024, 1, 1, 0, i), D(100)) for i in range(5)]
    gold = gold_rows(spark, rows)
    users = spark.createDataFrame([("u1", "A", "B", "e")], "user_id string, name string, surname string, email string")
    assert reports.vip_customers(gold, users, above=500).count() == 0
    assert reports.vip_customers(gold, users, above=499.99).count() == 1


def test_marketing_tier_with_only_declined_rows(spark):
    tx = spark.createDataFrame([("b-1", True, D("300.00")), ("b-2", False, D("260.00")), ("b-3", False, D("260.01"))],
                               "business_id string, declined boolean, amount decimal(10,2)")
    companies = spark.createDataFrame([(" b-1", "One", "1", "X"), ("b-2", "Two", "2", "Y"), ("b-3 ", "Three", "3", "Z")],
                                      "business_id string, company_name string, phone string, country string")
    got = {r.company_name: (r.avg_amount, r.tier) for r in reports.marketing_tiers(tx, companies).collect()}
    assert got == {"One": (None, "Standard"), "Two": (D("260.000"), "Standard"), "Three": (D("260.010"), "Premium")}
