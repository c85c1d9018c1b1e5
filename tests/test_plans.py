"""Plan checks: no Python in the data path, filters reach the scan, SQL functions inline."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardlake.functions.sql_functions import register_tax_function
from cardlake.plans import jobs
from cardlake.plans.baskets import baskets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "vip_customers", "nth_purchase", "marketing_tiers", "card_status", "company_daily_kpis", "sales_in_band_on_dates",
    "raw_top_sales_days", "check_schema_violations", "transactions_by_country", "user_moving_average",
])
def test_no_python_in_plan(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(jobs.sales_in_band_on_dates(spark, f"{data_root}/sf0.001"))
    assert "In(date_key, [20150429,20180720,20240313])" in plan
    assert "GreaterThanOrEqual(amount,350.00)" in plan
    recent = plan_of(jobs.company_recent_activity(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(business_id,b-1001)" in recent


def test_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.selling_country_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<company_id:string,declined:boolean>" in plan


def test_fact_windows_are_partitioned(spark, data_root):
    for name in ("card_history", "purchase_sequence", "card_status", "nth_purchase"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "Exchange SinglePartition" not in plan, name


def test_sql_tax_function(spark):
    register_tax_function(spark)
    got = spark.sql("SELECT apply_tax(100), apply_tax(0.05), apply_tax(NULL)").first()
    assert tuple(got) == (Decimal("121.000000000"), Decimal("0.061000000"), None)


def test_baskets_look_products_up_instead_of_comparing_them_with_the_catalogue(spark):
    products = spark.range(1, 801).withColumnRenamed("id", "product_id")
    rows = spark.createDataFrame([([3, 3, 900, 1],), ([900],), (None,)], "product_ids array<long>")
    found = baskets(rows, products)
    assert [r["items"] for r in found.collect()] == [[3, 1]]
    assert "array_intersect" not in plan_of(found) and " INSET " in plan_of(found)
