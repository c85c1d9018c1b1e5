"""Runnable jobs: each takes a Spark session and the folder of raw exports.

A job reads the raw exports of ``source_dir``, builds (once per process) the
layer and star tables it depends on under the session's shared folder
(``spark.checkpoint.dir``), and returns its result as a DataFrame. Jobs that
change tables work on a private copy so that other jobs keep seeing the
tables as loaded.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import quality
from cardlake.plans import aggregates, baskets, card_protection, card_time, card_use, catalog, decline_risk, hotspots, lasting_changes, layers, maintenance, networks, recommendations, reports, sales_insight, star, users
from cardlake.plans.refresh import export_mark, refresh_all
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import DECLARED_LENGTHS, RAW_TABLES, RECEIPT_SCHEMA
from cardlake.session import checkpoint_root, lasting_root
from cardlake.sources.exports import parquet_load
from cardlake.sources.scratch import stored
from cardlake.sources.tables import file_state, publish_view, read_table, write_table

AS_OF_DATE = dt.date(2024, 12, 31)
AS_OF_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
RISK_SPLIT = dt.datetime(2024, 1, 1)

_WAREHOUSES: dict[tuple[str, str], tuple[list, Warehouse]] = {}


def _slug(path: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", path.strip("/"))[-48:] or "source"


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The shared warehouse of ``source_dir`` for this process.

    When the export has changed since, a new warehouse takes its place, so
    every table built from it is built again. DataFrames over the old tables
    stay readable.
    """
    root = checkpoint_root(spark)
    key, state = (root, source_dir), [file_state(spark, f"{source_dir}/{table}.parquet") for table in RAW_TABLES]
    if key not in _WAREHOUSES or _WAREHOUSES[key][0] != state:
        _WAREHOUSES[key] = state, Warehouse(spark, source_dir, f"{root}/warehouse/{_slug(source_dir)}-{uuid.uuid4().hex[:8]}")
    return _WAREHOUSES[key][1]


def private_warehouse(spark: SparkSession, source_dir: str, *tables: str) -> Warehouse:
    """A warehouse for a job that changes ``tables``: it starts with the shared ones and keeps its changes to itself."""
    shared = warehouse(spark, source_dir)
    for table in tables:
        shared.ensure(table)
    return shared.fork(f"{checkpoint_root(spark)}/private/{_slug(source_dir)}-{uuid.uuid4().hex[:8]}")


# ---------------------------------------------------------------- layers

def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.bronze_load(warehouse(spark, source_dir))


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/transactions")


def transactions_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/transactions_quarantine")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/products")


def silver_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/users")


def silver_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/companies")


def silver_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver/cards")


def gold_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("gold/transactions")


def redate_transactions(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF_DATE, days: int = 50,
                        seed: int = 0) -> DataFrame:
    wh = warehouse(spark, source_dir)
    target = wh.path(f"silver/transactions_recent_{as_of.isoformat()}_{days}_{seed}")
    write_table(layers.redate_transactions(wh.table("silver/transactions"), as_of, days, seed), target)
    return read_table(spark, target)


def gold_transaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("gold/transaction_lines")


def gold_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("gold/product_sales")


def product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_ranking(warehouse(spark, source_dir).table("gold/product_sales"))


def apply_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.apply_tax(warehouse(spark, source_dir).table("silver/products"))


def daily_sales_materialize(spark: SparkSession, source_dir: str, days: Iterable[dt.date | str] = ()) -> DataFrame:
    """Store the daily totals anew, or refresh only the given days of those stored."""
    wh, days = warehouse(spark, source_dir), list(days)
    if days and wh.is_built("gold/daily_sales"):
        aggregates.refresh_daily_sales(wh, days)
    else:
        wh.rebuild("gold/daily_sales")
    return wh.table("gold/daily_sales")


def _stored_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("gold/daily_sales")


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_daily(spark, source_dir).orderBy(F.col("sales_date").desc())


def trailing_days_sales(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF_DATE, days: int = 30) -> DataFrame:
    return reports.trailing_days(warehouse(spark, source_dir).table("gold/transactions"), as_of, days)


def company_recent_activity(spark: SparkSession, source_dir: str, business_id: str = "b-1001",
                            as_of: dt.date = AS_OF_DATE, days: int = 30) -> DataFrame:
    return reports.company_recent_activity(warehouse(spark, source_dir).table("gold/transactions"), business_id, as_of, days)


def preview_transactions(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return reports.preview(warehouse(spark, source_dir).table("gold/transactions"), n)


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_all(spark, source_dir, f"{lasting_root(spark)}/refresh/{_slug(source_dir)}")


# ---------------------------------------------------------------- silver and gold reports

def marketing_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    view = reports.marketing_tiers(wh.table("silver/transactions"), wh.table("silver/companies"))
    return publish_view(view, "marketing_tiers")


def amount_statistics_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.amount_statistics_by_country(wh.table("silver/transactions"), wh.table("silver/companies"))


def vip_customers(spark: SparkSession, source_dir: str, above: float = 500) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.vip_customers(wh.table("gold/transactions"), wh.table("silver/users"), above)


def nth_purchase(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.nth_purchase(wh.table("gold/transactions"), wh.table("silver/users"), n)


def purchase_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.purchase_sequence(warehouse(spark, source_dir).table("gold/transactions"))


def user_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_moving_average(warehouse(spark, source_dir).table("gold/transactions"))


def company_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_daily_kpis(warehouse(spark, source_dir).table("gold/transactions"))


def top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_products(warehouse(spark, source_dir).table("gold/transaction_lines"), k)


def product_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_monthly_revenue(warehouse(spark, source_dir).table("gold/transaction_lines"))


def sales_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_velocity(_stored_daily(spark, source_dir))


def sales_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_year_to_date(_stored_daily(spark, source_dir))


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales_trend(_stored_daily(spark, source_dir))


def raw_top_sales_days(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 5) -> DataFrame:
    return reports.raw_top_sales_days(warehouse(spark, source_dir).raw("transactions_raw"), year, k)


def raw_band_on_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.raw_band_on_dates(wh.raw("transactions_raw"), wh.raw("companies_raw"))


def company_weekly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_insight.company_weekly_cohorts(warehouse(spark, source_dir).table("gold/transactions"))


def product_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return sales_insight.product_basket_pairs(wh.table("gold/transactions"), wh.table("silver/products"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    receipts = parquet_load(spark, f"{source_dir}/transaction_receipts.parquet", RECEIPT_SCHEMA)
    return sales_insight.late_arrival_report(warehouse(spark, source_dir).table("gold/transactions"), receipts)


def daily_sales_forecast(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    return sales_insight.daily_sales_forecast(_stored_daily(spark, source_dir), days)


def impossible_travel(spark: SparkSession, source_dir: str, max_kmh: float = 900) -> DataFrame:
    return card_use.impossible_travel(warehouse(spark, source_dir).table("gold/transactions"), max_kmh)


def decline_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_use.decline_features(warehouse(spark, source_dir).table("gold/transactions"))


def _scored_declines(spark: SparkSession, source_dir: str, split: dt.datetime) -> tuple[DataFrame, str]:
    """The scores, and where their model is stored."""
    features = stored(card_use.decline_features(warehouse(spark, source_dir).table("gold/transactions"), "transaction_ts"), "features")
    model = f"{checkpoint_root(spark)}/decline-risk/{_slug(source_dir)}-{uuid.uuid4().hex[:8]}"
    decline_risk.learn_decline_risk(features, split, model)
    return decline_risk.decline_risk_scores(features, split, model), model


def decline_risk_scores(spark: SparkSession, source_dir: str, split: dt.datetime = RISK_SPLIT) -> DataFrame:
    return _scored_declines(spark, source_dir, split)[0]


def decline_risk_error(spark: SparkSession, source_dir: str, split: dt.datetime = RISK_SPLIT) -> DataFrame:
    return decline_risk.decline_risk_error(*_scored_declines(spark, source_dir, split))


def card_sessions(spark: SparkSession, source_dir: str, pause: int = 30) -> DataFrame:
    return card_time.card_sessions(warehouse(spark, source_dir).table("gold/transactions"), pause)


def card_lifetimes(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF_TIME.date()) -> DataFrame:
    return card_time.card_lifetimes(warehouse(spark, source_dir).table("gold/transactions"), as_of)


def product_recommendations(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 1, 1), k: int = 10) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return recommendations.product_recommendations(wh.table("gold/transactions"), wh.table("silver/products"), as_of, k)


def spending_hotspots(spark: SparkSession, source_dir: str, radius_km: float = 25, min_payments: int = 10) -> DataFrame:
    return hotspots.spending_hotspots(warehouse(spark, source_dir).table("gold/transactions"), radius_km, min_payments)


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return baskets.frequent_baskets(wh.table("gold/transactions"), wh.table("silver/products"))


def company_lookalikes(spark: SparkSession, source_dir: str, min_similarity: float = 0.1) -> DataFrame:
    return networks.company_lookalikes(warehouse(spark, source_dir).table("gold/transactions"), min_similarity)


def company_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return networks.company_rank(warehouse(spark, source_dir).table("gold/transactions"))


def classify_users_by_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.classify_users(warehouse(spark, source_dir).table("silver/users"))


# ---------------------------------------------------------------- star schema

def _star(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return warehouse(spark, source_dir).table(f"star/{name}")


def dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "dim_companies")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "dim_users")


def dim_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "dim_cards")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "dim_date")


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, "fact_transactions")


def star_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_schema_load(warehouse(spark, source_dir))


def _fact_and_companies(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return _star(spark, source_dir, "fact_transactions"), _star(spark, source_dir, "dim_companies")


def selling_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.selling_countries(*_fact_and_companies(spark, source_dir))


def selling_country_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.selling_country_count(*_fact_and_companies(spark, source_dir))


def top_company_by_average(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    return reports.top_company_by_average(*_fact_and_companies(spark, source_dir), k)


def transactions_by_country(spark: SparkSession, source_dir: str, country: str = "Germany") -> DataFrame:
    return reports.transactions_by_country(*_fact_and_companies(spark, source_dir), country)


def companies_above_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.companies_above_average(*_fact_and_companies(spark, source_dir))


def companies_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.companies_without_transactions(*_fact_and_companies(spark, source_dir))


def heavy_users(spark: SparkSession, source_dir: str, more_than: int = 80) -> DataFrame:
    return reports.heavy_users(_star(spark, source_dir, "fact_transactions"), _star(spark, source_dir, "dim_users"),
                               more_than)


def average_by_iban(spark: SparkSession, source_dir: str, company_id: str = "b-1001") -> DataFrame:
    """Mean accepted amount per IBAN at every company named like ``company_id``'s company."""
    fact, companies = _fact_and_companies(spark, source_dir)
    name = companies.where(F.col("company_id") == F.lit(company_id)).select("company_name").scalar()
    return reports.average_by_iban(fact, _star(spark, source_dir, "dim_cards"), companies, name)


def top_sales_days(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_sales_days(_star(spark, source_dir, "fact_transactions"), _star(spark, source_dir, "dim_date"), k)


def sales_in_band_on_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_in_band_on_dates(*_fact_and_companies(spark, source_dir))


def company_capacity(spark: SparkSession, source_dir: str, at_least: int = 400) -> DataFrame:
    return reports.company_capacity(*_fact_and_companies(spark, source_dir), at_least)


def marketing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    view = publish_view(reports.marketing_summary(*_fact_and_companies(spark, source_dir)), "marketing_summary")
    return view.orderBy(F.col("avg_amount").desc(), "company_id")


def card_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(reports.card_history(_star(spark, source_dir, "fact_transactions")), "card_history")


def _card_status_table(spark: SparkSession, source_dir: str, n: int) -> DataFrame:
    wh = warehouse(spark, source_dir)
    target = wh.path(f"gold/card_status_{n}")
    if not wh.is_built(f"gold/card_status_{n}"):
        write_table(reports.card_status(wh.table("star/fact_transactions"), n), target)
        wh.mark_built(f"gold/card_status_{n}")
    return read_table(spark, target)


def card_status(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return _card_status_table(spark, source_dir, n)


def active_card_count(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return reports.active_card_count(_card_status_table(spark, source_dir, n))


def card_churn_risk(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    return card_use.card_churn_risk(_star(spark, source_dir, "fact_transactions"), n)


def expired_card_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_use.expired_card_use(_star(spark, source_dir, "fact_transactions"), _star(spark, source_dir, "dim_cards"))


def monthly_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, companies = _fact_and_companies(spark, source_dir)
    return reports.monthly_country_revenue(fact, companies, _star(spark, source_dir, "dim_date"))


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_sales_share(_star(spark, source_dir, "fact_transactions"), _star(spark, source_dir, "dim_date"))


def continent_quarter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.continent_quarter_sales(_star(spark, source_dir, "fact_transactions"),
                                           _star(spark, source_dir, "dim_users"), _star(spark, source_dir, "dim_date"))


# ---------------------------------------------------------------- quality

def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return quality.profile_tables({t: wh.raw(t) for t in RAW_TABLES})


def check_schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans.checks import schema_violations

    wh = warehouse(spark, source_dir)
    return schema_violations({t: wh.raw(t) for t in DECLARED_LENGTHS})


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans.checks import primary_keys

    wh = warehouse(spark, source_dir)
    return primary_keys({t: wh.raw(t) for t in RAW_TABLES})


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans.checks import foreign_keys

    wh = warehouse(spark, source_dir)
    return foreign_keys({t: wh.raw(t) for t in RAW_TABLES})


def check_nulls_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans.checks import nulls_after_cleaning

    return nulls_after_cleaning(warehouse(spark, source_dir).raw("transactions_raw"))


def check_time_range(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF_TIME, days: int = 50) -> DataFrame:
    return quality.check_time_range(warehouse(spark, source_dir).table("silver/transactions"), "transaction_ts", as_of, days)


def reconcile_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _star(spark, source_dir, "fact_transactions")
    parts = [
        quality.reconcile_dimension(fact, "company_id", _star(spark, source_dir, "dim_companies"), "company_id", "dim_companies"),
        quality.reconcile_dimension(fact, "card_id", _star(spark, source_dir, "dim_cards"), "card_id", "dim_cards"),
        quality.reconcile_dimension(fact, "user_key", _star(spark, source_dir, "dim_users"), "user_key", "dim_users"),
        quality.reconcile_dimension(fact, "date_key", _star(spark, source_dir, "dim_date"), "date_key", "dim_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return quality.reconcile_nested(wh.table("gold/transactions"), wh.table("gold/transaction_lines"),
                                    wh.table("silver/products"))


# ---------------------------------------------------------------- table changes

def archive_transactions(spark: SparkSession, source_dir: str, before: dt.datetime = dt.datetime(2016, 1, 1)) -> DataFrame:
    """Move transactions before a time from the fact to the archive, which is returned."""
    return archive_in(private_warehouse(spark, source_dir, "star/fact_transactions"), before)


def archive_in(wh: Warehouse, before: dt.datetime) -> DataFrame:
    """The same in a given warehouse, whose fact afterwards holds the other rows only."""
    rest = wh.path(f"star/fact_transactions_{uuid.uuid4().hex[:8]}")
    archive = maintenance.archive_transactions(
        wh.table("star/fact_transactions"), wh.path("star/transactions_backup"), rest,
        F.col("transaction_ts") < F.lit(str(before)).cast("timestamp_ntz"))
    wh.replace("star/fact_transactions", rest)
    return archive


def replace_cards(wh: Warehouse, cards: DataFrame) -> DataFrame:
    """Write ``cards`` as the warehouse's new card dimension."""
    target = wh.path(f"star/dim_cards_{uuid.uuid4().hex[:8]}")
    write_table(cards, target)
    wh.replace("star/dim_cards", target)
    return wh.table("star/dim_cards")


def update_card_iban(spark: SparkSession, source_dir: str,
                     pairs: tuple[tuple[str, str], ...] = (("CcU-1000", "ZZ00123456789012345678"),)) -> DataFrame:
    wh = private_warehouse(spark, source_dir, "star/dim_cards")
    return replace_cards(wh, maintenance.update_card_iban(wh.table("star/dim_cards"), pairs))


def drop_card_number(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = private_warehouse(spark, source_dir, "star/dim_cards")
    return replace_cards(wh, maintenance.drop_card_number(wh.table("star/dim_cards")))


def insert_transactions(spark: SparkSession, source_dir: str, rows: Sequence[dict], as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    """Insert the caller's transactions, which take place at ``as_of`` if they name no time; the stub rows added."""
    wh = private_warehouse(spark, source_dir, *(f"star/{t}" for t in star.STAR_TABLES if t != "dim_users"))
    return maintenance.insert_transactions(wh, maintenance.new_fact_rows(spark, rows, as_of))


def apply_warehouse_changes(spark: SparkSession, source_dir: str, changes: Mapping[str, lasting_changes.Change]) -> DataFrame:
    """Apply named changes, once each, to the lasting star tables of the export as it is now."""
    root = f"{lasting_root(spark)}/star/{_slug(source_dir)}-{export_mark(spark, source_dir)}"
    return lasting_changes.apply_changes(spark, source_dir, root, changes)


def retype_birth_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.retype_birth_date(private_warehouse(spark, source_dir, "silver/users"))


def erase_users(spark: SparkSession, source_dir: str, ids: tuple[str, ...] = ("1", "2", "3")) -> DataFrame:
    return users.erase_users(private_warehouse(spark, source_dir), ids)


def protect_card_data(spark: SparkSession, source_dir: str, key: bytes) -> DataFrame:
    """Load the card tables, then take the clear card data out of them; the protected silver cards."""
    wh = Warehouse(spark, source_dir, f"{checkpoint_root(spark)}/private/{_slug(source_dir)}-{uuid.uuid4().hex[:8]}")
    return card_protection.protect_cards(wh, key)


def publish_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the source's tables and views under lasting names; each name with the rows read back through it."""
    root = f"{lasting_root(spark)}/catalog/{_slug(source_dir)}"
    catalog.publish(warehouse(spark, source_dir), root)
    return catalog.row_counts(spark, root)


# ---------------------------------------------------------------- analytics

def approx_distinct_cards_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans import analytics

    return analytics.approx_distinct_cards_per_company(warehouse(spark, source_dir).table("gold/transactions"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans import analytics

    return analytics.approx_amount_quantiles(warehouse(spark, source_dir).table("gold/transactions"))


def shared_iban_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    from cardlake.plans import analytics

    return analytics.shared_iban_groups(warehouse(spark, source_dir).raw("credit_cards_raw"))


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    from cardlake.plans import analytics

    wh = warehouse(spark, source_dir)
    return analytics.customer_segments(wh.table("gold/transactions"), wh.table("silver/users"), k)
