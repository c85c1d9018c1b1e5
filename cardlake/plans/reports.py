"""Business reports over the star schema, the gold tables and the raw text.

Each report is a function of DataFrames returning a DataFrame. Aggregations
run before joins wherever the result allows it, so the shuffle carries one
partial row per key rather than every transaction. Money stays decimal and
means are rounded once, exactly (see ``cardlake.functions.numeric``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import (
    concat_strict,
    flag_from_words,
    format_currency,
    lenient_amount,
    parse_transaction_ts,
    tax_inclusive,
    trim_ws,
)
from cardlake.functions.numeric import rounded_ratio, unscaled
from cardlake.operators.numbering import key_sequence, last_n, trailing_sums

REPORT_DATES = ("2015-04-29", "2018-07-20", "2024-03-13")

# Capacity labels of the company report, with the threshold appended.
CAPACITY_AT_LEAST = "Igual o superior a"
CAPACITY_BELOW = "Inferior a"


def accepted(df: DataFrame) -> DataFrame:
    """Rows whose declined flag is false; a NULL flag is not accepted."""
    return df.where(F.col("declined") == F.lit(False))


def _mean(sum_units: str, count: str, scale: int, out_type: str) -> Column:
    return rounded_ratio(F.col(sum_units), F.col(count), 2, scale, out_type)


def _dates(values: Sequence[str | dt.date]) -> list[dt.date]:
    return [v if isinstance(v, dt.date) else dt.date.fromisoformat(v) for v in values]


# ---------------------------------------------------------------- star-schema reports

def selling_countries(fact: DataFrame, companies: DataFrame) -> DataFrame:
    sellers = accepted(fact).select("company_id").distinct()  # so that the shuffle carries a row for each company, not each sale
    return companies.join(sellers, "company_id", "left_semi").select("country").distinct()


def selling_country_count(fact: DataFrame, companies: DataFrame) -> DataFrame:
    return selling_countries(fact, companies).agg(F.count("country").cast("bigint").alias("country_count"))


def _company_means(fact: DataFrame) -> DataFrame:
    return accepted(fact).groupBy("company_id").agg(
        F.sum(unscaled(F.col("amount"))).alias("_units"), F.count(F.lit(1)).alias("_n")
    )


def top_company_by_average(fact: DataFrame, companies: DataFrame, k: int = 1) -> DataFrame:
    means = _company_means(fact).join(companies.select("company_id", "company_name"), "company_id")
    return (means.select("company_id", "company_name", _mean("_units", "_n", 3, "decimal(13,3)").alias("avg_amount"))
            .orderBy(F.col("avg_amount").desc(), F.col("company_id").asc()).limit(k))


def transactions_by_country(fact: DataFrame, companies: DataFrame, country: str = "Germany") -> DataFrame:
    located = companies.where(F.col("country") == F.lit(country)).select("company_id")
    return accepted(fact).join(located, "company_id", "left_semi").select(
        "transaction_id", "card_id", "company_id", "user_key", "lat", "longitude", "transaction_ts", "amount", "declined"
    )


def companies_above_average(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Names of companies with an accepted amount strictly above the mean accepted amount.

    The comparison amount > sum / count is made exactly as amount x count > sum;
    the global sum and count are a scalar subquery computed once.
    """
    acc = accepted(fact)
    stats = acc.agg(F.sum(unscaled(F.col("amount"))).alias("s"), F.count(F.lit(1)).alias("n"))
    total, n = stats.select("s").scalar(), stats.select("n").scalar()
    above = acc.where(unscaled(F.col("amount")).cast("decimal(38,0)") * n > total).select("company_id").distinct()
    return companies.join(above, "company_id", "left_semi").select("company_name").distinct()


def companies_without_transactions(fact: DataFrame, companies: DataFrame) -> DataFrame:
    return companies.join(fact.select("company_id").distinct(), "company_id", "left_anti").select("company_name").distinct()


def heavy_users(fact: DataFrame, users: DataFrame, more_than: int = 80) -> DataFrame:
    counts = accepted(fact).where(F.col("user_key").isNotNull()).groupBy("user_key").count()
    heavy = counts.where(F.col("count") > more_than).select("user_key")
    return users.join(heavy, "user_key", "left_semi").select("user_key", "name", "surname")


def average_by_iban(fact: DataFrame, cards: DataFrame, companies: DataFrame, company_name: str | Column) -> DataFrame:
    """Unrounded mean accepted amount per IBAN at every company carrying the given name."""
    name = F.lit(company_name) if isinstance(company_name, str) else company_name
    named = companies.where(F.col("company_name") == name).select("company_id")
    sales = accepted(fact).join(named, "company_id", "left_semi").join(cards.select("card_id", "iban"), "card_id")
    return sales.groupBy("iban").agg(
        (F.sum(unscaled(F.col("amount"))).cast("double") / F.count(F.lit(1)) / 100.0).alias("avg_amount")
    )


def top_sales_days(fact: DataFrame, dates: DataFrame, k: int = 5) -> DataFrame:
    daily = accepted(fact).groupBy("date_key").agg(F.sum("amount").alias("total_sales"))
    return (daily.join(dates.select("date_key", "full_date"), "date_key")
            .select("full_date", F.col("total_sales").cast("decimal(38,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("full_date").asc()).limit(k))


def sales_in_band_on_dates(fact: DataFrame, companies: DataFrame, lo: float = 350, hi: float = 400,
                           dates: Sequence[str | dt.date] = REPORT_DATES) -> DataFrame:
    """Accepted sales with lo <= amount <= hi on the given UTC dates, with the seller's contacts.

    The date test is on ``date_key`` too, so Parquet can skip row groups.
    """
    days = _dates(dates)
    keys = [d.year * 10000 + d.month * 100 + d.day for d in days]
    sales = accepted(fact).where(
        F.col("date_key").isin(keys) & F.col("amount").between(F.lit(lo), F.lit(hi))
    ).select("transaction_id", "company_id", F.to_date("transaction_ts").alias("sale_date"), "amount")
    return (sales.join(companies.select("company_id", "company_name", "phone", "country"), "company_id")
            .select("transaction_id", "company_name", "phone", "country", "sale_date", "amount")
            .orderBy(F.col("amount").desc(), F.col("transaction_id").asc()))


def company_capacity(fact: DataFrame, companies: DataFrame, at_least: int = 400) -> DataFrame:
    counts = accepted(fact).groupBy("company_id").agg(F.count(F.lit(1)).alias("transactions"))
    label = F.when(F.col("transactions") >= at_least, F.lit(f"{CAPACITY_AT_LEAST} {at_least}")) \
        .otherwise(F.lit(f"{CAPACITY_BELOW} {at_least}"))
    return (counts.join(companies.select("company_id", "company_name"), "company_id")
            .select("company_id", "company_name", "transactions", label.alias("capacity"))
            .orderBy(F.col("transactions").desc(), F.col("company_id").asc()))


def marketing_summary(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Contact details and exact mean accepted purchase (3 places) per company id."""
    return _company_means(fact).join(companies.select("company_id", "company_name", "phone", "country"), "company_id") \
        .select("company_id", "company_name", "phone", "country",
                _mean("_units", "_n", 3, "decimal(13,3)").alias("avg_amount"))


def card_history(fact: DataFrame) -> DataFrame:
    """Every card's transactions numbered from the newest (1) to the oldest (skew-safe numbering)."""
    order = [F.col("transaction_ts").desc(), F.col("transaction_id").desc()]
    rows = fact.where(F.col("card_id").isNotNull()).select("card_id", "transaction_id", "declined", "transaction_ts")
    return key_sequence(rows, "card_id", order, "recency").select("card_id", "transaction_id", "declined", "recency")


def card_status(fact: DataFrame, n: int = 3) -> DataFrame:
    """'inactive' when the card's n most recent transactions are all declined, else 'active'.

    Only the n newest rows per card are kept, and Spark applies that limit per
    task before the shuffle, so a busy card sends at most n rows per task.
    """
    order = [F.col("transaction_ts").desc(), F.col("transaction_id").desc()]
    recent = last_n(fact.where(F.col("card_id").isNotNull()).select("card_id", "transaction_id", "transaction_ts", "declined"),
                    ["card_id"], order, n)
    declined = recent.groupBy("card_id").agg(F.count_if(F.col("declined") == F.lit(True)).alias("_declined"))
    return declined.select("card_id", F.when(F.col("_declined") == n, F.lit("inactive")).otherwise(F.lit("active"))
                           .alias("status"))


def active_card_count(status: DataFrame) -> DataFrame:
    return status.agg(
        F.count_if(F.col("status") == "active").cast("bigint").alias("active_cards"),
        F.count_if(F.col("status") == "inactive").cast("bigint").alias("inactive_cards"),
    )


def monthly_country_revenue(fact: DataFrame, companies: DataFrame, dates: DataFrame) -> DataFrame:
    per_day = fact.groupBy("company_id", "date_key").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("declined") == F.lit(False)).alias("_acc"),
        F.sum(F.when(F.col("declined") == F.lit(False), F.col("amount"))).alias("_rev"),
    )
    joined = (per_day.join(companies.select("company_id", "country"), "company_id")
              .join(dates.select("date_key", "year_number", "month_number"), "date_key"))
    return joined.groupBy("country", "year_number", "month_number").agg(
        F.sum("_all").cast("bigint").alias("transactions"),
        F.sum("_acc").cast("bigint").alias("accepted"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def weekend_sales_share(fact: DataFrame, dates: DataFrame) -> DataFrame:
    per_day = accepted(fact).groupBy("date_key").agg(F.sum("amount").alias("_rev"))
    joined = per_day.join(dates.select("date_key", "year_number", "is_weekend"), "date_key")
    yearly = joined.groupBy("year_number").agg(
        F.coalesce(F.sum(F.when(F.col("is_weekend"), F.col("_rev"))), F.lit(0)).cast("decimal(38,2)").alias("weekend_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_weekend"), F.col("_rev"))), F.lit(0)).cast("decimal(38,2)").alias("weekday_revenue"),
    )
    total = F.col("weekend_revenue") + F.col("weekday_revenue")
    return yearly.withColumn(
        "weekend_share", F.when(total != 0, F.col("weekend_revenue").cast("double") / total.cast("double")))


def continent_quarter_sales(fact: DataFrame, users: DataFrame, dates: DataFrame) -> DataFrame:
    per_user = (accepted(fact).where(F.col("user_key").isNotNull())
                .join(dates.select("date_key", "year_number", "quarter_number"), "date_key")
                .groupBy("user_key", "year_number", "quarter_number").agg(F.sum("amount").alias("_rev")))
    joined = per_user.join(users.select("user_key", "continent"), "user_key")
    return joined.groupBy("continent", "year_number", "quarter_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.sum("_rev").cast("decimal(38,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- silver reports

def marketing_tiers(silver_tx: DataFrame, silver_companies: DataFrame, above: float = 260) -> DataFrame:
    """Exact mean accepted amount (3 places) per (company_name, phone, country), with a tier.

    Transactions are first reduced to one row per business id (presence, sum
    and count of accepted amounts), then joined to the trimmed company key.
    """
    per_company = silver_tx.groupBy("business_id").agg(
        F.sum(F.when(F.col("declined") == F.lit(False), unscaled(F.col("amount")))).alias("_units"),
        F.count_if(F.col("declined") == F.lit(False)).alias("_n"),
    )
    companies = silver_companies.select(trim_ws("business_id").alias("business_id"), "company_name", "phone", "country")
    grouped = per_company.join(companies, "business_id").groupBy("company_name", "phone", "country").agg(
        F.sum("_units").alias("_units"), F.sum("_n").alias("_n"))
    threshold_units = int(round(above * 100))
    premium = (F.col("_n") > 0) & (F.col("_units").cast("decimal(38,0)") > F.col("_n") * F.lit(threshold_units))
    return (grouped.select(
        "company_name", "phone", "country",
        _mean("_units", "_n", 3, "decimal(13,3)").alias("avg_amount"),
        F.when(premium, F.lit("Premium")).otherwise(F.lit("Standard")).alias("tier"))
        .orderBy(F.when(F.col("tier") == "Premium", 0).otherwise(1), F.col("avg_amount").desc_nulls_last()))


def amount_statistics_by_country(silver_tx: DataFrame, silver_companies: DataFrame) -> DataFrame:
    companies = silver_companies.select(trim_ws("business_id").alias("business_id"), "country")
    sales = accepted(silver_tx).select("business_id", "amount").join(companies, "business_id")
    return sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(unscaled(F.col("amount"))).cast("double") / F.count(F.lit(1)) / 100.0).alias("mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY amount)").cast("decimal(10,2)").alias("median"),
    )


# ---------------------------------------------------------------- gold reports

def _buyers(gold: DataFrame) -> DataFrame:
    return accepted(gold).where(F.col("user_id").isNotNull())


def _user_details(users: DataFrame) -> DataFrame:
    return users.select("user_id", concat_strict("name", "surname").alias("full_name"), "email").distinct()


def vip_customers(gold: DataFrame, users: DataFrame, above: float = 500) -> DataFrame:
    per_user = _buyers(gold).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(unscaled(F.col("amount"))).alias("_units"),
        F.max("amount").alias("_max"),
        F.sum("amount").alias("_total"),
    ).where(F.col("_total") > F.lit(above))
    return (per_user.join(_user_details(users), "user_id").select(
        "user_id", "full_name", "email", "purchases",
        _mean("_units", "purchases", 3, "decimal(28,3)").alias("avg_amount"),
        F.round("_max", 3).cast("decimal(28,3)").alias("max_amount"),
        F.round("_total", 3).cast("decimal(38,3)").alias("total_spent"))
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc()))


def _purchase_order() -> list[Column]:
    return [F.col("transaction_ts").asc(), F.col("transaction_id").asc()]


def nth_purchase(gold: DataFrame, users: DataFrame, n: int = 3) -> DataFrame:
    """The n-th accepted purchase of each user and the exact mean of the first n (2 places).

    The first n rows per user are selected with a per-group limit that Spark
    applies before the shuffle; users with fewer rows are dropped.
    """
    first = last_n(_buyers(gold).select("user_id", "transaction_id", "transaction_ts", "amount"),
                   ["user_id"], _purchase_order(), n, "_rn")
    per_user = first.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("transaction_ts", "_rn").alias("nth_ts"),
        F.max_by("amount", "_rn").alias("nth_amount"),
        F.sum(unscaled(F.col("amount"))).alias("_units"),
    ).where(F.col("_n") == n)
    return per_user.join(_user_details(users), "user_id").select(
        "user_id", "full_name", "email", "nth_ts", F.col("nth_amount").cast("decimal(28,9)").alias("nth_amount"),
        _mean("_units", "_n", 2, "decimal(28,2)").alias("avg_first_n"))


def purchase_sequence(gold: DataFrame) -> DataFrame:
    """Each user's accepted purchases numbered in time order (skew-safe numbering)."""
    rows = _buyers(gold).select("user_id", "transaction_id", "transaction_ts", "amount")
    return key_sequence(rows, "user_id", _purchase_order(), "purchase_number")


def user_moving_average(gold: DataFrame) -> DataFrame:
    """Exact mean of each accepted purchase and up to two before it, per user (2 places)."""
    numbered = purchase_sequence(gold)
    sums = trailing_sums(numbered, "user_id", "purchase_number", unscaled(F.col("amount")), 3)
    return numbered.join(sums, ["user_id", "purchase_number"]).select(
        "user_id", "transaction_id", "purchase_number",
        rounded_ratio(F.col("_sum"), F.col("_count"), 2, 2, "decimal(28,2)").alias("moving_avg"),
    )


def company_daily_kpis(gold: DataFrame) -> DataFrame:
    return gold.groupBy("business_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("declined") == F.lit(True)).cast("bigint").alias("declined"),
        F.count_if(F.col("declined").isNull()).cast("bigint").alias("unknown"),
        F.coalesce(F.sum(F.when(F.col("declined") == F.lit(False), F.col("amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("card_id").alias("cards"),
    ).select("business_id", "transaction_date", "attempts", "declined", "unknown",
             (F.col("declined") / F.col("attempts")).alias("decline_rate"), "revenue", "cards")


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    units = lines.groupBy("product_sku", "product_name").agg(F.count(F.lit(1)).alias("units"))
    return units.orderBy(F.col("units").desc(), F.col("product_sku").asc(), F.col("product_name").asc_nulls_first()).limit(k)


def product_monthly_revenue(lines: DataFrame) -> DataFrame:
    month = F.trunc(F.col("transaction_ts").cast("date"), "month").alias("month")
    return lines.groupBy("product_sku", month, "product_name").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("product_price_tax_inc").cast("decimal(38,3)").alias("revenue_tax_inc"),
    ).select("product_sku", "month", "product_name", "units", "revenue_tax_inc")


def apply_tax(products: DataFrame, rate: str = "0.21") -> DataFrame:
    return products.select("product_id", "price", tax_inclusive("price", rate).alias("price_tax_inc"))


def product_ranking(product_sales: DataFrame) -> DataFrame:
    """Products ranked by units sold (ties by id). The catalogue is a small fixed list,
    so one ordered window over it is cheap."""
    rank = F.row_number().over(Window.orderBy(F.col("total_sold").desc(), F.col("product_id").asc()))
    return product_sales.select(
        "product_id", "name", format_currency("price").alias("price_text"), "colour", "total_sold",
        (F.col("price") * F.col("total_sold")).cast("decimal(32,2)").alias("revenue"),
        rank.alias("ranking"),
    )


def trailing_days(gold: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Rows dated on or after as_of minus days (no upper bound); a partition filter."""
    start = (dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - dt.timedelta(days=days)
    return gold.where(F.col("transaction_date") >= F.lit(start))


def company_recent_activity(gold: DataFrame, business_id: str = "b-1001", as_of: str | dt.date = "2024-12-31",
                            days: int = 30) -> DataFrame:
    rows = trailing_days(gold, as_of, days).where(F.col("business_id") == F.lit(business_id))
    return rows.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("declined") == F.lit(False), F.col("amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("accepted_total"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows; Spark stops reading once it has them."""
    return df.limit(n)


# ---------------------------------------------------------------- daily series

def daily_sales(gold: DataFrame) -> DataFrame:
    """Exact accepted total per day; days without accepted rows are absent."""
    return accepted(gold).groupBy(F.col("transaction_date").alias("sales_date")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("total_sales"))


def sales_velocity(daily: DataFrame) -> DataFrame:
    """Each day against the previous day with sales. The series has one row per day,
    so the single ordered window is small."""
    prev = F.lag("total_sales").over(Window.orderBy("sales_date"))
    with_prev = daily.select("sales_date", "total_sales", prev.alias("previous_total"))
    change = rounded_ratio(
        unscaled(F.col("total_sales") - F.col("previous_total")) * 100, unscaled(F.col("previous_total")),
        0, 2, "decimal(38,2)")
    return with_prev.select("sales_date", "total_sales", "previous_total",
                            F.when(F.col("previous_total") != 0, change).alias("pct_change"))


def sales_year_to_date(daily: DataFrame) -> DataFrame:
    year = Window.partitionBy(F.year("sales_date")).orderBy("sales_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "sales_date",
        F.round("total_sales", 2).cast("decimal(38,2)").alias("day_total"),
        F.round(F.sum("total_sales").over(year), 2).cast("decimal(38,2)").alias("ytd_total"),
    )


def daily_sales_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily totals against day of year, per year with two or more days."""
    points = daily.select(F.year("sales_date").alias("year"), F.dayofyear("sales_date").cast("double").alias("x"),
                          F.col("total_sales").cast("double").alias("y"))
    fit = points.groupBy("year").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_var_y"),
    ).where(F.col("days") >= 2)
    return fit.select("year", "days", "slope", "intercept",
                      F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"))


# ---------------------------------------------------------------- raw-text reports

def raw_top_sales_days(raw_tx: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    """Top days of a year by accepted total, parsed leniently from the raw text (repeats count)."""
    parsed = raw_tx.select(
        F.to_date(parse_transaction_ts("timestamp")).alias("sale_date"),
        lenient_amount("amount").alias("amount"),
        flag_from_words("declined").alias("declined"),
    )
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    kept = parsed.where((F.col("declined") == F.lit(False)) & (F.col("sale_date") >= start) & (F.col("sale_date") < end))
    daily = kept.groupBy("sale_date").agg(F.round(F.sum("amount"), 3).cast("decimal(38,3)").alias("total_sales"))
    return daily.orderBy(F.col("total_sales").desc_nulls_last(), F.col("sale_date").asc()).limit(k)


def raw_band_on_dates(raw_tx: DataFrame, raw_companies: DataFrame, lo: float = 100, hi: float = 200,
                      dates: Sequence[str | dt.date] = REPORT_DATES) -> DataFrame:
    parsed = raw_tx.select(
        "id", trim_ws("business_id").alias("_key"),
        F.to_date(parse_transaction_ts("timestamp")).alias("sale_date"),
        lenient_amount("amount").alias("amount"),
    ).where(F.col("sale_date").isin(_dates(dates)) & F.col("amount").between(F.lit(lo), F.lit(hi)))
    companies = raw_companies.select(trim_ws("company_id").alias("_key"), "company_name", "country")
    return parsed.join(companies, "_key").select("id", "company_name", "country", "sale_date").orderBy("sale_date")
