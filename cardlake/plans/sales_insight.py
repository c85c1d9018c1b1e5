"""Sales followed over time: weekly cohorts, products bought together, late arrivals and a daily forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import parse_transaction_ts


def company_weekly_cohorts(gold: DataFrame) -> DataFrame:
    """Accepted revenue per week since the first accepted sale, by the week of that first sale (Monday to Sunday).

    Sales are summed per company and week first, so the steps after that work
    on one row per company and week.
    """
    weekly = gold.where(~F.col("declined")).groupBy(
        "business_id", F.to_date(F.date_trunc("week", "transaction_date")).alias("_week")).agg(F.sum("amount").alias("_amount"))
    first = F.min("_week").over(Window.partitionBy("business_id"))
    grouped = weekly.withColumn("cohort_week", first).groupBy(
        "cohort_week", F.floor(F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week_number")
    ).agg(F.count(F.lit(1)).alias("active_companies"), F.sum("_amount").cast("decimal(38,2)").alias("revenue"))
    # Every company of a cohort is active in week 0.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_companies"))).over(Window.partitionBy("cohort_week"))
    return grouped.select("cohort_week", "week_number", size.alias("cohort_companies"), "active_companies", "revenue")


def product_basket_pairs(gold: DataFrame, products: DataFrame) -> DataFrame:
    """For every two products of the catalogue, the number of baskets holding both, most frequent first.

    The pairs come straight from each transaction's basket and are counted
    before any shuffle. Ids outside the catalogue go afterwards, when one row
    per pair is left.
    """
    baskets = gold.select(F.array_sort(F.array_distinct("product_ids")).alias("_ids"))
    smaller = baskets.select("_ids", F.posexplode("_ids").alias("_i", "product_a"))
    rest = F.slice("_ids", F.col("_i") + 2, F.size("_ids"))
    pairs = smaller.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets"))
    for column in ("product_a", "product_b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(column)), column, "left_semi")
    return pairs.select("product_a", "product_b", "baskets").orderBy(F.col("baskets").desc(), "product_a", "product_b")


def late_arrival_report(gold: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per company and month, how many transactions reached the warehouse after the day they happened.

    The earliest readable receipt of a transaction counts; transactions
    without one count as neither received nor late.
    """
    arrivals = receipts.select("transaction_id", parse_transaction_ts("received_at").alias("_at")).where(
        F.col("_at").isNotNull()).groupBy("transaction_id").agg(F.to_date(F.min("_at")).alias("_arrived"))
    counts = gold.join(arrivals, "transaction_id", "left").groupBy(
        "business_id", F.to_date(F.date_trunc("month", "transaction_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.count("_arrived").alias("received"),
          F.count_if(F.col("_arrived") > F.col("transaction_date")).alias("late"))
    return counts.withColumn("late_share", F.when(F.col("received") > 0, F.col("late") / F.col("received")))


def daily_sales_forecast(daily: DataFrame, days: int = 30, history: int = 364) -> DataFrame:
    """Expected accepted sales of the ``days`` days after the last stored one, with a 95 % range.

    A straight line through the last ``history`` days gives the level, and the
    mean distance from it per day of the week gives the weekly pattern. Days
    without sales count as zero. Forecasts are never negative. An empty table
    gives no rows.
    """
    last = daily.agg(F.max("sales_date").alias("_last"), F.min("sales_date").alias("_first")).where("_last IS NOT NULL")
    start = F.greatest("_first", F.date_sub("_last", history - 1))
    calendar = last.select("_last", F.explode(F.sequence(start, F.col("_last"))).alias("sales_date"))
    known = calendar.join(daily, "sales_date", "left").select(
        F.date_diff("sales_date", "_last").cast("double").alias("_t"), F.dayofweek("sales_date").alias("_weekday"),
        F.coalesce(F.col("total_sales").cast("double"), F.lit(0.0)).alias("_y"))
    fit = known.agg(F.struct(F.coalesce(F.regr_slope("_y", "_t"), F.lit(0.0)).alias("slope"), F.avg("_y").alias("y"),
                             F.avg("_t").alias("t"))).scalar()
    level = fit["y"] + fit["slope"] * (F.col("_t") - fit["t"])

    off = known.select("_weekday", (F.col("_y") - level).alias("_off"))
    pattern = off.groupBy("_weekday").agg(F.avg("_off").alias("_usual"), F.var_pop("_off").alias("_var"), F.count("_off").alias("_n"))
    spread = pattern.agg(F.sqrt(F.sum(F.col("_var") * F.col("_n")) / F.sum("_n"))).scalar()
    ahead = last.select("_last", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead")).select(
        F.date_add("_last", F.col("_ahead")).alias("sales_date"), F.col("_ahead").cast("double").alias("_t"))
    expected = ahead.withColumn("_weekday", F.dayofweek("sales_date")).join(pattern, "_weekday", "left").select(
        "sales_date", (level + F.coalesce("_usual", F.lit(0.0))).alias("_value"), spread.alias("_spread"))

    def money(value: Column) -> Column:
        return F.round(F.greatest(value, F.lit(0.0)), 2).cast("decimal(38,2)")

    return expected.select("sales_date", money(F.col("_value")).alias("expected_sales"),
                           money(F.col("_value") - 1.96 * F.col("_spread")).alias("low"),
                           money(F.col("_value") + 1.96 * F.col("_spread")).alias("high")).orderBy("sales_date")
