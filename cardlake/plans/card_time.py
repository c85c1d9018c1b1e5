"""Cards over time: sessions of quick succession, and how long cards stay in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.dates import epoch_micros
from cardlake.plans.card_use import SPAN

MINUTE = 60_000_000


def card_sessions(gold: DataFrame, pause: int = 30) -> DataFrame:
    """Each card's payment attempts in sessions, which end when ``pause`` minutes pass without another attempt.

    A busy card's history is cut into spans of 30 days, so that several tasks
    share it. What a span has to know of the earlier ones is when the card was
    last used and when the session then running had started.
    """
    rows = gold.where(F.col("card_id").isNotNull()).select(
        "card_id", "business_id", "declined", "amount", "transaction_ts", epoch_micros("transaction_ts").alias("_at")
    ).withColumn("_span", F.floor(F.col("_at") / SPAN))
    spans = Window.partitionBy("card_id").orderBy("_span")
    in_span = Window.partitionBy("card_id", "_span").orderBy("_at")

    last = rows.groupBy("card_id", "_span").agg(F.max("_at").alias("_last")).select(
        "card_id", "_span", F.lag("_last").over(spans).alias("_used_before"))
    previous = F.coalesce(F.lag("_at").over(in_span), "_used_before")
    opened = rows.join(last, ["card_id", "_span"]).withColumn("_previous", previous).withColumn(
        "_start", F.when(F.col("_previous").isNull() | (F.col("_at") - F.col("_previous") >= pause * MINUTE), F.col("_at")))

    running = opened.groupBy("card_id", "_span").agg(F.max("_start").alias("_last_start")).select(
        "card_id", "_span", F.max("_last_start").over(spans.rowsBetween(Window.unboundedPreceding, -1)).alias("_started_before"))
    # Attempts at the same instant are peers, and the frame takes in all of them.
    start = F.max("_start").over(in_span.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    accepted = F.when(~F.col("declined"), F.col("amount"))
    return opened.withColumn("_start", start).join(running, ["card_id", "_span"]).groupBy(
        "card_id", F.coalesce("_start", "_started_before").alias("_session")
    ).agg(
        F.min("transaction_ts").alias("session_start"), F.max("transaction_ts").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"), F.count_if("declined").alias("declined"),
        F.countDistinct("business_id").alias("companies"),
        F.coalesce(F.sum(accepted), F.lit(0)).cast("decimal(38,2)").alias("accepted_total"),
    ).drop("_session")


def card_lifetimes(gold: DataFrame, as_of: dt.date, silent_days: int = 365) -> DataFrame:
    """The share of cards still in use after so many days (Kaplan-Meier), one row per lifetime at which cards ended.

    A card has ended if it was not used in the ``silent_days`` before
    ``as_of``. Of the others it is only known that they last at least as long
    as so far, so they count among the cards at risk up to that age. The sums
    over ages run in one task, on one row per day of age.
    """
    day = F.lit(as_of).cast("date")
    lives = gold.where(F.col("card_id").isNotNull() & (F.col("transaction_date") < day)).groupBy("card_id").agg(
        F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"))
    ages = lives.groupBy(F.date_diff("_last", "_first").alias("days")).agg(
        F.count(F.lit(1)).alias("_cards"), F.count_if(F.date_diff(day, "_last") > silent_days).alias("ended"))
    older = F.sum("_cards").over(Window.orderBy(F.desc("days")))
    at_risk = ages.select("days", older.alias("at_risk"), "ended").where(F.col("ended") > 0)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.withColumn("survival", survival)
