"""Analytics beyond fixed thresholds: sketches per company, IBAN groups, spending segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import strip_all_ws
from cardlake.operators.components import connected_components
from cardlake.operators.sketches import approx_distinct, approx_quantiles
from cardlake.plans.reports import accepted


def approx_distinct_cards_per_company(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        approx_distinct("card_id").alias("approx_cards"),
        approx_distinct("user_id").alias("approx_users"),
    )


def approx_amount_quantiles(gold: DataFrame) -> DataFrame:
    q = approx_quantiles("amount", [0.5, 0.9, 0.99])
    per = accepted(gold).where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("business_id", "n", *[F.col("_q")[i].cast("decimal(28,9)").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def shared_iban_groups(cards: DataFrame) -> DataFrame:
    """Users linked through cards on the same IBAN (transitively), labelled by the group's smallest user.

    The graph is bipartite (users and IBANs); components are found on it and
    IBAN nodes are dropped at the end. Users order as integers first, then
    as text, through a sortable (kind, number, text) label.
    """
    links = cards.select(strip_all_ws("user_id").alias("user_id"), F.upper(strip_all_ws("iban")).alias("iban")) \
        .where(F.col("user_id").isNotNull() & F.col("iban").isNotNull()).distinct()

    def user_node(c):
        number = F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("decimal(38,0)"))
        return F.struct(F.when(number.isNull(), 1).otherwise(0).alias("kind"), number.alias("number"),
                        c.alias("text"), F.lit(0).alias("is_iban"))

    def iban_node(c):
        return F.struct(F.lit(2).alias("kind"), F.lit(None).cast("decimal(38,0)").alias("number"),
                        c.alias("text"), F.lit(1).alias("is_iban"))

    edges = links.select(user_node(F.col("user_id")).alias("src"), iban_node(F.col("iban")).alias("dst"))
    users = connected_components(edges).where(F.col("node.is_iban") == 0)
    grouped = users.select(F.col("node.text").alias("user_id"), F.col("component.text").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def customer_features(gold: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency (days since last accepted purchase), frequency and monetary value per user."""
    buyers = accepted(gold).where(F.col("user_id").isNotNull())
    reference = F.lit(as_of) if as_of else buyers.agg(F.max("transaction_date")).scalar()
    return buyers.groupBy("user_id").agg(
        F.datediff(reference, F.max("transaction_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("decimal(38,2)").alias("monetary"),
    )


def customer_segments(gold: DataFrame, users: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of users on log-scaled, standardized recency, frequency and spend.

    Segments are numbered 1..k by their mean spend, highest first, so the
    numbering is stable across runs and readable as a ranking.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(gold).select(
        "user_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("_m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=50),
    ])
    scored = pipeline.fit(feats).transform(feats).select("user_id", "recency_days", "frequency", "monetary", "_cluster")
    # One row per cluster (k rows), so the ordered window and the broadcast are tiny.
    ranks = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_mean")) \
        .select("_cluster", F.row_number().over(Window.orderBy(F.col("_mean").desc())).alias("segment"))
    names = users.select("user_id", "origin").groupBy("user_id").agg(F.min("origin").alias("origin"))
    return scored.join(F.broadcast(ranks), "_cluster").join(names, "user_id", "left").select(
        "user_id", "origin", "recency_days", "frequency", "monetary", "segment")
