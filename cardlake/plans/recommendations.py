"""Products that a user has not bought yet, recommended from what all users bought."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.numbering import dense_index
from cardlake.sources.scratch import stored

SHARES = (0.0, 0.1, 0.3, 1.0)  # how much the factors may count beside popularity
FACTORS = "array<float>"


def purchases(gold: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted purchases of catalogue products: user_id, product_id, at."""
    bought = gold.where(~F.col("declined") & F.col("user_id").isNotNull()).select(
        "user_id", F.explode(F.array_distinct("product_ids")).alias("product_id"), F.col("transaction_ts").alias("at"))
    return bought.join(products.select("product_id"), "product_id", "left_semi")


class Taste:
    """What was learned from purchases: each user's factors, and for each product its factors and its share of buyers."""

    def __init__(self, users: DataFrame, products: np.ndarray, factors: np.ndarray, popularity: np.ndarray):
        self.users, self.products, self.factors, self.popularity = users, products, factors, popularity


def learn(bought: DataFrame, products: DataFrame, rank: int = 8) -> Taste:
    """Factorise who bought what (alternating least squares on implicit feedback).

    The catalogue does not grow with the users, so one small row per product
    is all that leaves the executors.
    """
    baskets = bought.groupBy("user_id").agg(F.collect_set("product_id").alias("own"))
    users = stored(dense_index(baskets, [F.col("user_id")], "user"), "buyers")
    pairs = stored(users.select("user", F.explode("own").alias("product_id")), "bought")
    buyers = {r.product_id: r["count"] for r in pairs.groupBy("product_id").count().collect()}
    ids = np.array(sorted(r.product_id for r in products.select("product_id").collect()), np.int64)
    popularity = np.array([buyers.get(i, 0) for i in ids.tolist()]) / max(1, users.count())
    factors = np.zeros((len(ids), rank))
    if buyers:
        place = F.array_position(F.array(*[F.lit(i) for i in ids.tolist()]), F.col("product_id")).cast("int") - 1
        model = ALS(rank=rank, maxIter=8, regParam=0.1, alpha=2.0, implicitPrefs=True, seed=1, userCol="user", itemCol="item", ratingCol="rating",
                    checkpointInterval=-1).fit(pairs.select("user", place.alias("item"), F.lit(1.0).alias("rating")))
        for row in model.itemFactors.collect():
            factors[row.id] = row.features
        users = users.join(model.userFactors.withColumnRenamed("id", "user"), "user")
    else:
        users = users.withColumn("features", F.array().cast(FACTORS))
    return Taste(stored(users.select("user_id", "own", F.col("features").cast(FACTORS).alias("features")), "taste"), ids, factors, popularity)


def recommend(taste: Taste, k: int, share: float) -> DataFrame:
    """The ``k`` best products for each user among those not bought yet: user_id, position, product_id.

    A product's score is its share of buyers, and to the part ``share`` what
    the factors say of user and product. Equal scores go by the smaller id.
    """
    products, factors, popularity = taste.products, taste.factors, taste.popularity

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                users = np.array(part.column("features").to_pylist(), np.float64).reshape(part.num_rows, -1)
                scores = (1 - share) * popularity + (share * users @ factors.T if share else np.zeros((part.num_rows, 1)))
                for row, own in enumerate(part.column("own")):
                    scores[row, np.searchsorted(products, own.values.to_numpy())] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, order, axis=1) > -np.inf
                who, position = np.nonzero(found)
                yield pa.RecordBatch.from_arrays([part.column("user_id").take(pa.array(who)), pa.array(position + 1, pa.int32()), pa.array(products[order[found]])],
                                                 ["user_id", "position", "product_id"])

    return taste.users.mapInArrow(best, "user_id string, position int, product_id long")


def hits(recommended: DataFrame, later: DataFrame) -> int:
    """How many recommended products their users bought later."""
    return recommended.join(later.select("user_id", "product_id").distinct(), ["user_id", "product_id"]).count()


def product_recommendations(gold: DataFrame, products: DataFrame, as_of: dt.datetime, k: int = 10, tried_days: int = 180) -> DataFrame:
    """``k`` products for every user who bought anything before ``as_of``; only purchases before it are used.

    How far to trust the factors is tried out first: they are learned without
    the last ``tried_days`` days, and the share that finds most of what was
    bought in those days is taken. If personal taste tells nothing, the most
    popular products are recommended.
    """
    known = stored(purchases(gold, products).where(F.col("at") < F.lit(str(as_of)).cast("timestamp_ntz")), "purchases")
    cut = F.lit(str(as_of - dt.timedelta(days=tried_days))).cast("timestamp_ntz")
    tried, later = learn(known.where(F.col("at") < cut), products), known.where(F.col("at") >= cut)
    share = max(SHARES, key=lambda s: (hits(recommend(tried, k, s), later), -s))
    return recommend(learn(known, products), k, share)


def compare_with_popularity(recommended: DataFrame, gold: DataFrame, products: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """One row: how many recommendations were bought from ``as_of`` on, beside those of the most popular products."""
    at = F.lit(str(as_of)).cast("timestamp_ntz")
    bought = stored(purchases(gold, products), "purchases")
    later = bought.where(F.col("at") >= at)
    popular = recommend(learn(bought.where(F.col("at") < at), products), k, 0.0)
    return recommended.sparkSession.createDataFrame([(hits(recommended, later), hits(popular, later))], "hits long, popular_hits long")
