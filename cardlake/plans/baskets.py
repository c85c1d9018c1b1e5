"""What is bought together: frequent sets of products."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.scratch import stored


def baskets(gold: DataFrame, products: DataFrame) -> DataFrame:
    """The different catalogue products of each transaction, in the column ``items``; transactions without any are left out.

    The catalogue is small and does not grow with the transactions.
    """
    catalogue = [row.product_id for row in products.select("product_id").distinct().collect()]
    items = F.filter(F.array_distinct("product_ids"), lambda product: product.isin(catalogue))
    return gold.select(items.alias("items")).where(F.size("items") > 0)


def frequent_baskets(gold: DataFrame, products: DataFrame, smallest: int = 3, min_share: str = "0.0002", min_baskets: int = 3) -> DataFrame:
    """Sets of ``smallest`` or more products and how many baskets hold all of them.

    A set counts if it is in at least ``min_baskets`` baskets and in at least
    ``min_share`` of all. Sets grow by one product at a time, in the order of
    the ids. A basket has one row for each frequent set that it holds, with the
    products that may follow. So no task holds more than single baskets and the
    frequent sets of one size, however many baskets there are.
    """
    found = stored(baskets(gold, products), "baskets")
    needed = max(min_baskets, math.ceil(Decimal(min_share) * found.count()))
    held = found.select(F.array().cast("array<bigint>").alias("set"), F.array_sort("items").alias("following"))
    sizes = []
    while not sizes or not sizes[-1].isEmpty():
        if sizes:
            held = stored(_grown(held, sizes[-1]), "held-sets")
        counts = held.select("set", F.explode("following").alias("next")).groupBy("set", "next").agg(F.count(F.lit(1)).alias("baskets"))
        sizes.append(stored(counts.where(F.col("baskets") >= needed), "frequent-sets"))
    sets = reduce(DataFrame.unionByName, sizes).select(F.concat("set", F.array("next")).alias("items"), "baskets")
    return sets.where(F.size("items") >= smallest).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"), F.size("items").alias("size"), "baskets")


def _grown(held: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each basket's sets with one more product, where ``frequent`` has them and another product may follow."""
    longer = held.select("set", "following", F.posexplode("following").alias("_at", "next")).where(F.col("_at") + 1 < F.size("following"))
    return longer.join(F.broadcast(frequent), ["set", "next"], "left_semi").select(
        F.concat("set", F.array("next")).alias("set"), F.slice("following", F.col("_at") + 2, F.size("following")).alias("following"))
