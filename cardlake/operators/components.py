"""Connected components of an undirected graph given as an edge list, on DataFrames.

Every round replaces the edges by shorter ones to smaller nodes, in two steps:
each node first links its larger neighbours, then its smaller ones, to the
smallest node it knows. A path of n nodes becomes a star after about log(n)
rounds, so there is no limit on how long a chain may be. The smallest
neighbour comes from a grouped minimum (combined map-side), and joining it
back leaves a hub's edges spread over tasks, since Spark can split that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.scratch import stored


def _relink(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours (``far``) that ``keep`` selects to the smallest node that ``near`` knows."""
    least = pairs.groupBy("near").agg(F.min("far").alias("_least"))
    least = least.select("near", F.least("near", "_least").alias("_least"))
    linked = pairs.join(least, "near")
    return linked.where(keep).select(F.col("far").alias("src"), F.col("_least").alias("dst")).unionByName(
        least.select(F.col("near").alias("src"), F.col("_least").alias("dst"))
    ).where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes (column ``node``) with the smallest node of their component (``component``).

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; a node
    with no other edge appears through a self edge. Edges with a NULL end
    are left out.
    """
    given = stored(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), "edges")
    links = given.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    state = None
    while True:
        both = links.select(F.col("src").alias("near"), F.col("dst").alias("far")).unionByName(
            links.select(F.col("dst").alias("near"), F.col("src").alias("far")))
        larger = _relink(both, F.col("far") > F.col("near"))
        smaller = _relink(larger.select(F.col("src").alias("near"), F.col("dst").alias("far")), F.lit(True))
        links = stored(smaller, "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    nodes = given.select(F.col("src").alias("node")).union(given.select("dst")).distinct()
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("_root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("_root", "node").alias("component"))
