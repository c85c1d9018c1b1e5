"""Mix the sources of a corpus to target weights, in whole copies of documents.

Each source gets a budget of words. Which documents supply it is decided by a
hash of their id: words are summed by source and hash bucket, and the running
sum shows in which bucket the budget runs out. Only that bucket is divided
further, so after three rounds a threshold on the hash, exact to a billionth,
fills the budget. No documents are sorted, and since the hash never changes,
a larger budget keeps every document that a smaller one took.

Everything here is DataFrame expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.text import WORD
from cardlake.operators.numbering import dense_index
from cardlake.sources.scratch import stored

_LEVEL_BITS, _LEVELS = 10, 3


def _prefix(key: Column, levels: int) -> Column:
    """The first bits of a row's hash, as many as the levels so far have divided."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _LEVEL_BITS * levels) if levels else F.lit(0).cast("long")


def word_counts(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source`` and size (words in the text; 0 if NULL)."""
    return documents.select(F.col(key), F.col(source), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """Give the sources, by code point and NULL last, the given weights in turn: ``source``, source_size, weight."""
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    ranked = dense_index(totals, [F.col(source).isNull(), F.col(source)], "_rank")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select(source, "source_size", turns[(F.col("_rank") - 1) % len(weights)].alias("weight"))


def budgets(weighted: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add target: each source's part, by weight, of ``share`` times all words.

    No target is above ``repeats`` times its source's words. What a source
    cannot supply is dealt to the others by weight, again and again until none
    is above. Each round is one small aggregate over the sources.
    """
    weighted = stored(weighted, "weights")
    limit = F.col("source_size") * repeats
    per_weight, before = None, None
    while True:
        full = F.lit(False) if per_weight is None else limit <= F.col("weight") * per_weight
        row = weighted.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("spent"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight"), F.count(F.when(full, 1)).alias("full")).first()
        if row.full == before or not row.weight:
            break
        before, per_weight = row.full, ((row["all"] or 0) * share - (row.spent or 0)) / row.weight
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(per_weight or 0.0)))


def thresholds(sizes: DataFrame, budgeted: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Per source, what fills its target: whole_copies of all documents, one more of those whose
    hash is below ``threshold``, and last_share of one for those at it."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = budgeted.withColumn("whole_copies", copies.cast("long"))
    state = plan.select(F.col(source).alias("_source"), F.lit(0).cast("long").alias("_at"),
                        F.greatest(F.col("target") - F.col("whole_copies") * F.col("source_size"), F.lit(0.0)).alias("_rest"))
    running = Window.partitionBy("_source").orderBy("_bucket")  # 1,024 rows per source at most
    for level in range(1, _LEVELS + 1):
        inside = sizes.where("size > 0").join(state, F.col(source).eqNullSafe(F.col("_source")) & (_prefix(F.col(key), level - 1) == F.col("_at")))
        buckets = inside.groupBy("_source", "_rest", _prefix(F.col(key), level).alias("_bucket")).agg(F.sum("size").alias("_words"))
        state = stored(buckets.withColumn("_sum", F.sum("_words").over(running)).where(
            (F.col("_sum") > F.col("_rest")) & (F.col("_sum") - F.col("_words") <= F.col("_rest"))
        ).select("_source", F.col("_bucket").alias("_at"), (F.col("_rest") - F.col("_sum") + F.col("_words")).alias("_rest"), "_words"), "buckets")
    return plan.join(state, F.col(source).eqNullSafe(F.col("_source")), "left").select(
        source, "source_size", "weight", "target", "whole_copies",
        F.coalesce("_at", F.lit(0)).alias("threshold"), F.coalesce(F.col("_rest") / F.col("_words"), F.lit(0.0)).alias("last_share"))


def take(rows: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``copies``, how often the mix takes each row, and its source's source_size and target."""
    at = _prefix(F.col(key), _LEVELS)
    more = F.when(at < F.col("threshold"), 1.0).when(at == F.col("threshold"), F.col("last_share")).otherwise(0.0)
    plan = plan.withColumnRenamed(source, "_source")
    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    return joined.select(*[rows[c] for c in rows.columns], "source_size", "target", (F.col("whole_copies") + more).alias("copies"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
        key: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan the mix of a corpus: its documents with their sizes, and the plan that ``take`` applies.

    A NULL source is a source of its own. The document at which a source's
    budget runs out is taken in part; documents with equal ids, NULL included,
    share that part evenly, since their hash is the same. Texts without words
    take no words. An empty table gives empty results.
    """
    sizes = stored(word_counts(documents, key, text, source), "sizes")
    plan = thresholds(sizes, budgets(cycled_weights(sizes, weights, source), share, repeats), key, source)
    return sizes, stored(plan, "plan")
