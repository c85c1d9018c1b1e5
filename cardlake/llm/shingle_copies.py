"""Near duplicates by the share of word shingles that two texts have in common.

Candidates come from MinHash with tensored banding. A hash table is not keyed by
its own minimum hashes but by a pair of shorter keys, one from each of two small
collections, so that 2 x 10 short keys give 100 tables: the minimum hashes to
compute grow with the square root of the number of tables.

Texts that meet in a table, directly or through others, form a group. Within a
group every two texts that are not linked through others already are compared
on their whole sets of shingles, by counting along inverted lists. Groups too
large for one task are cut into blocks, of which every two meet in some task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.passages import window_hashes, word_hashes
from cardlake.llm.text import slices, utf8
from cardlake.operators.components import connected_components
from cardlake.operators.membership import likely_members
from cardlake.sources.scratch import stored

SHORT, KEYS = 3, 10  # minimum hashes in a short key, and short keys in each of the two collections
BLOCK = 1_000_000  # shingles compared at once at most, but for single longer texts
_FACTORS = np.random.default_rng(12).integers(0, 1 << 63, (2 * KEYS, SHORT), np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _FACTORS[0] ^ np.uint64(0x9E3779B97F4A7C14)


def short_keys(shingles: np.ndarray) -> np.ndarray:
    """The short keys of a set of hashed shingles: first those of one collection, then of the other."""
    least = np.full(_FACTORS.size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (_FACTORS.reshape(-1, 1) * shingles[start:start + (1 << 14)]).min(axis=1))
    keys = (least.reshape(_FACTORS.shape) * _MIX).sum(axis=1, dtype=np.uint64)
    return (keys ^ keys >> np.uint64(29)).view(np.int64)


def signature(text: str, size: int) -> Column:
    """struct(n_shingles, print, keys) of a text column: how many different shingles, a digest of them all, the short keys."""
    @arrow_udf("struct<n_shingles:long,print:binary,keys:array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            counts, prints, keys = [], [], []
            for value in batch:
                words = value.as_py().lower().split()
                found = np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)
                counts.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(short_keys(found) if words else [])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                             ["n_shingles", "print", "keys"])

    return signed(utf8(text))


def _groups(sets: DataFrame) -> DataFrame:
    """Sets that meet in a table, directly or through others: (node, component)."""
    short = sets.select("node", F.posexplode(F.slice("keys", 1, KEYS)).alias("place", "short"))
    common = short.groupBy("place", "short").count().where(F.col("count") > 1).drop("count")
    known = stored(sets.join(short.join(common, ["place", "short"]).select("node").distinct(), "node", "left_semi").select("node", "keys"), "known")
    pairs = F.transform(F.slice("keys", 1, KEYS), lambda a, i: F.transform(F.slice("keys", KEYS + 1, KEYS), lambda b, j: F.xxhash64(i, j, a, b)))
    tables = known.select("node", F.explode(F.flatten(pairs)).alias("table_key"))
    first = tables.groupBy("table_key").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return connected_components(tables.join(first, "table_key").where("node <> dst").select(F.col("node").alias("src"), "dst"))


def shingle_lists(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets of shingles, one after the other as numbers that stand for shingles, and how long each set is."""
    numbers: dict[bytes, int] = {}
    sets = []
    for text in texts:
        words = text.lower().split()
        span = min(size, len(words))
        sets.append({numbers.setdefault(b" ".join(words[i:i + span]), len(numbers)) for i in range(len(words) - span + 1)})
    lengths = np.array([len(s) for s in sets], np.int64)
    return np.fromiter((x for s in sets for x in s), np.int64, lengths.sum()), lengths


def link(shingles: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.

    A set is compared with all others at once, by counting how often each
    stands in the lists of its shingles. Sets that are linked with most others
    need no turn of their own: whatever is outside has been compared with them.
    """
    n, ends = len(lengths), np.cumsum(lengths)
    order = np.argsort(shingles, kind="stable")
    holders = np.repeat(np.arange(n), lengths)[order]
    upto = np.cumsum(np.bincount(shingles))
    root, waiting, turns = np.arange(n), np.ones(n, bool), 1
    while True:
        largest = np.bincount(root[waiting]).argmax() if waiting.any() else -1
        todo = np.flatnonzero(waiting & (root != largest))[:turns]
        if not len(todo):
            return root
        for i in todo:
            own = shingles[ends[i] - lengths[i]:ends[i]]
            lists = [holders[upto[s - 1] if s else 0:upto[s]] for s in own.tolist()]
            shared = np.bincount(np.concatenate(lists), minlength=n)
            linked = np.unique(root[100 * shared >= percent * (lengths + lengths[i] - shared)])
            if len(linked) > 1:
                root[np.isin(root, linked)] = linked[0]
        waiting[todo] = False
        turns *= 2


def _compare(size: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        root = link(*shingle_lists(group.column("text").to_pylist(), size), percent)
        linked = root != np.arange(len(root))
        return pa.table({"src": pa.array(nodes[linked]), "dst": pa.array(nodes[root[linked]])})

    return compare


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Deal each group's sets to tasks (component, one, two) so that every two meet: one task for all, or one for every two blocks."""
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "component").withColumn("one", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("two", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or one <> two")
    return dealt.withColumns({"one": F.least("one", "two"), "two": F.greatest("one", "two")}).drop("blocks", "n_shingles")


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Link texts that share ``percent`` or more of their shingles: ``key``, n_shingles, component_id, kept.

    A text's set holds its different runs of ``size`` words, A-Z in lower case;
    a text of fewer words is one run. Two texts are linked if the runs in both
    are at least ``percent`` of the runs in either. component_id is the smallest
    key of all that are linked, directly or through others, and kept marks the
    row that has it. NULL texts and texts without words have an empty set and
    stand alone. Rows that repeat a key are told apart by their texts; a NULL
    key names a group only if no row of it has another.

    Two linked texts can fail to meet in any table: 15 in 100,000 at a share of
    0.85, one in a million at 0.9.
    """
    given = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    digest = F.xxhash64(utf8("_text"))
    rows = stored(given.select("_key", digest.alias("digest"), signature("_text", size).alias("s")).select("_key", "digest", "s.*"), "signatures")
    best = F.min(F.struct(F.col("_key").isNull().alias("nameless"), F.col("_key").alias("id"), "digest"))
    sets = rows.where("n_shingles > 0").groupBy("print").agg(best.alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    groups = stored(_groups(sets).join(sets.select("node", "first", "n_shingles"), "node"), "groups")
    dealt = _in_blocks(groups)
    # The text is fetched once for each set; a copy under the same key would do as well.
    wanted = groups.select("node", F.col("first.id").alias("_id"), F.col("first.digest").alias("_digest"))
    texts = likely_members(given.withColumn("digest", digest), "digest", wanted.select("_digest"))
    texts = texts.join(wanted, F.col("_key").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")))
    texts = texts.groupBy("node").agg(F.first(utf8("_text")).alias("text"))
    met = dealt.select("node", "component", "one", "two").join(texts, "node")
    links = stored(met.groupBy("component", "one", "two").applyInArrow(_compare(size, percent), "src long, dst long"), "links")

    linked = connected_components(links).join(sets.select("node", "print", "first"), "node")
    names = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = stored(linked.join(names, "component").select("print", F.col("least.id").alias("_least"), F.lit(True).alias("_linked")), "named")
    alone = sets.join(named, "print", "left").select("print", F.when(F.col("_linked"), F.col("_least")).otherwise(F.col("first.id")).alias("component_id"))
    found = rows.join(alone, "print", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key")))
    return found.select(F.col("_key").alias(key), "n_shingles", "component_id", F.col("_key").eqNullSafe(F.col("component_id")).alias("kept"))
