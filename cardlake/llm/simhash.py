"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints that differ in at most r bits agree on at least one of r + 1
parts of their bits, so only fingerprints that share a part are compared. A
group that is too large for one comparison is split again by the same rule
over its remaining bits: the groups get smaller, and no link is lost.

Inside a group the fingerprints are stored as bit planes (one machine word
holds the same bit of 64 fingerprints), and the distances to all of them are
counted at once in bitwise counters. Words in which every distance is already
too large are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.text import slices, utf8
from cardlake.operators.components import connected_components
from cardlake.sources.scratch import stored

GROUP = 4096  # fingerprints compared at once at most; larger groups are split
_SEED = 42
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_SLICE = 50_000  # shingles hashed at a time, which bounds the memory a very long text takes


def simhash(text: bytes, size: int) -> int:
    """The fingerprint of one text as a signed 64-bit number (0 for a text without words)."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _SLICE):
        hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts[i:i + _SLICE], ends[i:i + _SLICE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: str, size: int) -> Column:
    """SimHash of a text column over shingles of ``size`` words, A-Z in lower case."""
    @arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([simhash(x.as_py(), size) for x in batch], pa.int64())

    return prints(utf8(text))


def _too_far(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is above ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def neighbours(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who is within ``radius`` bits of whom: (i, word, mask), where bit k of mask stands for value 64 * word + k."""
    n, words = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, words * 64), np.uint8)
    lanes[:, :n] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view("<u8")
    spare = np.packbits(np.arange(words * 64) >= n, bitorder="little").view("<u8")
    own = np.where(bits.T == 1, _ALL, np.uint64(0))  # each value's own bits, spread over a whole word
    found = []
    for start in range(0, n, 1024):
        rows = np.arange(start, min(n, start + 1024))
        i, word = np.repeat(rows, words), np.tile(np.arange(words), len(rows))
        over = spare[word]
        counters = [np.zeros(len(i), np.uint64) for _ in range(radius.bit_length())]
        for b in range(64):
            carry = planes[b][word] ^ own[b][i]
            for c in counters:
                carry, c[:] = c & carry, c ^ carry
            over = over | carry
            if b % 6 == 5 or b == 63:
                over = over | _too_far(counters, radius) if counters else over
                alive = over != _ALL
                if not alive.all():
                    i, word, over, counters = i[alive], word[alive], over[alive], [c[alive] for c in counters]
        found.append((i, word, ~over))
    return tuple(np.concatenate(x) for x in zip(*found))


def link(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the index of the first value it is linked with, directly or through others."""
    i, word, mask = neighbours(values, radius)
    alone = (word == i >> 6) & (mask == np.uint64(1) << (i & 63).astype(np.uint64))
    i, word, mask = i[~alone], word[~alone], mask[~alone]
    root = np.arange(len(values))
    while len(i):
        before = root.copy()
        padded = np.r_[root, np.full(-len(root) % 64, len(root))].reshape(-1, 64)
        for a in range(0, len(i), 1 << 14):
            part = slice(a, a + (1 << 14))
            lanes = np.unpackbits(mask[part].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            np.minimum.at(root, i[part], np.where(lanes == 1, padded[word[part]], len(root)).min(axis=1))
        root = root[root]
        if (root == before).all():
            break
    return root


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(groups: list[np.ndarray]) -> pa.RecordBatch:
            values = np.unique(np.concatenate(groups))
            root = link(values.view(np.uint64), radius)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["src", "dst"])

        # Small groups share one comparison: a link found between two of them is as true as one inside.
        waiting, held = [], 0
        for batch in batches:
            for group in batch.column(0):
                waiting.append(group.values.to_numpy(zero_copy_only=False))
                held += len(waiting[-1])
                if held >= 1024:
                    yield edges(waiting)
                    waiting, held = [], 0
        if waiting:
            yield edges(waiting)

    return compare


def _parts(fixed: int, radius: int) -> list[int]:
    """Masks that add to ``fixed`` one of radius + 1 equal parts of the other bits."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in free[k::radius + 1]) for k in range(radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints differing in at most ``radius`` bits.

    ``prints`` has distinct values in the column ``fingerprint``. The links
    of a group form a tree, so there are never more than rows.
    """
    links, rows, masks = None, prints.select("fingerprint", F.lit(0).cast("long").alias("fixed")), [0]
    while masks:
        finer = {m: _parts(m, radius) for m in masks}
        choices = F.create_map(*[x for m, parts in finer.items()
                                 for x in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(p)).cast("long") for p in parts]))])
        rows = rows.select("fingerprint", F.explode(choices[F.col("fixed")]).alias("fixed"))
        rows = rows.withColumn("part", F.col("fingerprint").bitwiseAND(F.col("fixed")))
        large = stored(rows.groupBy("fixed", "part").count().where(F.col("count") > GROUP).drop("count"), "large")
        masks = [r.fixed % (1 << 64) for r in large.select("fixed").distinct().collect()]  # at most (radius + 1) ** level
        small = rows.join(large, ["fixed", "part"], "left_anti") if masks else rows
        groups = small.groupBy("fixed", "part").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        found = stored(groups.select("members").mapInArrow(_compare(radius), "src long, dst long"), "links")
        links = found if links is None else links.union(found)
        rows = rows.join(large, ["fixed", "part"], "left_semi").select("fingerprint", "fixed")
    return links


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, radius: int = 2) -> DataFrame:
    """For every row its SimHash and group: ``key``, fingerprint (signed long), component_id.

    Two documents are linked if their fingerprints differ in at most
    ``radius`` bits, and a group holds all that are linked directly or through
    others; component_id is its smallest key. Texts of fewer than ``size``
    words are one shingle; texts that are NULL, empty or without a word have
    fingerprint 0 and are linked like any other. Rows that repeat a key keep
    their own fingerprints. A NULL key is only given to a group of such rows.
    """
    rows = stored(documents.select(F.col(key).alias("_key"), fingerprint(text, size).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("_key").alias("_first")), "prints")
    groups = connected_components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.join(groups, "fingerprint").groupBy("component").agg(F.min("_first").alias("_least"))
    found = groups.join(first, "component").select("fingerprint", "_least")
    named = stored(prints.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("_least", "_first").alias("component_id")), "components")
    return rows.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")
