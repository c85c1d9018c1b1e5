"""Exact duplicates among documents, found with counting quotient filters.

Each task counts the 64-bit fingerprints of its documents in a filter: the
first bits (the quotient) choose a block, the others (the remainder) are kept
sorted, with a count. Filters of different tasks merge without loss, as
sorted lists do. Only documents whose fingerprint was counted more than once
can have a copy; their texts are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text import SPACE
from cardlake.sources.scratch import stored

# Blocks of a filter. Merging holds one block at a time: 12 bytes for each
# distinct fingerprint in it, about 90 MB for 30 billion documents.
QUOTIENT_BITS = 12
_REMAINDER = np.uint64((1 << (64 - QUOTIENT_BITS)) - 1)
_FILTER = "block int, remainders binary, counts binary"


def _count_sorted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, each with the sum of its counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.array([], np.int64)
    return values[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
    if not seen:
        return
    prints = np.concatenate(seen)
    prints, counts = _count_sorted(prints, np.ones(len(prints), np.int64))
    blocks = (prints >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
    ends = [*starts[1:], len(prints)]
    yield pa.RecordBatch.from_arrays([
        pa.array(blocks[starts], pa.int32()),
        pa.array([(prints[a:b] & _REMAINDER).tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
    ], ["block", "remainders", "counts"])


def _repeated(block: pa.Table) -> pa.Table:
    """Merge one block of all tasks' filters; the fingerprints counted more than once."""
    values = np.frombuffer(b"".join(block.column("remainders").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.int64)
    values, counts = _count_sorted(values, counts)
    quotient = np.uint64(block.column("block")[0].as_py()) << np.uint64(64 - QUOTIENT_BITS)
    return pa.table({"_print": (values[counts > 1] | quotient).view(np.int64)})


def exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its group of equal texts: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after replacing each run of white
    space by one space. A NULL text counts as empty, and empty texts are equal
    like any others. Of a group, the row with the smallest key stays; a NULL
    key comes last, and of rows that repeat a key and a text one stays.
    Columns other than ``key`` and ``text`` are not looked at.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")
    texts = documents.select(F.col(key).alias("_key"), plain.alias("_text")).withColumn("_print", F.xxhash64("_text"))
    rows = stored(texts.select("_key", "_print", F.sha2("_text", 256).alias("_sha"),
                               F.monotonically_increasing_id().alias("_row")), "fingerprints")

    filters = rows.select("_print").mapInArrow(_build_filter, _FILTER)
    suspects = stored(filters.groupBy("block").applyInArrow(_repeated, "_print long"), "repeated")

    # Grouping by the text itself compares the bytes; one row per task and text is shuffled, however large the group.
    equal = texts.join(suspects, "_print", "left_semi").groupBy("_text").agg(F.count(F.lit(1)).alias("_size"))
    equal = equal.where("_size > 1").select(F.sha2("_text", 256).alias("_sha"), "_size")
    first = rows.join(suspects, "_print", "left_semi").groupBy("_sha").agg(
        F.min(F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))).alias("_first"))
    groups = stored(equal.join(first, "_sha"), "groups")

    return rows.join(groups, "_sha", "left").select(
        F.col("_key").alias(key),
        F.when(F.col("_size").isNull(), F.col("_key")).otherwise(F.col("_first.key")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_size").isNull() | (F.col("_first.row") == F.col("_row"))).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
