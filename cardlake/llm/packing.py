"""Pack tokenised documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: only the number of pieces of
each length matters, so the packs are planned on at most as many numbers as a
sequence has tokens, whatever the size of the corpus. Lengths are placed from
the longest down, each into the emptiest packs so far, and packs with equal
contents are one pattern with a count. Pieces then find their place by their
rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.text import byte_letters, slices, utf8
from cardlake.sources.scratch import stored

_MARKS = b".,;:!?%&*#$()"  # a run of these at the end of a word is a piece of its own
_WORDS_KEPT = 700_000  # words whose ids a worker remembers, about 120 MB


class _Ids(dict):
    """The token ids of a word as bytes, encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        letters = word.rstrip(_MARKS)
        if letters and len(letters) < len(word) and letters.isalpha():
            ids = self[letters] + self[word[len(letters):]]
        else:
            ids = array("I", self.encode(word.decode())).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, word: str) -> list[int]:
        low = word.lower()
        if low.isalpha() and max(low) < "\u0250":  # Latin letters are one piece: the library's model alone is four times as fast
            return [t.id for t in self.model.tokenize(low if low.isascii() else byte_letters(low))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


@cache
def _ids(path: str) -> _Ids:
    return _Ids(path)


def token_ids(text: str, tokenizer: str, end: int) -> Column:
    """The token ids of a text column and a closing id, as little-endian 32-bit numbers.

    For tokenizers that lower the case, drop white space and cut letters from
    other marks, so that words can be encoded one by one. ``tokenizer`` is a
    file that every machine has.
    """
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, closing = _ids(tokenizer), np.array([end], "<u4").tobytes()
        for batch in slices(batches):
            # Capitals make new words of old ones; they only matter in the special tokens, which begin with "<".
            texts = (x if b"<" in x else x.lower() for x in (x.as_py() for x in batch))
            yield pa.array([b"".join([*map(ids.__getitem__, x.split()), closing]) for x in texts], pa.binary())

    return encode(utf8(text))


def pieces(documents: DataFrame, length: int, ids: str = "ids") -> DataFrame:
    """Cut each row's ids into pieces of at most ``length``: the row's other columns, start, length,
    doc_tokens and the piece's own ids."""
    tokens = (F.octet_length(ids) / 4).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(length).cast("long")))
    cut = documents.select("*", tokens.alias("doc_tokens"), starts.alias("start")).withColumn(
        "length", F.least(F.lit(length).cast("long"), F.col("doc_tokens") - F.col("start")))
    return cut.withColumn(ids, F.substring(F.col(ids), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (number of packs, [(length, pieces of it in each pack), ...]) that hold all pieces."""
    open_packs: list[tuple[int, int, int, tuple]] = []  # (tokens in it, order of making, packs, contents)
    made, done = 0, []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, _, packs, contents = heapq.heappop(open_packs)
            else:
                used, packs, contents = 0, -(-left // (size // length)), ()
            each = min((size - used) // length, max(1, left // packs))
            filled = min(packs, left // each)
            if filled < packs:
                made += 1
                if contents:
                    heapq.heappush(open_packs, (used, made, packs - filled, contents))
            left -= filled * each
            made += 1
            pattern = (used + each * length, made, filled, (*contents, (length, each)))
            if pattern[0] == size:
                done.append(pattern)
            else:
                heapq.heappush(open_packs, pattern)
    return [(packs, list(contents)) for _, _, packs, contents in sorted([*done, *open_packs], key=lambda p: p[1])]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first rank, pieces in each pack, first sequence, offset), sorted, one for each run of equal lengths."""
    rows, ranks, sequence = [], {}, 0
    for packs, contents in patterns:
        offset = 0
        for length, each in contents:
            rows.append((length, ranks.get(length, 0), each, sequence, offset))
            ranks[length] = ranks.get(length, 0) + packs * each
            offset += length * each
        sequence += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(rows: DataFrame, size: int, order: list[str], length: str = "length") -> DataFrame:
    """Add sequence_id and offset: where each row lies when rows are packed into sequences of ``size``.

    ``length`` is between 1 and ``size``; ``order`` names columns that tell
    rows apart (rows equal in them may swap places). Ranks are counted within
    (length, bucket), where the bucket is a hash, so a length that very many
    rows share is numbered by many tasks.
    """
    rows = stored(rows, "pieces")
    total = rows.count()
    buckets = max(64, total // 100_000)
    salted = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = stored(salted.groupBy(F.col(length).alias("_length"), "_bucket").agg(F.count(F.lit(1)).alias("_rows")), "lengths")
    histogram = {r._length: r.n for r in counts.groupBy("_length").agg(F.sum("_rows").alias("n")).collect()}  # `size` rows at most
    places = _places(plan_packs(histogram, size))

    before = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_length", F.col("_bucket").alias("_b"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(length, "_bucket").orderBy(*order)) - 1
    ranked = salted.withColumn("_own", own).join(counts, (F.col(length) == F.col("_length")) & (F.col("_bucket") == F.col("_b")))

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        keys = places[:, 0] << 48 | places[:, 1]
        _, first, each, sequence, offset = places[np.searchsorted(keys, n << 48 | rank, side="right") - 1].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * n)], ["sequence_id", "offset"])

    spot = place(F.col(length).cast("long"), (F.col("_before") + F.col("_own")).cast("long"))
    placed = ranked.withColumn("_place", spot)
    return placed.select(*rows.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end: int = 2, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pieces of all documents with their place in the training sequences.

    Returns ``key``, start, length, ids_crc32 (of the piece's ids), doc_tokens,
    sequence_id and offset. A document that is NULL or empty is its closing id
    alone. Rows that repeat a key are packed like other documents; a NULL key
    stays NULL.
    """
    ids = documents.select(F.col(key).alias("_key"), token_ids(text, tokenizer, end).alias("ids"))
    cut = pieces(ids, size).select("_key", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(cut, size, ["_key", "start", "ids_crc32"]).withColumnRenamed("_key", key)
