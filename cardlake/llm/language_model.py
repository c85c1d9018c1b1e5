"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of neighbouring words as hashes. Tasks sort and
count what they read, shards merge the sorted arrays, and the merged arrays
are written to the shared folder. Workers map them into memory and look up a
batch of texts at a time, so the model may be larger than a worker's memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.arrays import SharedArrays, find, shard_bits
from cardlake.llm.passages import word_hashes
from cardlake.llm.text import utf8
from cardlake.sources.scratch import scratch_folder, stored

_CHUNK = 1_500_000  # words held at a time
_END = np.uint64(0x8A5CD789635D2DFF)  # stands for the end of a text, and for what precedes its first word
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_ROWS = "kind string, shard int, keys binary, counts binary"


def _tokens(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all tokens of many texts, and each text's length; long texts are not cut."""
    hashes, lengths, held = [], [], 0
    for text in texts:
        hashes += [word_hashes(text.lower().split()), [_END]]
        lengths.append(len(hashes[-2]) + 1)
        held += lengths[-1]
        if held >= _CHUNK:
            yield np.concatenate(hashes, dtype=np.uint64), np.array(lengths)
            hashes, lengths, held = [], [], 0
    if lengths:
        yield np.concatenate(hashes, dtype=np.uint64), np.array(lengths)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, 32 bits of both; the end of a text precedes the next one's first word."""
    return np.r_[_END, tokens[:-1]] >> _HALF << _HALF | tokens >> _HALF


def _shards(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys ^ keys >> np.uint64(29)) * _MIX >> np.uint64(64 - bits)).astype(np.int32)


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts (rows, or one number each)."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts, axis=0)


def _dealt(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, list]:
    shard = _shards(keys, bits)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange((1 << bits) + 1))
    parts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return {"kind": [kind] * len(parts), "shard": [s for s, _ in parts], "keys": [keys[p].tobytes() for _, p in parts],
            "counts": [counts[p].tobytes() for _, p in parts]}


def _table(parts: list[dict[str, list]]) -> pa.Table:
    schema = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    return pa.concat_tables([pa.table(p, schema=schema) for p in parts])


def _count(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _tokens(x.as_py() for batch in batches for x in batch.column(0)):
            found = [(kind, *np.unique(keys, return_counts=True)) for kind, keys in (("word", tokens), ("pair", _pairs(tokens)))]
            yield from _table([_dealt(kind, keys, n, bits) for kind, keys, n in found]).to_batches()

    return count


def _merge(bits: int, arrays: SharedArrays):
    """Merge and write one shard; of pairs, also hand on what each first and second word gains."""
    def merge(rows: pa.Table) -> pa.Table:
        kind, shard = rows.column("kind")[0].as_py(), rows.column("shard")[0].as_py()
        keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), "<u8")
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<i8")
        width = len(counts) // len(keys)
        keys, counts = _sum(keys, counts.reshape(-1, width) if width > 1 else counts)
        arrays.save(f"{kind}-keys-{shard}", keys)
        arrays.save(f"{kind}-counts-{shard}", counts.astype(np.uint32) if kind == "pair" else counts)
        # Numbers of the whole model: how many keys, their sum, and how many have the count 1, 2, 3 or 4.
        last = counts[:, 0] if width > 1 else counts
        sums = np.array([len(keys), last.sum(), *[(last == n).sum() for n in (1, 2, 3, 4)]], np.int64)
        parts = [{"kind": [f"{kind} sums"], "shard": [shard], "keys": [b""], "counts": [sums.tobytes()]}]
        if kind == "pair":
            gains = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)
            parts.append(_dealt("before", *_sum(keys >> _HALF, gains), bits))
            second, n = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
            parts.append(_dealt("after", second, n, bits))
        return _table(parts)

    return merge


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more; a half where too few counts are known to tell."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 0.5, 0.5])
    y = ones / (ones + 2 * twos)
    off = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return np.array([0.0, *np.clip(off, 0.1, [0.95, 1.9, 2.9])])


@dataclass(frozen=True)
class WordPairModel:
    """``sums`` has six numbers for words, pairs and second words: keys, total, and those counted 1, 2, 3, 4 times.
    ``written`` names the shards that have any."""

    arrays: SharedArrays
    bits: int
    sums: dict[str, np.ndarray]
    written: frozenset[tuple[str, int]]

    def _look_up(self, kind: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The counts of many keys, 0 where unknown. Each key is looked up once, in sorted order."""
        keys, back = np.unique(keys, return_inverse=True)
        counts, shard = np.zeros((len(keys), width), np.int64), _shards(keys, self.bits)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange((1 << self.bits) + 1))
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = order[a:b]
            if b > a and (kind, s) in self.written:
                at, known = find(self.arrays.load(f"{kind}-keys-{s}"), keys[own])
                counts[own[known]] = self.arrays.load(f"{kind}-counts-{s}")[at[known]].reshape(-1, width)
        return counts[back] if width > 1 else counts[back, 0]

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of whole texts its count and the log10 of its probability after the one before it."""
        count, pairs = self._look_up("word", tokens), _pairs(tokens)
        words = int(self.sums["word"][0])
        continued, off = self._look_up("after", pairs & np.uint64(0xFFFFFFFF)), _discounts(*self.sums["after"][2:])
        kinds, total, *few = self.sums["after"].tolist()
        spared = off[1] * few[0] + off[2] * few[1] + off[3] * (kinds - few[0] - few[1])
        # A word's share of all distinct pairs; what the discounts spare is dealt evenly to all words and one unknown.
        lower = (continued - off[np.minimum(continued, 3)] + spared / (words + 1)) / total if total else np.full(len(tokens), 1.0)
        off = _discounts(*self.sums["pair"][2:])
        seen = self._look_up("pair", pairs)
        before = self._look_up("before", pairs >> _HALF, 4)
        context = np.maximum(before[:, 0], 1)
        higher = (seen - off[np.minimum(seen, 3)] + before[:, 1:] @ off[1:] * lower) / context
        return count, np.log10(np.where(before[:, 0] > 0, higher, lower))


def learn(documents: DataFrame, text: str = "text") -> WordPairModel:
    """Count all texts (NULL: empty). Without documents, the model gives every token probability 1."""
    rows = documents.select(utf8(text).alias("text"))
    bits = shard_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    arrays = SharedArrays(f"{scratch_folder(documents.sparkSession)}/model-{uuid.uuid4().hex}")
    merge = _merge(bits, arrays)
    first = stored(rows.mapInArrow(_count(bits), _ROWS).groupBy("kind", "shard").applyInArrow(merge, _ROWS), "counts")
    gains = first.where("kind in ('before', 'after')")
    second = stored(gains.groupBy("kind", "shard").applyInArrow(merge, _ROWS), "gains")
    sums, written = {k: np.zeros(6, np.int64) for k in ("word", "pair", "after", "before")}, set()
    for r in first.union(second).where("kind like '% sums'").collect():  # one small row for each of 4 * 2 ** bits shards
        kind = r.kind.removesuffix(" sums")
        sums[kind] = sums[kind] + np.frombuffer(r.counts, np.int64)
        written.add((kind, r.shard))
    return WordPairModel(arrays, bits, sums, frozenset(written))


def likelihood(text: str, model: WordPairModel) -> Column:
    """struct(n_tokens, n_known, train_tokens, base_score, score) of a text column.

    Tokens are the words, A-Z in lower case, and the end of the text. Scores
    are log10 probabilities of the whole text: ``base_score`` from single words
    with one added to every count, ``score`` from the model. A NULL text is
    empty; its only token is the end.
    """
    fields = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    @arrow_udf("struct<n_tokens:long,n_known:long,train_tokens:long,base_score:double,score:double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, total = (int(x) for x in model.sums["word"][:2])
        for batch in batches:
            found = [[] for _ in fields]
            for tokens, lengths in _tokens(x.as_py() for x in batch):
                count, score = model.score(tokens)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((count + 1) / (total + words + 1))
                columns = (lengths, np.add.reduceat((count > 0).astype(np.int64), starts), np.full(len(lengths), total),
                           np.add.reduceat(base, starts), np.add.reduceat(score, starts))
                for known, more in zip(found, columns):
                    known.append(more)
            arrays = [pa.array(np.concatenate(f) if f else [], t) for f, t in zip(found, fields.values())]
            yield pa.StructArray.from_arrays(arrays, list(fields))

    return measure(utf8(text))
