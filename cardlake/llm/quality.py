"""Document quality: gradient-boosted trees over statistics of the text.

Each text becomes a few dozen numbers: lengths, kinds of characters, repeated
words and lines. Trees are grown on histograms: a number is first replaced by
one of 64 bins, and a split is chosen from the sums per bin. All trees are
kept as flat arrays of complete binary trees, so that a whole batch descends
one level in one numpy step.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.text import slices, utf8

_BINS, _DEPTH, _TREES, _RATE, _RIDGE = 64, 4, 60, 0.2, 1.0
_KINDS = np.full(256, 4, np.uint8)  # of a byte: lower case, upper case, digit, space, other mark, part of a longer character
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (*range(9, 14), 32))):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 5
_SLICE = 1 << 20


def statistics(text: bytes) -> list[float]:
    """The numbers a text is judged by; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * 24
    codes = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KINDS[codes], minlength=6) / len(text)
    counts = Counter(words)
    common = counts.most_common(1)[0][1]
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    pairs = set(zip(words, words[1:]))
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words)
    shouted = sum(map(bytes.isupper, words))
    packer = zlib.compressobj(1)
    packed = sum(len(packer.compress(text[i:i + _SLICE])) for i in range(0, len(text), _SLICE)) + len(packer.flush())
    ended = sum(line.rstrip()[-1:] in (b".", b"!", b"?") for line in lines)
    return [
        np.log1p(len(text)), np.log1p(len(words)), *kinds,
        lengths.mean(), lengths.std(), float(lengths.max()), len(counts) / len(words), common / len(words),
        (len(pairs) + 1) / len(words), marked / len(words), shouted / len(words),
        np.log1p(len(lines)), len(set(lines)) / len(lines), len(words) / len(lines), ended / len(lines),
        packed / len(text), text.count(b"|") / len(words), text.count(b"!") / len(words), sum(map(text.count, (b"#", b"$", b"%", b"&", b"*"))) / len(words),
    ]


def text_statistics(text: str) -> Column:
    """``statistics`` of a text column as an array of floats; NULL counts as empty."""
    @arrow_udf("array<float>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([np.array(statistics(x.as_py()), np.float32) for x in batch], pa.list_(pa.float32()))

    return measure(utf8(text))


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2; a row goes right if its value is above the bound."""

    base: float
    column: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for column, bound, leaf in zip(self.column, self.bound, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (rows[every, column[node]] > bound[node])
            total += leaf[node - len(bound)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to the logistic loss. With no rows, or rows of one label, the score is that label's smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, leaves, width = 2 ** _DEPTH - 1, 2 ** _DEPTH, rows.shape[1]
    column, bound, leaf = np.zeros((_TREES, inner), np.int64), np.full((_TREES, inner), np.inf), np.zeros((_TREES, leaves))
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, column, bound, leaf)
    edges = np.quantile(rows, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).astype(np.float32).T
    bins = np.stack([np.searchsorted(e, rows[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    flat, total = bins + np.arange(width) * _BINS, np.full(len(rows), base)
    for t in range(_TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(_DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (width * _BINS) + flat).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * _BINS).reshape(nodes, width, _BINS).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + _RIDGE) + (all_g - g) ** 2 / (all_h - h + _RIDGE)
            gain[(h < 1) | (all_h - h < 1)] = -1
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            split = np.take_along_axis(gain[:, :, :-1].reshape(nodes, -1), best[:, None], 1)[:, 0] > (all_g ** 2 / (all_h + _RIDGE))[:, 0, 0] + 1e-9
            own = slice(first, first + nodes)
            column[t, own] = best // (_BINS - 1)
            bound[t, own] = np.where(split, edges[column[t, own], best % (_BINS - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), column[t, node]] > bound[t, node])
        node -= inner
        leaf[t] = _RATE * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + _RIDGE)
        total += leaf[t][node]
    return Trees(base, column, bound, leaf)


def learn(labelled: DataFrame, key: str = "doc_id", statistics: str = "statistics", label: str = "label", sample: int = 40_000) -> Trees:
    """Fit trees to rows with statistics and a label of 0 or 1 (others are left out).

    From more than ``sample`` rows, about so many are taken by a hash of their
    id. This bounds what the driver holds to a few megabytes.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(statistics).alias("x"), F.col(label).cast("double").alias("y"))
    share = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.where(share * max(1, rows.count()) < sample).orderBy("key", "x", "y").toArrow()
    x = np.array(chosen.column("x").to_pylist() or np.zeros((0, 1)), np.float32)
    return grow(x, chosen.column("y").to_numpy())


def judge(spark: SparkSession, statistics: str, trees: Trees) -> Column:
    """The probability of label 1, from a column of statistics."""
    shared = spark.sparkContext.broadcast(trees)

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)) if len(batch) else [], pa.float64())

    return score(F.col(statistics))
