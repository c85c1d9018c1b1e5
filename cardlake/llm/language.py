"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one, two and three characters that begin with a letter are hashed to a
fixed number of columns. Learning counts them per language in Spark; the
result is a matrix of log probabilities, small enough to send to every worker,
where a batch of texts is scored by summing the rows of the n-grams it has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.text import slices

UNKNOWN = "und"
_HASH_BITS = 15
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each hash and a column for each language; ``prior`` is the languages' own."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(texts: Sequence[str | None], characters: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, hash) of all n-grams, in slices of so many characters; a slice also sees the two characters after it."""
    parts, held = [], 0

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("\0\0".join(t for _, t, _ in parts).encode("utf-32-le", "surrogatepass") + bytes(8), "<u4")
        codes = np.where(_letters()[codes], codes, np.uint32(0))
        owner = np.repeat([x for i, _, _ in parts for x in (i, -1)], [n for _, t, own in parts for n in (own, len(t) - own + 2)])
        keep = (codes != 0) & (owner >= 0)
        total, found = np.zeros(len(codes), np.uint32), []
        for n, factor in enumerate(_FACTORS):
            total[: len(codes) - n] += codes[n:] * factor
            found.append((total[keep] * np.uint32(2654435769)) >> np.uint32(32 - _HASH_BITS))
        return np.tile(owner[keep], len(found)), np.concatenate(found)

    for i, text in enumerate(texts):
        text = (text or "").lower()
        for a in range(0, len(text), characters):
            parts.append((i, text[a:a + characters + 2], min(characters, len(text) - a)))
            held += len(parts[-1][1])
            if held >= characters:
                yield hashed()
                parts, held = [], 0
    if parts:
        yield hashed()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for owner, hashes in _ngrams(batch.column(1).to_pylist(), 200_000):
            for name in set(names[owner]):
                counts.setdefault(name, np.zeros(1 << _HASH_BITS, np.int64))
                counts[name] += np.bincount(hashes[names[owner] == name], minlength=1 << _HASH_BITS)
    for name, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(n[used])],
                                         ["language", "hash", "n"])


def learn(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = 5_000) -> LanguageModel:
    """Learn from the rows that have a language and a text.

    A language with more than ``sample`` documents is learned from about so
    many of them, chosen by a hash of their id; this bounds what learning
    costs, whatever the corpus holds. Without any labelled row the model has
    no language.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language is not null and text is not null")
    per_language = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    share = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    large = F.create_map(*[F.lit(x) for name, n in per_language.items() if n > sample for x in (name, sample / n)])
    chosen = rows.where(share < F.coalesce(large[F.col("language")], F.lit(1.0))) if max(per_language.values(), default=0) > sample else rows
    counts = chosen.select("language", "text").mapInArrow(_count, "language string, hash int, n long")
    found = counts.groupBy("language", "hash").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found.column("language").to_pylist()))
    table = np.full((1 << _HASH_BITS, len(languages)), _SMOOTHING)
    columns = {name: i for i, name in enumerate(languages)}
    table[found.column("hash").to_numpy(), [columns[x] for x in found.column("language").to_pylist()]] += found.column("n").to_numpy()
    prior = np.array([per_language[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32), np.log(prior / prior.sum()))


def _score(texts: Sequence[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    sums, known = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), bool)
    for owner, hashes in _ngrams(texts, max(10_000, 1_000_000 // max(1, len(model.languages)))):
        if not len(owner):
            continue
        known[owner] = True
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        np.add.at(sums, owner[starts], np.add.reduceat(model.weights[hashes], starts, axis=0, dtype=np.float64))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    sums += model.prior
    best = sums.argmax(axis=1)
    score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def identify(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """struct(language, score) of a text column: the likeliest language and its posterior probability.

    Texts that are NULL or have no letter, and all texts if the model knows no
    language, are ``und`` with score 0. Of equally likely languages, the first
    in code-point order is taken.
    """
    shared = spark.sparkContext.broadcast(model)  # 128 KB for each language

    @arrow_udf("struct<language:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            names, scores = _score(batch.to_pylist(), shared.value)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return predict(F.col(text))
