"""Spelling variants: words that differ from a much more frequent word by one letter.

Two words one edit apart share a pair of neighbouring letters (a bigram) that
the edit leaves whole. So each word is looked up by two rare bigrams that do not
overlap, its pivots, among the rarest bigrams of the other words. A shared
bigram counts only where its places in the two words fit one edit, and where
the letters outside the stretch that holds the edit are the same. What is left
is compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.scratch import stored

LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTERS = 1 << 16  # bigrams are counted by a hash, so that their counts fit into every task whatever the alphabet
_PREFIX = 3  # of that many bigrams two never overlap


def occurrences(documents: DataFrame, shortest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of at least ``shortest`` letters in the texts, A-Z in lower case: ``key``, word."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{shortest},}}+)"), 1)
    found = documents.select(F.col(key), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def _slot(bigram: str) -> int:
    return zlib.crc32(bigram.encode()) % _COUNTERS


def bigram_counts(words: DataFrame) -> np.ndarray:
    """How many words hold each bigram, by the bigram's hash."""
    starts = F.sequence(F.lit(1), F.char_length("word") - 1)
    bigrams = words.where(F.char_length("word") > 1).select(F.explode(F.transform(starts, lambda i: F.col("word").substr(i, F.lit(2)))).alias("bigram"))
    slots = bigrams.groupBy((F.crc32(F.col("bigram").cast("binary")) % _COUNTERS).cast("int").alias("slot")).count()
    counts = np.zeros(_COUNTERS, np.int64)
    for row in slots.toLocalIterator():  # one row for each counter at most
        counts[row.slot] = row["count"]
    return counts


def rare_places(word: str, counts: np.ndarray) -> list[tuple[int, int]]:
    """Places of the rarest bigrams of a word, in order of place, each with its count; equally rare ones all count."""
    bigrams = sorted((int(counts[_slot(word[i:i + 2])]), word[i:i + 2], i) for i in range(len(word) - 1))
    last = bigrams[min(_PREFIX, len(bigrams)) - 1][:2]
    return sorted((i, n) for n, bigram, i in bigrams if (n, bigram) <= last)


def pivots(places: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Places of ``wanted`` bigrams that do not overlap, with the smallest sum of counts.

    ``best[k]`` is the cheapest choice of k bigrams among those seen that end
    before the next one can begin.
    """
    best: dict[int, tuple[int, list[int]]] = {0: (0, [])}
    waiting: list[tuple[int, dict[int, tuple[int, list[int]]]]] = []
    for place, count in places:
        while waiting and waiting[0][0] <= place:
            for k, choice in waiting.pop(0)[1].items():
                best[k] = min(best.get(k, choice), choice)
        waiting.append((place + 2, {k + 1: (cost + count, [*chosen, place]) for k, (cost, chosen) in best.items() if k < wanted}))
    for _, choices in waiting:
        for k, choice in choices.items():
            best[k] = min(best.get(k, choice), choice)
    return best[max(best)][1]


def _stretches(length: int, place: int) -> Iterator[tuple[int, int, bool]]:
    """Where one edit can lie if the bigram at ``place`` is whole: from, to, and whether that is behind the bigram.

    A side longer than half the word is cut in two, so that much of the word is always known to be equal.
    """
    for a, b, behind in ((0, place, False), (place + 2, length, True)):
        middle = (a + b) // 2
        yield from [(a, middle, behind), (middle, b, behind)] if b - a > length // 2 else [(a, b, behind)]


def _key(length: int, place: int, a: int, b: int, before: str, after: str) -> int:
    return xxhash.xxh64_intdigest(f"{length} {place} {a} {b} {before} {after}")


def index_keys(word: str, counts: np.ndarray) -> list[int]:
    """Under which keys a word is found: for each rare bigram and each stretch, the letters outside the stretch."""
    n = len(word)
    return [_key(n, p, a, b, word[:a], word[b:]) for p, _ in rare_places(word, counts) for a, b, _ in _stretches(n, p)]


def query_keys(word: str, counts: np.ndarray) -> list[int]:
    """Under which keys the words one edit away are found, through one pivot or the other."""
    n, keys = len(word), []
    for pivot in pivots(rare_places(word, counts)):
        for length in (n - 1, n, n + 1):  # of the other word
            for moved in {0, length - n}:  # the bigram stands elsewhere if a letter before it came or went
                place = pivot + moved
                if 0 <= place <= length - 2:
                    keys += [_key(length, place, a, b, word[:a], word[n - length + b:]) for a, b, behind in _stretches(length, place)
                             if (length == n or behind == (moved == 0)) and b - a >= max(length - n, 0) and (a < b or length < n)]
    return keys


def _keyed(find, counts: np.ndarray):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                keys = [find(word, counts) for word in part.column("word").to_pylist()]
                rows = part.take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
                flat = np.array([k for own in keys for k in own], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(flat), *rows.columns], ["key", *rows.schema.names])

    return keyed


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: word, n, other, other_n, each pair in both orders.

    ``words`` has distinct words of at least four letters (word) and their number (n).
    Each word has many keys, so the size of the stored words says little about
    that of the tables joined here: they are merged, never broadcast.
    """
    counts = bigram_counts(words)
    held = words.select("word", "n").mapInArrow(_keyed(index_keys, counts), "key long, word string, n long")
    asked = words.select(F.col("word").alias("word"), F.col("n").alias("n")).mapInArrow(_keyed(query_keys, counts), "key long, word string, n long")
    asked = asked.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = held.join(asked.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1)
    one, two = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    pairs = pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root) for each word that has a form. Each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        steps = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return steps


def variants(found: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus by spelling: word, n, n_near, form, form_n, root.

    ``found`` has one row per occurrence, in the column ``word``. Counted are
    words of at least ``shortest`` letters (four at least) with ``least``
    occurrences or more. Words are near if one inserted, deleted or replaced
    letter (code point) makes one the other. A word's form is its most frequent
    near word, the first in code-point order of equally frequent ones, if that
    is at least ``ratio`` times as frequent; its root is where the forms lead.
    NULL words are left out; a table without words gives no rows.
    """
    if shortest < 4:
        raise ValueError("words of fewer than four letters may have no two separate bigrams")
    words = found.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    form = F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(F.col("best.word").alias("word"), (-F.col("best.n")).alias("n")))
    named = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form")), "forms")
    named = named.select("word", "n", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n"))
    return named.join(_roots(named.where("form is not null")).hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
