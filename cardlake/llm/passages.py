"""Remove passages that repeat earlier text, word for word.

A window is a fixed number of consecutive words. Every window is hashed, and
the hashes are dealt out to shards, where equal ones meet: all but the first
occurrence are repeats. What they cover is written back as spans, sorted by
document, which the workers map into memory when they read the texts again.
Texts themselves are never shuffled. Of the windows that a task holds at a
time, only the first of each hash goes to a shard; the others are repeats
already. So a passage that very many documents share reaches its shard once
for each million windows or so, not each time it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.llm.arrays import SharedArrays, shard_bits
from cardlake.llm.text import utf8
from cardlake.sources.scratch import scratch_folder, stored

_FACTOR = 0x9E3779B97F4A7C15
_CHUNK = 1_500_000  # windows hashed before they are handed on
_TEXT = np.int64(32)  # a window's place: its first word's number, above that bits of the text's hash, which tell rows with one id apart


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def text_place(text: bytes) -> int:
    """The place of a text's first word."""
    return xxhash.xxh32_intdigest(text) >> 1 << int(_TEXT)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, run, length = np.zeros(count, np.uint64), 0, words, 1
    while done < size:
        if size & length:
            total += run[done:done + count] * np.uint64(pow(_FACTOR, done, 1 << 64))
            done += length
        run = run[:-length] + run[length:] * np.uint64(pow(_FACTOR, length, 1 << 64)) if len(run) > length else run
        length *= 2
    total ^= total >> np.uint64(32)
    return total * np.uint64(_FACTOR)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: the zeros of small numbers meet and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack(keys: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Windows sorted by document: the documents' ids, how many windows each has, and the steps between their starts."""
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    steps = np.diff(starts, prepend=0)
    steps[new] = starts[new]
    return (_planes(np.diff(keys[new], prepend=0).astype("<i8")), _planes(np.diff(np.r_[new, len(keys)]).astype("<i4")),
            _planes(steps.astype("<i8")))


def _unpack(keys: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts, steps = _numbers(counts, "<i4"), _numbers(steps, "<i8")
    new, total = np.cumsum(counts) - counts, np.cumsum(steps)
    return np.repeat(np.cumsum(_numbers(keys, "<i8")), counts), total - np.repeat(total[new] - steps[new], counts)


def _groups(numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each number with the places where it stands."""
    order = np.argsort(numbers, kind="stable")
    return [(int(numbers[p[0]]), p) for p in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1) if len(p)]


def _recurring(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order, again = np.argsort(values), np.zeros(len(values), bool)
    same = values[order[1:]] == values[order[:-1]]
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def _first_and_later(values: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of each hash's first window, and of those that repeat it; rows that repeat an id do not repeat themselves."""
    order = np.lexsort((starts, keys, values))
    values, keys, starts = values[order], keys[order], starts[order]
    new = np.r_[True, values[1:] != values[:-1]][:len(values)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order[new], order[(keys != keys[first]) | (starts != starts[first])]


def _deal(size: int, bits: int):
    """Hand on the windows of documents: of each hash the first by shard, the others, as known repeats, by bucket without hashes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, np.ndarray]] = []

        def chunk() -> pa.RecordBatch:
            found.sort(key=lambda x: x[:2])  # steps between sorted ids are small
            ids, places, hashes = zip(*found)
            values, keys = np.concatenate(hashes), np.repeat(np.array(ids, np.int64), [len(h) for h in hashes])
            starts = np.concatenate([np.arange(p, p + len(h)) for p, h in zip(places, hashes)])
            again = np.flatnonzero(once := _recurring(values))
            first, later = _first_and_later(values[again], keys[again], starts[again])
            np.logical_not(once, out=once)
            once[again[first]] = True
            once, later = np.flatnonzero(once), np.sort(again[later])
            rows = [(shard, values[own].tobytes(), *_pack(keys[own], starts[own]))
                    for shard, p in _groups((values[once] >> np.uint64(64 - bits)).astype(np.int32)) for own in [once[p]]]
            rows += [(bucket, None, *_pack(keys[own], starts[own])) for bucket, p in _groups(_bucket(keys[later], starts[later], bits)) for own in [later[p]]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                                              ["shard", "hashes", "keys", "counts", "steps"])

        held = 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                value = text.as_py()
                hashes = window_hashes(word_hashes(value.split()), size)
                if len(hashes):
                    found.append((key.as_py(), text_place(value), hashes))
                    held += len(hashes)
                if held >= _CHUNK:
                    yield chunk()
                    found, held = [], 0
        if held:
            yield chunk()

    return deal


def _repeats(bits: int):
    """Of one shard, all windows but the first occurrence of each, by bucket of their document; known repeats pass."""
    def repeats(shard: pa.Table) -> pa.Table:
        known = pc.is_null(shard.column("hashes"))
        passed, shard = shard.filter(known), shard.filter(pc.invert(known))
        passed = passed.select(["shard", "keys", "counts", "steps"]).rename_columns(["bucket", "keys", "counts", "steps"])
        values = np.frombuffer(b"".join(shard.column("hashes").to_pylist()), "<u8")
        again = _recurring(values)  # only of these the rest is kept
        keys, starts, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for row in zip(*(shard.column(c) for c in ("keys", "counts", "steps"))):
            k, s = _unpack(*(x.as_py() for x in row))
            own, at = again[at:at + len(s)], at + len(s)
            keys.append(k[own])
            starts.append(s[own])
        keys, starts = np.concatenate(keys), np.concatenate(starts)
        _, later = _first_and_later(values[again], keys, starts)
        keys, starts = keys[later], starts[later]
        order = np.lexsort((starts, keys))
        keys, starts = keys[order], starts[order]
        rows = [(bucket, *_pack(keys[p], starts[p])) for bucket, p in _groups(_bucket(keys, starts, bits))]
        return pa.concat_tables([passed, pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(passed.schema.types)], passed.schema.names)])

    return repeats


def _bucket(keys: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """Where a text's spans are kept; texts that share an id are dealt out, too."""
    return (((keys ^ starts >> _TEXT).astype(np.uint64) * np.uint64(_FACTOR)) >> np.uint64(64 - bits)).astype(np.int32)


def _spans(size: int, arrays: SharedArrays):
    """Join the repeats of one bucket's documents to spans and write them."""
    def spans(rows: pa.Table) -> pa.Table:
        windows = [_unpack(*(x.as_py() for x in row)) for row in zip(*(rows.column(c) for c in ("keys", "counts", "steps")))]
        keys, starts = (np.concatenate(x) for x in zip(*windows))
        order = np.lexsort((starts, keys))
        keys, starts = keys[order], starts[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + size)]
        last = np.r_[np.flatnonzero(new)[1:] - 1, len(keys) - 1]
        bucket = rows.column("bucket")[0].as_py()
        for name, values in (("keys", keys[new]), ("from", starts[new]), ("to", starts[last] + size)):
            arrays.save(f"{name}-{bucket}", values)
        return pa.table({"bucket": pa.array([bucket], pa.int32())})

    return spans


def without_repeats(documents: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text") -> Column:
    """A column for ``documents``: struct(n_words, n_removed, kept, spans).

    Removed is each word in a window of ``size`` words whose words also occur
    earlier: in a document with a smaller id, or before it in the same one.
    All windows are judged on the texts as given. ``kept`` has the other words
    with one space between them, ``spans`` the removed ones as (first word,
    word after the last). A NULL text has no words. Rows that share id and text
    count as one document delivered twice, which does not repeat itself. Different
    texts under one id, and rows without an id, which come last, follow each
    other in an order that a hash of the text decides.
    """
    nameless = F.xxhash64(utf8(text)).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    name = F.coalesce(F.col(key).cast("long"), nameless)
    rows = documents.select(name.alias("key"), utf8(text).alias("text"))
    bits = shard_bits(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0, each=1 << 24)
    dealt = rows.mapInArrow(_deal(size, bits), "shard int, hashes binary, keys binary, counts binary, steps binary")
    later = dealt.groupBy("shard").applyInArrow(_repeats(bits), "bucket int, keys binary, counts binary, steps binary")
    arrays = SharedArrays(f"{scratch_folder(documents.sparkSession)}/spans-{uuid.uuid4().hex}")
    written = stored(later.groupBy("bucket").applyInArrow(_spans(size, arrays), "bucket int"), "buckets")
    buckets = frozenset(r.bucket for r in written.collect())  # 2 ** bits at most

    def removed(key: int, place: int) -> np.ndarray:
        bucket = int(_bucket(np.array([key]), np.array([place]), bits)[0])
        if bucket not in buckets:
            return np.zeros((0, 2), np.int64)
        keys = arrays.load(f"keys-{bucket}")
        a, b = np.searchsorted(keys, key, side="left"), np.searchsorted(keys, key, side="right")
        first, last = arrays.load(f"from-{bucket}")[a:b], arrays.load(f"to-{bucket}")[a:b]
        own = slice(*np.searchsorted(first, [place, place + (1 << int(_TEXT)) - 1]))
        return np.stack([first[own], last[own]], axis=1) - place

    @arrow_udf("struct<n_words:long,n_removed:long,kept:string,spans:array<array<long>>>")
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, texts in batches:
            total, gone, kept, spans = [], [], [], []
            for key, value in zip(keys, texts):
                value = value.as_py()
                words, at, left = value.split(), 0, []
                found = removed(key.as_py(), text_place(value)).tolist()
                for a, b in found:
                    left += words[at:a]
                    at = b
                left += words[at:]
                total.append(len(words))
                gone.append(len(words) - len(left))
                kept.append(b" ".join(left))
                spans.append(found)
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                                              pa.array(spans, pa.list_(pa.list_(pa.int64())))], ["n_words", "n_removed", "kept", "spans"])

    return clean(name, utf8(text))
