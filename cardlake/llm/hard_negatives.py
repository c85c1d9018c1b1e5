"""Hard negatives for contrastive training: near vectors of another label, within a band below each positive.

Vectors are compared by the inner product of whole numbers. All are turned by
one random rotation, and of each the signs are stored, with how far the vector
runs along its own signs (``along``) and how much of it does not (``rest``). A
count of common bits then gives an anchor's product with the signs, and so the
part of the inner product that runs along them. The other part cannot be larger
than the product of the two lengths that are left (Cauchy-Schwarz), so every
inner product has sure bounds. Only vectors whose bounds reach what is wanted
are multiplied out.

Vectors stay where they are stored: each task takes a part of them into memory
and goes through all anchors, which it reads from their own table in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.nearest import rotation
from cardlake.sources.scratch import stored

HELD = 1 << 26  # bytes of vectors that a task compares at once
ANCHORS = 512  # read at once
_LEVELS = 63  # steps of a rotated anchor's components; six bits
_LONGEST = 2.0 ** 31  # a vector's length, so that every inner product fits into 64 bits


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1, bitorder="little").view("<u8")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(column, "chunks", [column])]).reshape(len(column), -1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector")], np.int64)
        for size in np.unique(sizes):  # vectors of one length at a time
            part = batch.filter(pa.array(sizes == size))
            turned = _matrix(part.column("vector")).astype(np.float64) @ rotation(int(size))
            along = np.abs(turned).sum(axis=1) / np.sqrt(size)
            rest = np.sqrt(np.maximum(np.einsum("ij,ij->i", turned, turned) - along ** 2, 0))
            codes = pa.array([c.tobytes() for c in _pack((turned > 0).astype(np.uint8))], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, codes, pa.array(along), pa.array(rest)], [*part.schema.names, "code", "along", "rest"])


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """Vectors in whole numbers, floor(scale * component), with their codes: row, id, label, vector, code, along, rest.

    Left out are rows without a label, a vector or an id, with an empty vector,
    or with a component that is NULL, NaN or infinite; so are vectors whose
    whole numbers are longer than 2 ** 31, since their products might not fit.
    Each row counts by itself, also if it repeats another's id.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(F.when(F.abs(x) < _LONGEST, x.cast("double")) * scale))
    finite = F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double")) < _LONGEST), F.lit(False))  # NaN is larger than any number
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x) < _LONGEST ** 2)
    kind = "row long, id long, label long, vector array<long>"
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    return stored(rows.mapInArrow(_encode, f"{kind}, code binary, along double, rest double"), "codes")


def bounds(anchors: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between which numbers each anchor's inner product with each coded vector lies."""
    d = anchors.shape[1]
    turned = anchors.astype(np.float64) @ rotation(d)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / _LEVELS
    levels = np.rint((turned - low) / step).astype(np.uint8)
    common = np.zeros((len(anchors), len(codes)), np.int32)
    for bit in range(_LEVELS.bit_length()):
        plane = _pack(levels >> bit & 1)
        for w in range(codes.shape[1]):
            common += np.bitwise_count(plane[:, w, None] & codes[None, :, w]).astype(np.int32) << bit
    near = low + step * levels
    signed = 2 * (step * common + low * np.bitwise_count(codes).sum(axis=1)) - near.sum(axis=1, keepdims=True)
    off = np.abs(turned - near).sum(axis=1, keepdims=True)  # the steps of the anchor's components
    least = np.maximum(np.abs(signed) - off, 0) / np.sqrt(d)
    left = np.sqrt(np.maximum(np.einsum("ij,ij->i", turned, turned)[:, None] - least ** 2, 0))
    middle, reach = signed * along / np.sqrt(d), off * along / np.sqrt(d) + left * rest
    reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding
    return middle - reach, middle + reach


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, equal ones by the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
        return places[np.lexsort((ids[places], -scores[places]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _reaching(low: np.ndarray, high: np.ndarray, floor: int, ceiling: int, k: int) -> np.ndarray:
    """Which vectors can be among the k best between ``floor`` and ``ceiling``."""
    sure = low[(low >= floor) & (high <= ceiling)]
    least = np.partition(sure, -k)[-k] if len(sure) >= k else floor
    return (high >= max(floor, least)) & (low <= ceiling)


def _positives(anchor: dict, label: np.ndarray, row: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, int, int]]:
    yield 0, (label == anchor["label"]) & (row != anchor["row"]), -(1 << 62), 1 << 62


def _negatives(low: int, high: int):
    def wanted(anchor: dict, label: np.ndarray, row: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, int, int]]:
        other = label != anchor["label"]
        for place, positive in enumerate(anchor["positives"]):
            yield place, other, -(-low * positive["score"] // 100), high * positive["score"] // 100

    return wanted


def _search(table: str, wanted, k: int):
    """Go through the anchors of a stored table; for each of what ``wanted`` says of an anchor, the k best of the vectors at hand."""
    def anchors(size: int) -> Iterator[pa.Table]:
        store, path = fs.FileSystem.from_uri(table) if ":" in table else (fs.LocalFileSystem(), table)
        files = ds.dataset(path, format="parquet", filesystem=store)
        for batch in files.to_batches(batch_size=ANCHORS, filter=ds.field("size") == size):
            if batch.num_rows:
                yield pa.Table.from_batches([batch])

    def compare(held: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
        vectors, (row, ids, label, along, rest) = _matrix(held.column("vector")), (held.column(c).to_numpy() for c in ("row", "id", "label", "along", "rest"))
        codes = np.frombuffer(b"".join(held.column("code").to_pylist()), "<u8").reshape(len(ids), -1)
        for block in anchors(size):
            found = []
            asked = _matrix(block.column("vector"))
            rows = block.drop_columns(["vector"]).to_pylist()
            step = max(1, (1 << 22) // len(ids))  # so that the bounds of some anchors fill about 100 MB
            for start in range(0, len(asked), step):
                for anchor, own, low, high in zip(rows[start:start + step], asked[start:start + step], *bounds(asked[start:start + step], codes, along, rest)):
                    for place, allowed, floor, ceiling in wanted(anchor, label, row, k):
                        if floor > ceiling:
                            continue
                        near = np.flatnonzero(allowed)
                        near = near[_reaching(low[near], high[near], floor, ceiling, k)]
                        scores = vectors[near] @ own
                        inside = (scores >= floor) & (scores <= ceiling)
                        near, scores = near[inside], scores[inside]
                        found += [(anchor["row"], place, row[near[i]], ids[near[i]], scores[i]) for i in _best(scores, ids[near], k)]
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "place", "row", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            sizes = np.array([len(c) for c in batch.column("vector")], np.int64)
            for size in np.unique(sizes).tolist():
                own = waiting.setdefault(size, [])
                own.append(batch.filter(pa.array(sizes == size)))
                if sum(b.num_rows for b in own) * size * 8 >= HELD:
                    yield from compare(pa.Table.from_batches(waiting.pop(size)), size)
        for size, own in waiting.items():
            yield from compare(pa.Table.from_batches(own), size)

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Of what the tasks found, the k best for each anchor and place."""
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _folder(table: DataFrame) -> str | None:
    """Where a stored table lies; None for a table without rows."""
    files = table.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else None


def mine(codes: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive the hardest negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``codes`` is an index, ``anchors`` rows of it. An anchor's positives are the
    ``positives`` other rows of its label with the largest inner products; all,
    if there are fewer. Its negatives for a positive are the ``negatives`` rows
    of other labels with the largest inner products among those between ``low``
    and ``high`` percent of the positive's. Equal products are ranked by the
    smaller id. Vectors of different lengths are never compared. Without rows
    that qualify, nothing is returned for an anchor.
    """
    kind = "anchor long, place long, row long, id long, score long"
    asked = stored(anchors.select("row", "id", "label", "vector", F.size("vector").alias("size")), "anchors")
    near = codes.mapInArrow(_search(_folder(asked), _positives, positives), kind)
    near = _ranked(near, positives).groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    known = stored(asked.join(near, asked.row == near.anchor).drop("anchor"), "positives")
    far = _ranked(codes.mapInArrow(_search(_folder(known), _negatives(low, high), negatives), kind), negatives)
    named = far.join(known.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "positives"), "anchor")
    named = named.withColumn("positive", F.col("positives")[F.col("place").cast("int")])
    return named.select("anchor_id", F.col("positive.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
