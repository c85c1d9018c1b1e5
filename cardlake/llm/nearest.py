"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

Every vector is turned by the same random rotation and then keeps one bit per
dimension, its sign, and one number: how well the signs represent it. From the
bits of a vector and a rotated query the inner product is estimated with a few
bitwise operations, and that number also bounds the error. Only vectors whose
estimate, with its error, could reach the nearest so far are compared exactly.

Queries and vectors meet in blocks, so neither side has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.sources.scratch import stored

VECTORS, QUERIES = 8192, 4096  # of one block
_QUERY_BITS = 6
_CONFIDENCE = 3.0  # standard deviations of the estimate's error that count as possible


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same for everyone who asks."""
    q, r = np.linalg.qr(np.random.default_rng(20).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    spare = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1, bitorder="little").view("<u8")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            turned = _unit(_matrix(part.column("vector"))) @ rotation(int(size))
            fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
            codes = [c.tobytes() for c in _pack((turned > 0).astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes, pa.binary()), pa.array(fit)], [*part.schema.names, "code", "fit"])


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Codes of all vectors: row, id, vector, size, code (sign bits), fit (inner product of vector and code).

    NULL vectors or ids, zero vectors, and vectors that hold NULL, NaN or an
    infinite number are left out. Rows may repeat an id: ``row`` tells them
    apart. Vectors may differ in their number of components.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "id", "vector", F.size("vector").alias("size"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(_encode, f"row long, id {kind}, vector array<double>, size int, code binary, fit double"), "codes")


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of rotated queries with coded vectors, and how far off each vector's may be."""
    d = queries.shape[1]
    low = queries.min(axis=1, keepdims=True)
    step = np.maximum((queries.max(axis=1, keepdims=True) - low) / (2 ** _QUERY_BITS - 1), 1e-12)
    levels = np.rint((queries - low) / step).astype(np.uint8)
    counts = np.zeros((len(queries), len(codes)), np.int32)
    for bit in range(_QUERY_BITS):
        plane = _pack(levels >> bit & 1)
        for w in range(codes.shape[1]):
            counts += np.bitwise_count(plane[:, w, None] & codes[None, :, w]).astype(np.int32) << bit
    ones = np.bitwise_count(codes).sum(axis=1)
    products = (2 * (step * counts + low * ones) - queries.sum(axis=1, keepdims=True)) / np.sqrt(d) / fit
    return products, (_CONFIDENCE * np.sqrt(np.maximum(1 - fit ** 2, 0) / max(1, d - 1)) + step.max() / 2) / fit


def _nearest(k: int):
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and vectors.num_rows:
            order = np.argsort(ids := vectors.column("id").to_numpy(), kind="stable")
            rows = vectors.column("row").to_numpy()[order]
            ids, units = ids[order], _unit(_matrix(vectors.column("vector")))[order]
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), "<u8").reshape(len(ids), -1)[order]
            fit, turn = vectors.column("fit").to_numpy()[order], rotation(units.shape[1])
            wanted, asked = list(zip(queries.column("row").to_pylist(), queries.column("id").to_pylist())), _unit(_matrix(queries.column("vector")))
            for a in range(0, len(asked), 128):
                products, error = estimate(codes, fit, asked[a:a + 128] @ turn)
                for (row, name), query, guess in zip(wanted[a:a + 128], asked[a:a + 128], products):
                    guess[rows == row] = -np.inf
                    first = np.argpartition(-guess, min(k, len(guess)) - 1)[:k]
                    reach = np.einsum("ij,j->i", units[first], query).min() if len(guess) > k else -np.inf
                    near = np.flatnonzero((guess + error >= reach - 1e-9) & (guess > -np.inf))
                    scores = np.einsum("ij,j->i", units[near], query)
                    best = np.argsort(-scores, kind="stable")[:k]
                    found += zip([row] * len(best), [name] * len(best), ids[near[best]], scores[best])
        rows, names, others, scores = zip(*found) if found else ((), (), (), ())
        return pa.table({"query_row": pa.array(rows, pa.int64()), "query_id": pa.array(names, pa.int64()), "vec_id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})

    return nearest


def search(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of an index for each query (rows of an index, too): query_id, rank, vec_id, score.

    Candidates are all rows with as many components as the query, except its
    own. Equal scores are ranked by the smaller id; with fewer than ``k``
    candidates, all are returned. Ids are integers; queries that share one get
    their results under it one by one.
    """
    blocks = -(-codes.count() // VECTORS) or 1
    groups = -(-queries.count() // QUERIES) or 1

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int):
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    # Queries may be rows of the same table. Columns of their own keep the two sides apart when they are grouped.
    asked = queries.select(*[F.col(c).alias(c) for c in ("row", "id", "vector", "size")], part(groups).alias("group"), spread(blocks).alias("block"))
    held = codes.select("row", "id", "vector", "size", "code", "fit", part(blocks).alias("block"), spread(groups).alias("group"))
    found = asked.groupBy("size", "block", "group").cogroup(held.groupBy("size", "block", "group")).applyInArrow(
        _nearest(k), "query_row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
