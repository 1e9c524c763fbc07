"""Exact nearest neighbours by inner product with a table of distances to pivots.

For a pivot p, |d(q, p) - d(x, p)| is a lower bound of the distance of q and x. The largest such
bound over many pivots bounds the inner product from above, since
q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2. Candidates are scored in the order of their bounds, until no
bound left can reach the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.llm.tables import store

_FOUND = "query_id long, vec_id long, score long"
STEP = 64


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x). Vectors that are null or hold a null, NaN or
    infinite component are left out."""
    x = F.col("embedding").cast("array<double>")
    sound: Column = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(x.isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """The origin and far-apart vectors: each next pivot is the one farthest from those before it."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.linalg.norm(sample, axis=1)
    while len(pivots) < count and nearest.max(initial=0) > 0:
        pivots.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)


def best_in_block(query: np.ndarray, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: float, k: int) -> np.ndarray:
    """Rows of the ``k`` best scores of a block for one query, ties to smaller ids.

    Scores candidates in steps of falling ``bound`` and stops when the next bound is below
    ``least`` or below the ``k``-th best score so far. A bound of minus infinity excludes a row.
    """
    order = np.argsort(-bound, kind="stable")
    order = order[: np.count_nonzero(bound > -np.inf)]
    rows, scores, at, step = np.zeros(0, np.int64), vectors[:0] @ query, 0, STEP
    while at < len(order) and bound[order[at]] >= (least if len(scores) < k else max(least, scores[-1])):
        taken = order[at : at + step]
        rows = np.concatenate([rows, taken])
        scores = np.concatenate([scores, vectors[taken] @ query])
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        at, step = at + step, step * 2
    return rows


def _matrix(column: pa.Array, width: int, kind: type = float) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scored(column: pa.Array, width: int) -> np.ndarray:
    """Whole vectors to multiply: as floats, which are much faster, where these are exact."""
    whole = _matrix(column, width, np.int64)
    largest = max(abs(int(whole.min(initial=0))), int(whole.max(initial=0)))
    return whole.astype(float) if largest**2 * width < 2**53 else whole


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def top_inner_products(
    vectors: DataFrame, query_filter: Column, k: int = 5, pivots: int = 32, sample: int = 2048, block: int = 4096
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other vector.

    ``vectors`` has vec_id and v (whole numbers); the rows that ``query_filter`` keeps are queries.
    Returns query_id, rank from 1, vec_id and score, ties to the smaller id. Repeated rows count
    once, a row never matches its own id, rows without id are left out, and shorter vectors count
    as followed by zeros. Pivots come from at most ``sample`` vectors. Queries are taken ``block``
    at a time, each block against all vectors, so a task never holds more.
    """
    spark = vectors.sparkSession
    rows = store(vectors.where("vec_id is not null").distinct(), "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    seen = rows.orderBy(F.xxhash64("vec_id", "v")).limit(sample).toArrow().combine_chunks()
    if not len(seen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seen_ids, seen_vectors = seen["vec_id"].to_numpy(), _matrix(seen["v"].combine_chunks(), width)
    table = choose_pivots(seen_vectors, pivots)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch["v"], width), table)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(list(away), pa.list_(pa.float64()))], names=["vec_id", "v", "away"])

    measured = store(rows.mapInArrow(with_distances, "vec_id long, v array<long>, away array<double>"), "pivot-table")
    queries = measured.where(query_filter)
    blocks = max(1, -(-queries.count() // block))
    # Stored one by one, so that the driver holds one block of queries at a time.
    found = [store(_search(measured, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), seen_ids, seen_vectors, len(table), k), "matches") for i in range(blocks)]
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return everything.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(measured: DataFrame, queries: DataFrame, seen_ids: np.ndarray, seen: np.ndarray, pivots: int, k: int) -> DataFrame:
    """The best of each task's vectors for one block of queries."""
    width = seen.shape[1]
    block = queries.toArrow().combine_chunks()
    ids = block["vec_id"].to_numpy()
    own, away = (kind(block[c].combine_chunks(), n) if len(block) else np.zeros((0, n)) for kind, c, n in ((_scored, "v", width), (_matrix, "away", pivots)))
    # The k-th best score among the sampled vectors: no task needs to report less.
    scores = np.where(ids[:, None] == seen_ids, -np.inf, own @ seen.T)
    least = np.partition(scores, -k, axis=1)[:, -k] if len(seen) >= k else np.full(len(ids), -np.inf)
    least = np.where(np.abs(least) < 2.0**53, least, least - 1e-9 * np.abs(least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = batch["vec_id"].to_numpy()
            vectors, far = _scored(batch["v"], width), _matrix(batch["away"], pivots)
            exact = own if vectors.dtype == own.dtype else own.astype(np.int64)
            vectors = vectors.astype(exact.dtype)
            out = []
            for query_id, query, near, low in zip(ids, exact, away, least):
                gap = np.abs(far - near).max(axis=1)
                # The first pivot is the origin, so its distances are the vectors' lengths.
                bound = (near[0] ** 2 + far[:, 0] ** 2 - gap**2) / 2
                bound = np.where(there == query_id, -np.inf, bound + 1e-6 * (1 + np.abs(bound) + near[0] ** 2 + far[:, 0] ** 2))
                rows = best_in_block(query, bound, there, vectors, low, k)
                out += [(query_id, there[i], int(vectors[i] @ query)) for i in rows]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return measured.mapInArrow(search, _FOUND)
