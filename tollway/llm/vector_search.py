"""Exact search for the vectors with the largest inner products.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation. Two vectors' inner product is at most the sum over segments of
``length * (mean * mean + deviation * deviation)``; as a distance, that is a lower
bound. Pairs are first held against the bound over a few long segments, the ones
left against that over more and shorter segments, and only survivors are compared
in full. Nothing is lost, since a bound never falls below the true product.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.sources.sinks import checkpoint_stage, new_run_dir

SEGMENTS = (4, 16)
#: Query vectors held by each task at a time, and rows compared with them at a time.
QUERY_BLOCK, ROW_BLOCK = 4096, 1024
#: Whole numbers below this are exact as doubles.
EXACT = float(1 << 53)
#: Scores beyond the range of a long are set to its ends; the lowest number stands for no score.
NONE, LOWEST, HIGHEST = -(1 << 63), 1 - (1 << 63), (1 << 63) - 1
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)`` with ``v`` the components times ``scale``, rounded down.

    Vectors that are null or empty, or hold null, NaN or infinite components, are
    left out, as are those with a null ``vec_id``. Doubles hold these whole numbers
    exactly, however large they are.
    """
    # Beyond 2**52 every double is whole already, and too large for the function that rounds down.
    down = lambda x: F.when(F.abs(x) < EXACT / 2, F.floor(x).cast("double")).otherwise(x)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: down(x * scale))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    return vectors.where(some).where(fit).select(
        F.col("vec_id").cast("long"), whole.alias("v")
    )


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of ``vectors`` from above."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    weights = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * w for p, w in zip(parts, weights, strict=True)]
    spreads = [p.std(axis=1) * w for p, w in zip(parts, weights, strict=True)]
    return np.stack(means + spreads, axis=1)


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of rows ``i`` of ``a`` with rows ``j`` of ``b``; all of them at once where most are wanted."""
    if len(i) * 64 > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


def scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact ``products`` as whole numbers; where doubles can't hold them, Python's own numbers do."""
    found = products(a, b, i, j)
    large = np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j] >= EXACT
    whole = np.where(large, 0, found).astype(np.int64)
    for n in np.flatnonzero(large).tolist():
        total = sum(int(x) * int(y) for x, y in zip(a[i[n]].tolist(), b[j[n]].tolist(), strict=True))
        whole[n] = min(max(total, LOWEST), HIGHEST)
    return whole


class TopProducts:
    """The ``k`` best rows so far for each vector of a block of queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids, self._vectors, self._k = ids, vectors.astype(np.float64), k
        self._coarse = [summaries(self._vectors, s) for s in SEGMENTS]
        self._score = np.full((len(ids), k), NONE)
        self._row = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        vectors = vectors.astype(np.float64)
        worst = np.where(self._score[:, -1] == NONE, -np.inf, self._score[:, -1])
        # A little slack covers the rounding of the bounds.
        slack = 1e-9 * np.linalg.norm(self._vectors, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0) + 1e-6
        alive = self._coarse[0] @ summaries(vectors, SEGMENTS[0]).T >= (worst - slack)[:, None]
        q, r = np.nonzero(alive & (self._ids[:, None] != ids[None, :]))
        for segments, held in zip(SEGMENTS[1:], self._coarse[1:], strict=True):
            bound = products(held, summaries(vectors, segments), q, r)
            keep = bound >= (worst - slack)[q]
            q, r = q[keep], r[keep]
        score = scores(self._vectors, vectors, q, r)
        keep = score >= self._score[q, -1]
        q, r, score = q[keep], r[keep], score[keep]
        touched = np.unique(q)
        known = np.repeat(touched, self._k)
        q = np.concatenate([known, q])
        score = np.concatenate([self._score[touched].ravel(), score])
        row = np.concatenate([self._row[touched].ravel(), ids[r]])
        order = np.lexsort((row, ~score, q))
        q, score, row = q[order], score[order], row[order]
        first = np.searchsorted(q, touched)
        best = first[:, None] + np.arange(self._k)
        self._score[touched], self._row[touched] = score[best], row[best]

    def rows(self):
        """``(query_id, vec_id, score)`` arrays of what was found."""
        found = self._score != NONE
        return np.repeat(self._ids, found.sum(axis=1)), self._row[found], self._score[found]


def _blocks(ids: np.ndarray, vectors: pa.Array):
    """``(ids, matrix)`` for each vector length in a column of lists."""
    lengths = vectors.value_lengths().to_numpy()
    values, starts = vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield int(n), ids[rows], values[starts[rows][:, None] + np.arange(n)]


def search_block(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` best of ``rows`` found by each task for a block of queries."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)  # QUERY_BLOCK rows at most

    def run(batches):
        table = shared.value.combine_chunks()
        if not table.num_rows:
            return
        best = {
            n: TopProducts(ids, v, k)
            for n, ids, v in _blocks(table.column("vec_id").to_numpy(), table.column("v").chunk(0))
        }
        for batch in batches:
            for n, ids, matrix in _blocks(batch.column("vec_id").to_numpy(), batch.column("v")):
                for at in range(0, len(ids) if n in best else 0, ROW_BLOCK):
                    best[n].add(ids[at : at + ROW_BLOCK], matrix[at : at + ROW_BLOCK])
        for found in best.values():
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found.rows())), ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, _FOUND)


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, work_dir: str | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query vector, the ``k`` other vectors with the largest products.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. Queries are
    the vectors whose ``vec_id`` is divisible by ``every``; they are searched in blocks
    against all vectors of their length. Equal scores go to the smaller ``vec_id``. A
    query with fewer than ``k`` others gets them all. Rows that repeat a ``vec_id`` never
    match each other; as results each counts, as a query only the one with the smallest vector does.
    """
    work_dir = work_dir or new_run_dir(vectors.sparkSession, "top_products")
    rows = checkpoint_stage(integer_vectors(vectors), f"{work_dir}/vectors")
    queries = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = max(1, -(-queries.count() * 5 // (4 * QUERY_BLOCK)))  # with room for uneven ones
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    numbered = checkpoint_stage(numbered, f"{work_dir}/queries", ["block"])
    found = []
    for (block,) in numbered.select("block").distinct().sort("block").collect():
        held = numbered.where(F.col("block") == block).select("vec_id", "v").toArrow()
        found.append(checkpoint_stage(search_block(rows, held, k), f"{work_dir}/found={block}"))
    if not found:
        found = [rows.sparkSession.createDataFrame([], _FOUND)]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
