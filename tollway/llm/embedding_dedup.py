"""Near-duplicate vectors by cosine, found with cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and hashed to the
coordinate axis that it then lies closest to. A bucket joins several such hashes.
Vectors at a small angle mostly share a bucket; those that just miss it are caught
by probing: each vector also stands in the next likeliest buckets of every table.

Chance also brings unlike vectors together, so the vectors of a bucket are first
compared by short sketches, and only those with a likely partner go on. Every pair
of these is verified by its true cosine, so hashing can miss a link but never makes
one up. A crowded bucket is cut into parts, and each pair of parts is a piece of work
of its own. Equal vectors are one node, however many there are.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.llm.components import local_stars
from tollway.operators.components import connected_components
from tollway.sources.sinks import checkpoint_stage, new_run_dir

#: Tables of buckets, axes that make up a bucket, and buckets probed in each table beside a vector's own.
TABLES, AXES, PROBES = 7, 4, 5
#: Axes close to a vector that probing tries for each part of a bucket.
NEAR_AXES = 4
#: Vectors of a bucket in one part; a task compares two parts at a time.
PART_ROWS = 1024
#: Vectors hashed at a time, few enough to stay in a processor's cache.
HASH_ROWS = 512
SEED = 11
#: Bits of a sketch: on which side of random planes a vector lies. Two vectors differ in as many as their angle says;
#: pairs are passed on up to ``SLACK`` deviations above that, which drops one true pair in millions at most.
SKETCH_BITS, SLACK = 128, 6


def hadamard(x: np.ndarray) -> None:
    """Fast Hadamard transform of each column in place; there are as many rows as a power of two."""
    step = 1
    while step < len(x):
        pairs = x.reshape(-1, 2, step, x.shape[1])
        upper = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = upper
        step *= 2


class CrossPolytope:
    """Bucket keys of vectors of one length."""

    def __init__(self, length: int, tables: int = TABLES, axes: int = AXES, probes: int = PROBES):
        self._width = 1 << max(0, length - 1).bit_length()
        signs = np.random.default_rng([SEED, length]).choice([-1.0, 1.0], (tables, axes, 3, self._width, 1))
        signs = (signs / np.sqrt(self._width)).astype(np.float32)
        self._signs, self._length, self._probes = signs, length, probes
        near = range(min(NEAR_AXES, self._width))
        self._picks = [p for p in product(near, repeat=axes) if sum(p) < NEAR_AXES]

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """The sketch of each row, as two 64-bit numbers."""
        planes = np.random.default_rng([SEED, self._length, SKETCH_BITS]).normal(size=(self._length, SKETCH_BITS))
        return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """For each row its buckets in every table, the likeliest first."""
        padded = np.zeros((self._width, len(vectors)), np.float32)
        padded[: self._length] = vectors.T
        return np.concatenate([self._table(padded, t) for t in range(len(self._signs))], axis=1)

    def _table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        cost = np.zeros((vectors.shape[1], len(self._picks)))
        key = np.full(cost.shape, self._length * len(self._signs) + table, np.uint64)
        for axis, signs in enumerate(self._signs[table]):
            turned = vectors
            for flips in signs:
                turned = turned * flips
                hadamard(turned)
            size = -np.abs(turned.T)
            near = np.argpartition(size, min(NEAR_AXES, self._width) - 1, axis=1)[:, :NEAR_AXES]
            near = np.take_along_axis(near, np.argsort(np.take_along_axis(size, near, 1), axis=1), 1)
            far = np.take_along_axis(size, near, 1)
            far -= far[:, :1]
            name = near * 2 + (np.take_along_axis(turned.T, near, 1) > 0)
            pick = [p[axis] for p in self._picks]
            cost += far[:, pick] ** 2
            key = (key ^ name[:, pick].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        best = np.argsort(cost, axis=1, kind="stable")[:, : 1 + self._probes]
        return np.take_along_axis(key, best, 1)


def _matrices(column: pa.Array):
    """``(rows, matrix)`` for each length in a column of number lists."""
    lengths = column.value_lengths().to_numpy()
    values, starts = column.flatten().to_numpy().astype(np.float64), np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, values[starts[rows][:, None] + np.arange(n)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches):
    """Task function: the bucket keys and the sketch of each vector."""
    known: dict[int, CrossPolytope] = {}
    for batch in batches:
        keys: list = [None] * batch.num_rows
        sketch = np.zeros((batch.num_rows, SKETCH_BITS // 64), np.int64)
        for rows, matrix in _matrices(batch.column("embedding")):
            hasher = known.setdefault(matrix.shape[1], CrossPolytope(matrix.shape[1]))
            for at in range(0, len(rows), HASH_ROWS):
                unit = _unit(matrix[at : at + HASH_ROWS])
                sketch[rows[at : at + HASH_ROWS]] = hasher.sketches(unit)
                found = hasher.keys(unit).view(np.int64)
                for row, own in zip(rows[at : at + HASH_ROWS], found, strict=True):
                    keys[row] = np.unique(own)
        columns = [batch.column("node"), batch.column("size"), batch.column("embedding"), pa.array(keys, pa.list_(pa.int64()))]
        columns += map(pa.array, sketch.T)
        yield pa.RecordBatch.from_arrays(columns, ["node", "size", "embedding", "keys", "sketch_a", "sketch_b"])


def _met_before(left: list[np.ndarray], right: list[np.ndarray], key: int) -> np.ndarray:
    """Which pairs of rows share a bucket with a smaller key, where they are counted instead."""
    names, places = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(k) for k in left + right])
    inside = names[places] < key
    owner, places = owner[inside], places[inside]
    seen = np.bincount(places, minlength=1)
    met = np.zeros((len(left), len(right)), bool)
    shared = np.flatnonzero(seen > 1)
    for at in range(0, len(shared), 1024):
        some = shared[at : at + 1024]
        column = np.searchsorted(some, places)
        hit = (column < len(some)) & (some[np.minimum(column, len(some) - 1)] == places)
        held = np.zeros((len(left) + len(right), len(some)), np.float32)
        held[owner[hit], column[hit]] = 1
        met |= held[: len(left)] @ held[len(left) :].T > 0
    return met


def _units(column: pa.Array) -> np.ndarray:
    """All vectors of a column at length one, those with fewer components filled up with zeros."""
    found = [(rows, _unit(matrix)) for rows, matrix in _matrices(column)]
    units = np.zeros((len(column), max((m.shape[1] for _, m in found), default=0)))
    for rows, matrix in found:
        units[rows, : matrix.shape[1]] = matrix
    return units


def _joined(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    if above.ndim == 2 and above.shape[1] != below.shape[1]:
        wide = max(above.shape[1], below.shape[1])
        above, below = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (above, below))
    return np.concatenate([above, below])


def _pieces(batches, columns):
    """``((key, a, b), rows)`` of each piece of work, from rows sorted by it; ``columns`` reads those of a batch."""
    held, work = None, None
    for batch in batches:
        ids = np.stack([batch.column(n).to_numpy() for n in ("key", "a", "b")], axis=1)
        read = columns(batch)
        first = np.ones(len(ids), bool)
        first[1:] = (ids[1:] != ids[:-1]).any(axis=1)
        starts = np.flatnonzero(first)
        for start, end in zip(starts.tolist(), np.append(starts[1:], len(ids)).tolist(), strict=True):
            rows = {n: c[start:end] for n, c in read.items()}
            if work == tuple(ids[start]):
                held = {n: _joined(held[n], rows[n]) for n in rows}
                continue
            if held is not None:
                yield work, held
            held, work = rows, tuple(ids[start])
    if held is not None:
        yield work, held


def _with_partner(threshold: float):
    """Task function: the rows of each piece of work that have a likely partner in it, by their sketches."""
    share = np.arccos(threshold) / np.pi
    limit = SKETCH_BITS * share + SLACK * np.sqrt(SKETCH_BITS * share * (1 - share))

    def apart(rows: dict, i, j) -> np.ndarray:
        return sum(np.bitwise_count((rows[s][i] ^ rows[s][j]).view(np.uint64)).astype(np.int16) for s in ("sketch_a", "sketch_b"))

    def run(batches):
        names = ("node", "part", "sketch_a", "sketch_b")
        kept = []
        for work, rows in _pieces(batches, lambda b: {n: b.column(n).to_numpy() for n in names}):
            if len(rows["node"]) == 2:  # most pieces by far
                good = [0, 1] if apart(rows, 0, 1) <= limit else []
            else:
                first, second = (np.flatnonzero(rows["part"] == p) for p in work[1:])
                near = apart(rows, first[:, None], second[None, :]) <= limit
                near &= first[:, None] != second[None, :]
                good = np.union1d(first[near.any(axis=1)], second[near.any(axis=0)])
            kept += ((*work, rows["node"][i], rows["part"][i]) for i in good)
            if len(kept) > 1 << 16:
                yield _places(kept)
                kept = []
        if kept:
            yield _places(kept)

    return run


def _places(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in zip(*rows, strict=True)], ["key", "a", "b", "node", "part"])


def _compare(threshold: float):
    """Task function: verified links of each piece of work, from rows sorted by (key, a, b)."""

    def links(key: int, a: int, b: int, rows: dict) -> pa.RecordBatch | None:
        first, second = np.flatnonzero(rows["part"] == a), np.flatnonzero(rows["part"] == b)
        if not len(first) or not len(second):
            return None
        unit = rows["unit"]
        close = unit[first] @ unit[second].T >= threshold
        if a == b:
            close = np.triu(close, 1)
        if not close.any():
            return None
        close &= ~_met_before([rows["keys"][i] for i in first], [rows["keys"][i] for i in second], key)
        i, j = np.nonzero(close)
        if not len(i):
            return None
        count = np.zeros(len(unit), np.int64)
        np.add.at(count, first, close @ rows["size"][second])
        np.add.at(count, second, close.T @ rows["size"][first])
        node = rows["node"]
        moved, low = local_stars(node[first[i]], node[second[j]])
        linked = np.flatnonzero(count)
        order = np.argsort(moved)
        at = np.minimum(np.searchsorted(moved[order], node[linked]), len(moved) - 1)
        other = np.where(moved[order][at] == node[linked], low[order][at], node[linked])
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(other), pa.array(count[linked])], ["node", "other", "links"]
        )

    def run(batches):
        def columns(batch):
            found = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("node", "part", "size", "keys")}
            return found | {"unit": _units(batch.column("embedding"))}

        for work, rows in _pieces(batches, columns):
            if (found := links(*work, rows)) is not None:
                yield found

    return run


def comparable(embedding: Column) -> Column:
    """True for vectors that have a direction: not null, not all zero, and without null, NaN or infinite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, work_dir: str | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vectors``.

    ``vectors`` needs ``vec_id`` (a whole number) and ``embedding`` (an array of numbers);
    other columns are not read. Two vectors of one length are linked when their cosine
    is at least ``threshold``. ``n_links`` counts the other rows that a row is linked to,
    ``component_id`` is the smallest ``vec_id`` that it reaches over links, and ``kept``
    marks the row with that id. Vectors without a direction (see ``comparable``) are
    linked with nothing. Rows that repeat a ``vec_id`` count as rows of their own. A null
    ``vec_id`` takes no part and comes back with no links. An empty table gives an empty result.

    Distinct vectors of a dense group are all compared with each other, as counting
    their links takes; equal ones are compared once.
    """
    work_dir = work_dir or new_run_dir(vectors.sparkSession, "similar_vectors")
    # Two 64-bit hashes stand for the vector where rows meet their class, so that joins don't carry it.
    same = F.struct(F.xxhash64(F.lit(1), "embedding"), F.xxhash64(F.lit(2), "embedding"))
    fit = comparable(F.col("embedding")) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").select("vec_id", "embedding", F.when(fit, same).alias("same"))
    classes = (
        rows.where("same IS NOT NULL")
        .groupBy("same", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("size"))
    )
    classes = checkpoint_stage(classes, f"{work_dir}/classes")
    kind = classes.schema["embedding"].dataType.simpleString()
    hashed = classes.select("node", "size", "embedding").mapInArrow(_hash, f"node long, size long, embedding {kind}, keys array<long>, sketch_a long, sketch_b long")
    hashed = checkpoint_stage(hashed, f"{work_dir}/hashed")

    sketch = ("sketch_a", "sketch_b")
    keyed = hashed.select("node", *sketch, F.explode("keys").alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    parts = F.ceil(F.col("crowd") / PART_ROWS)
    pieces = (
        keyed.join(crowds, "key")
        .select("node", *sketch, "key", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("part"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
        .select("key", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"), "node", "part", *sketch)
    )
    in_order = lambda df: df.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    likely = in_order(pieces).mapInArrow(_with_partner(threshold), "key long, a long, b long, node long, part long")
    likely = checkpoint_stage(likely, f"{work_dir}/likely")
    work = in_order(likely.join(hashed.drop(*sketch), "node"))
    found = checkpoint_stage(work.mapInArrow(_compare(threshold), "node long, other long, links long"), f"{work_dir}/found")

    components = connected_components(found.select("node", "other"), f"{work_dir}/components")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.select("same", "node", "size")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "same")
        .join(named, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
