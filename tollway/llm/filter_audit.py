"""What each quality filter of a pipeline removes, in every order the filters can run in.

A document is summed up by the set of filters it fails. The sets of filters already
applied form a lattice; an edge adds one filter and removes the documents that fail it
and passed all before. An order is a path through the lattice, so the steps of all orders
are read off the same edges. A filter's share over all orders weighs each of its edges
with the number of orders that run through it: those that reach the edge's start times
those that leave its end, both counted along the lattice.

Only counts for each set of failed filters leave the documents, never the texts.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.text import slices
from tollway.sources.sinks import checkpoint_stage, new_run_dir

#: Short texts, texts that repeat few words, shouting, markup or code signs, and copies of earlier documents.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SIGNS, COPY = (1 << i for i in range(5))
MIN_WORDS = 200
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = b"#$%&*|"
#: Bytes that begin a character in UTF-8; all others continue one.
_STARTS = bytes(b for b in range(256) if b & 0xC0 != 0x80)

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as a bit set; copies are told by comparing documents.

    Short: under 200 words. Repetitive: fewer than half of its words are distinct. Capitals:
    more than 3 in 100 characters are A-Z. Signs: one of ``#$%&*|`` occurs.
    """
    words, distinct = 0, set()
    for piece in slices(text):
        found = piece.split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, _UPPER))
    characters = len(text) - len(text.translate(None, _STARTS))
    return (
        SHORT * (words < MIN_WORDS)
        | REPETITIVE * (2 * len(distinct) < words)
        | CAPITALS * (100 * capitals > 3 * characters)
        | SIGNS * (len(text.translate(None, _SIGNS)) < len(text))
    )


def _judge(batches):
    """Task function: failed filters and a digest of each text."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        failed = pa.array([failed_filters(t) for t in texts], pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failed, digests], ["doc_id", "part", "failed", "digest"])


def failures(docs: DataFrame, labels: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents of each part by the set of filters they fail.

    ``docs`` needs ``doc_id``, ``lang`` (the part; null is the empty string) and ``text`` (null is
    empty); ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A document is a copy where another
    one with a smaller ``doc_id`` has the same text, whatever its part. Rows that repeat a ``doc_id``
    count each and are no copies of each other; a null ``doc_id`` comes after all others. Repeated
    labels count once, as good or toxic where any of them says so.
    """
    work_dir = work_dir or new_run_dir(docs.sparkSession, "filter_audit")
    read = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string")
    )
    judged = read.mapInArrow(_judge, "doc_id long, part string, failed int, digest binary")
    judged = checkpoint_stage(judged.withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1))), f"{work_dir}/judged")
    # The first document of each text is found by its digest and its own id, so that copies never gather in one task.
    first = judged.groupBy("digest").agg(F.min("place").alias("place")).withColumn("copy", F.lit(0))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    return (
        judged.join(first, ["digest", "place"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", F.col("failed").bitwiseOR(F.coalesce("copy", F.lit(COPY))).alias("failed"))
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )


class FilterLattice:
    """All sets of ``n`` filters, as bit sets, and the number of orders that run through them."""

    def __init__(self, n: int):
        self.n, self.sets = n, np.arange(1 << n)
        self.reaching, self.leaving = np.zeros(1 << n, object), np.zeros(1 << n, object)
        self.reaching[0] = self.leaving[-1] = 1
        for s in range(1, 1 << n):
            self.reaching[s] = sum(self.reaching[s ^ 1 << f] for f in range(n) if s >> f & 1)
        for s in range((1 << n) - 2, -1, -1):
            self.leaving[s] = sum(self.leaving[s | 1 << f] for f in range(n) if not s >> f & 1)

    def survivors(self, failed: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each set of filters, the sums of ``counts`` over documents that fail none of it."""
        passed = failed[None, :] & self.sets[:, None] == 0
        return passed.astype(np.int64) @ counts

    def shares(self, left: np.ndarray) -> list[int]:
        """What each filter removes, summed over all orders, from the survivors of each set."""
        found = []
        for f in range(self.n):
            start = self.sets[self.sets >> f & 1 == 0]
            end = start | 1 << f
            found.append(int(sum(self.reaching[start] * (left[start] - left[end]).astype(object) * self.leaving[end])))
        return found


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """A row for each part, order of the filters and step; columns as in ``STEPS``.

    ``failed`` is what ``failures`` returns; bit i stands for the i-th letter of ``filters``.
    ``kept`` documents are left after the step, ``removed`` ones fall to it, and ``redundant``
    ones fail its filter but were gone before. ``unique_fails`` fail no other filter. ``good_lost``
    and ``toxic_lost`` are those removed with such a label. ``shapley`` is what the step's filter
    removes, summed over all orders. The number of orders grows as the factorial of the number of filters.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        # One row for each set of filters at most, so a part is small whatever the number of documents.
        lattice = FilterLattice(len(filters))
        sets, counts = part["failed"].to_numpy(), part[["n", "good", "toxic"]].to_numpy()
        left = lattice.survivors(sets, counts)
        shares = lattice.shares(left[:, 0])
        fails = [int(counts[sets >> f & 1 == 1, 0].sum()) for f in range(len(filters))]
        unique = [int(counts[sets == 1 << f, 0].sum()) for f in range(len(filters))]
        rows = []
        for order in permutations(range(len(filters))):
            name, done = "".join(filters[f] for f in order), 0
            for step, f in enumerate(order, 1):
                lost = (left[done] - left[done | 1 << f]).tolist()
                done |= 1 << f
                rows.append((part["part"].iloc[0], name, step, int(left[done, 0]), lost[0], fails[f] - lost[0], unique[f], *lost[1:], shares[f]))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])

    return failed.groupBy("part").applyInPandas(run, STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the five filters over ``docs``, by language; see ``failures`` and ``audit_orders``."""
    return audit_orders(failures(docs, labels))
