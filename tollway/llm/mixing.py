"""Mixing sources to target weights by drawing whole copies of documents.

Each source gets a target number of words. A document's expected number of copies
is its source's target over the source's size; the whole part is taken, and the
fractions are rounded together: two documents trade probability, weighed by their
sizes, until one of them is settled at 0 or 1 and the other trades on. A source
thus ends within one document of its target, while each document keeps its
probability.

Documents trade in small groups first. What each group leaves unsettled, one
document, trades in groups of groups, and so on up a tree.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.llm.text import WORD_PATTERN
from tollway.sources.sinks import checkpoint_stage, new_run_dir

GROUP_ROWS = 2048
FAN_IN = 512
_STATE = "doc_id long, source string, size long, part long, chance double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``max_repeat`` times its source; what is
    above goes to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    # From here on there is one row per source. Sources fill up in order of limit over weight. What the full ones leave
    # is shared by a common level per unit of weight; the highest level that its source can take is the right one.
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = totals.withColumn("level", (F.sum("source_size").over(everything) - earlier) / later)
    level = F.coalesce(F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything), F.lit(0.0))
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _trade(batches):
    """Task function: settle the documents of each (source, part) but one, in the order of the rows."""
    group, held = None, None
    for batch in batches:
        doc, source, size, part, chance, draw = (c.to_pylist() for c in batch.columns)
        settled = []
        for row in zip(doc, source, size, part, chance, draw, strict=True):
            if row[1:4:2] != group:
                if held:
                    settled.append(held)
                group, held = row[1:4:2], None
            if held is None:
                held = list(row[:5])
                continue
            (a, p), (b, q), u = (held[2], held[4]), (row[2], row[4]), row[5]
            # What the held document can win and lose against the other one.
            win, lose = min(1 - p, q * b / a), min(p, (1 - q) * b / a)
            other = list(row[:5])
            if u * (win + lose) < lose:
                full = 1 - p <= q * b / a
                held[4], other[4] = (1.0, q - (1 - p) * a / b) if full else (p + q * b / a, 0.0)
            else:
                empty = p <= (1 - q) * b / a
                held[4], other[4] = (0.0, q + p * a / b) if empty else (p - (1 - q) * b / a, 1.0)
            if 0 < held[4] < 1:
                settled.append(other)
            else:
                settled.append(held)
                held = other
        if settled:
            yield _rows(settled)
    if held:
        yield _rows([held])


def _rows(rows: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64())
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "size", "part", "chance"])


def _row_of(docs: DataFrame) -> Column:
    """What the mix knows of a document: ``doc_id``, ``source`` and ``size``, its number of words."""
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return F.struct(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"), size.alias("size"))


def _uniform(seed: int, *columns: str):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeat: int = 3,
    seed: int = 7,
    work_dir: str | None = None,
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not read.
    ``size`` is the number of words, 0 for a null text. Null is a source of its own.
    Documents without words add nothing to a mix and are drawn one by one. Rows that
    repeat a ``doc_id`` are drawn each on their own account. Draws depend on
    ``doc_id`` and ``seed`` alone, so a rerun gives the same mix.
    """
    work_dir = work_dir or new_run_dir(docs.sparkSession, "mix_sources")
    sizes = checkpoint_stage(docs.select("doc_id", "source", "text").select(_row_of(docs).alias("row")).select("row.*"), f"{work_dir}/sizes")
    targets = checkpoint_stage(source_targets(sizes, weights, max_repeat), f"{work_dir}/targets")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    shares = targets.select(F.col("source").alias("of"), "source_size", "target", share.alias("share"))
    # The targets have one row per source; Spark broadcasts them itself where they are small.
    joined = sizes.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    chance = F.col("share") - F.floor("share")
    known = joined.select("doc_id", "source", "size", chance.alias("chance"))
    row = F.struct("doc_id", "source", "size").alias("row")

    parts = max(1, -(-sizes.count() // GROUP_ROWS))
    state = known.where("size > 0 AND chance > 0").select(
        "doc_id", "source", "size", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(parts)).alias("part"), "chance"
    )
    rounded, level = [], 0
    while True:
        ordered = (
            state.withColumn("draw", _uniform(seed + 1 + level, "doc_id"))
            .repartition("source", "part")
            .sortWithinPartitions("source", "part", F.xxhash64(F.lit(seed - 1 - level), "doc_id"), "doc_id", "size")
        )
        state = checkpoint_stage(ordered.mapInArrow(_trade, _STATE), f"{work_dir}/level={level}")
        rounded.append(state.where("chance <= 0 OR chance >= 1").select(row, "chance"))
        state = state.where("chance > 0 AND chance < 1")
        if parts == 1:
            break
        parts = -(-parts // FAN_IN)
        state = state.withColumn("part", F.pmod("part", F.lit(parts)))
        level += 1
    # At most one document of each source is left over; it and those without words are drawn alone.
    alone = state.select(row, "doc_id", "chance").unionByName(known.where("size = 0").select(row, "doc_id", "chance"))
    drawn = F.when(_uniform(seed, "doc_id") < F.col("chance"), 1.0).otherwise(0.0)
    rounded.append(alone.select("row", drawn.alias("chance")))
    extra = reduce(DataFrame.unionByName, rounded).groupBy("row").agg(F.sort_array(F.collect_list("chance")).alias("extras"))
    nth = Window.partitionBy("row").orderBy("row")
    return (
        joined.withColumn("row", row)
        .withColumn("nth", F.row_number().over(nth))
        .join(extra, "row", "left")
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.floor("share") + F.coalesce(F.get("extras", F.col("nth") - 1), F.lit(0.0))).cast("long").alias("copies"),
        )
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, under one ``doc_id``; ``options`` as in ``mix_sources``.

    Rows alike in ``doc_id``, source and size share out the copies drawn for them, one draw each.
    """
    row = F.struct("doc_id", "source", "size").alias("_row")  # equal also where a part is null
    drawn = mix_sources(docs, **options).groupBy(row).agg(F.sort_array(F.collect_list("copies")).alias("_copies"))
    # Repeated rows are numbered where the join has put them, so texts move once.
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (
        docs.select("*", _row_of(docs).alias("_row"))
        .join(drawn.where(F.element_at("_copies", -1) > 0), "_row")
        .withColumn("_times", F.element_at("_copies", nth).cast("int"))
        .where("_times > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*docs.columns)
    )
