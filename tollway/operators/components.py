"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.sources.sinks import checkpoint_stage


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``(node, component)`` of every linked node but the components' smallest ones.

    ``links`` has two long columns, ``node`` and ``other``; ``component`` is the
    smallest node that ``node`` reaches. Each pass links the larger neighbours of
    a node to its smallest one, then does the same for the smaller ones, so the
    number of links never grows and paths shrink by a constant factor. Passes are
    stored below ``work_dir``; the work ends when a pass changes nothing.
    """
    links = (
        links.where(F.col("node") != F.col("other"))
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    links = checkpoint_stage(links, f"{work_dir}/pass=0")
    before, n = _signature(links), 0
    while before[0]:
        n += 1
        links = checkpoint_stage(_link_smaller(_link_larger(links)), f"{work_dir}/pass={n}")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(lowest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    moved = links.join(lowest, "node").where(F.col("other") != F.col("low"))
    return (
        moved.select(F.col("other").alias("node"), F.col("low").alias("other"))
        .unionByName(lowest.select("node", F.col("low").alias("other")))
        .distinct()
    )
