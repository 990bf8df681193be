"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Each row is a leaf. The leaves of a source, in order of ``doc_id``, are hashed in runs
of 16, the results again, and so on until one is left; the sources' digests are hashed
the same way into the root. A row's proof lists the digests beside its path to the
root, so anyone can check that row against the root without the other rows.

The tree is built in superblocks of 4,096 nodes, each a task's small piece of work.
A first pass reduces every superblock to its top node, and the few tops are a dataset
of their own that is handled likewise. Then each superblock meets, in a cogroup, the
outer nodes that its path to the root needs, and all its proofs are finished there.
"""

from __future__ import annotations

import hashlib
import string

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.operators.lookup import bounded_broadcast
from tollway.sources.sinks import checkpoint_stage, new_run_dir

FAN_OUT = 16
#: Levels of the tree inside a superblock.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Digests beside a path, level by level: the path's own place in the run, and the others of the run.
PATH = "array<struct<place: int, others: array<string>>>"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts, in lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over the values of a row: each its number of bytes, a colon and its text, or a dash for null."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(field(columns[c].cast("string")) for c in LEAF_COLUMNS)), 256)


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def number_rows(rows: DataFrame, tree: str, order: list[str], work_dir: str) -> DataFrame:
    """Add ``tree`` (a number for each value of the column of that name), ``at`` (the place in it) and ``size``.

    Trees follow each other in ascending order, null first; rows of a tree follow ``order``. Rows
    are sorted by range, so one tree may spread over many tasks.
    """
    stored = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    stored = checkpoint_stage(stored.withColumn("_row", F.monotonically_increasing_id()), f"{work_dir}/sorted")
    key = F.struct(F.col(tree), F.shiftright("_row", 33)).alias("_run")  # equal also where the tree is null
    runs = stored.groupBy(key).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    # One row for each tree and task from here on.
    own = Window.partitionBy(F.struct(f"_run.{tree}"))
    runs = runs.select(
        "_run",
        F.dense_rank().over(Window.orderBy(F.struct(f"_run.{tree}"))).cast("long").alias("tree"),
        (F.coalesce(F.sum("_n").over(own.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(own).alias("size"),
    )
    runs = bounded_broadcast(checkpoint_stage(runs, f"{work_dir}/runs"))
    numbered = stored.select("*", key).join(runs, "_run").withColumn("at", F.col("_row") + F.col("_shift"))
    return numbered.drop("_run", "_row", "_shift")


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to its top node; ``size`` counts the nodes of the whole tree."""
    found = [nodes]
    for _ in range(LEVELS):
        if size <= 1:
            break
        nodes = [digest(*nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        size = -(-size // FAN_OUT)
        found.append(nodes)
    return found


def _path(levels: list[list[str]], i: int) -> list[tuple[int, list[str]]]:
    """What stands beside the way from node ``i`` of a superblock to its top."""
    found = []
    for nodes in levels[:-1]:
        start = i - i % FAN_OUT
        run = nodes[start : start + FAN_OUT]
        found.append((i - start, run[: i - start] + run[i - start + 1 :]))
        i //= FAN_OUT
    return found


def fold(node: str, path: list[tuple[int, list[str]]]) -> str:
    """The digest at the end of ``path`` when it starts at ``node``."""
    for place, others in path:
        node = digest(*others[:place], node, *others[place:])
    return node


def _tops(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("at")
    size = int(block["size"].iloc[0])
    top = _levels(block["node"].tolist(), size)[-1]
    return pd.DataFrame({"tree": [block["tree"].iloc[0]], "at": [block["at"].iloc[0] // BLOCK], "size": [-(-size // BLOCK)], "node": top})


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _outer_paths(nodes: DataFrame, work_dir: str, depth: int = 0) -> DataFrame:
    """``(tree, at, subroot, path)``: for each of ``nodes`` (tree, at, size, node) the path to the root, and its tree's digest.

    ``path`` is the empty list where only the root is left. Each call leaves one in 4,096 nodes of
    a tree, then the trees' digests become the nodes of one last tree.
    """
    nodes = checkpoint_stage(nodes, f"{work_dir}/nodes={depth}")
    largest, trees = nodes.agg(F.max("size"), F.max("tree")).first()
    if largest is None or largest <= 1:
        roots = nodes.select("tree", F.col("node").alias("subroot"))
        if trees is None or trees <= 1:
            return roots.select("tree", F.lit(0).cast("long").alias("at"), "subroot", F.array().cast(PATH).alias("path"))
        above = nodes.select(F.lit(1).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(trees).alias("size"), "node")
        found = _outer_paths_of_blocks(above, work_dir, depth + 1)
        return found.select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "path")
    return _outer_paths_of_blocks(nodes, work_dir, depth + 1).drop("node")


def _outer_paths_of_blocks(nodes: DataFrame, work_dir: str, depth: int) -> DataFrame:
    """``(tree, at, node, subroot, path)`` of each node, from its superblock and the path of the superblock's top."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        levels = _levels(block["node"].tolist(), int(block["size"].iloc[0]))
        above = [(x["place"], list(x["others"])) for x in outer["path"].iloc[0]]
        paths = [[{"place": p, "others": o} for p, o in _path(levels, i) + above] for i in range(len(block))]
        return block[["tree", "at", "node"]].assign(subroot=outer["subroot"].iloc[0], path=paths)

    blocks, outer = _cogrouped(nodes, work_dir, depth)
    schema = f"tree long, at long, node string, subroot string, path {PATH}"
    return checkpoint_stage(blocks.cogroup(outer).applyInPandas(join, schema), f"{work_dir}/paths={depth}")


def _cogrouped(nodes: DataFrame, work_dir: str, depth: int):
    """Superblocks of ``nodes`` and the outer paths of their tops, both grouped by superblock."""
    blocked = _in_blocks(nodes)
    tops = blocked.select("tree", "block", "at", "size", "node").groupBy("tree", "block").applyInPandas(
        _tops, "tree long, at long, size long, node string"
    )
    outer = _outer_paths(tops, work_dir, depth).withColumnRenamed("at", "block")
    return blocked.groupBy("tree", "block"), outer.groupBy("tree", "block")


def _prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of the rows of a superblock, each folded from the row as it is now."""
    block = block.sort_values("at")
    levels = _levels(block["node"].tolist(), int(block["size"].iloc[0]))
    above = [(x["place"], list(x["others"])) for x in outer["path"].iloc[0]]
    root, beyond = fold(levels[-1][0], above), "".join("".join(others) for _, others in above)
    proofs, folded = [], []
    for i, now in enumerate(block["now"]):
        inside = _path(levels, i)
        proofs.append(digest(*("".join(others) for _, others in inside), beyond))
        folded.append(fold(now, inside + above))
    found = block[["doc_id", "node"]].rename(columns={"node": "leaf"})
    found = found.assign(subroot=outer["subroot"].iloc[0], root=root, proof_sha256=proofs, folded_root=folded)
    return found.assign(verified=found["folded_root"] == root)


def prove_rows(docs: DataFrame, changed: Column | None = None, work_dir: str | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it; columns as in ``PROOFS``.

    ``docs`` needs the columns of ``LEAF_COLUMNS``; others are not read. ``changed`` gives the text of
    each row as it is now, as an expression over ``docs``; without it nothing has changed. ``subroot``
    is the digest of the row's source and ``root`` that of the dataset. ``proof_sha256`` is a digest
    of the row's proof: the digests beside its path, level by level from the leaf, left to right.
    ``folded_root`` follows the proof from the row as it is now, and ``verified`` says whether it
    ends at the root.

    A null source is a source of its own and comes first, as does a null ``doc_id`` in its source. Rows that
    repeat a ``doc_id`` are leaves of their own, ordered by their digests. A single row is its own
    root, with an empty proof. An empty table has no rows and no root.
    """
    work_dir = work_dir or new_run_dir(docs.sparkSession, "manifest")
    columns = {c: F.col(c) for c in LEAF_COLUMNS}
    text = F.col("text") if changed is None else changed
    same = text.eqNullSafe(F.col("text"))
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        leaf_digest(columns).alias("node"),
        F.when(~same, leaf_digest(columns | {"text": text})).alias("now"),
    )
    numbered = number_rows(leaves, "source", ["doc_id", "node"], f"{work_dir}/leaves")
    nodes = numbered.select("tree", "at", "size", "node", "doc_id", F.coalesce("now", "node").alias("now"))
    blocks, outer = _cogrouped(nodes, work_dir, 0)
    return blocks.cogroup(outer).applyInPandas(_prove, PROOFS)
