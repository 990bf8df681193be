"""Near-duplicate detection with 64-bit SimHash fingerprints.

The fingerprint of a text is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Texts are linked
when their fingerprints differ in at most ``max_bits`` bits, and the smallest
``doc_id`` that a document reaches over links names its group.

The comparison is exact. Fingerprints are cut into ``max_bits + 2`` blocks; two
fingerprints within reach agree on at least two blocks, so it is enough to
compare those that share a pair of blocks. Sorted by shared blocks and number of
set bits, they are compared tile against tile with an exclusive-or and a bit
count, and tiles whose numbers of set bits are too far apart are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.components import local_stars
from tollway.llm.text import slices
from tollway.operators.components import connected_components
from tollway.sources.sinks import checkpoint_stage, new_run_dir

HASH_SEED = 42
TILE = 256
#: Links gathered in a task before they are reduced to stars.
MAX_HELD_LINKS = 1 << 20


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: bit i is set when over half of the shingle hashes have it set.

    Words are runs of characters other than ASCII white space, with A-Z lowered.
    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    seen, total, held = np.zeros(64, np.int64), 0, []

    def add(words: list[bytes]) -> int:
        parts = zip(*(words[i:] for i in range(shingle_words)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), HASH_SEED) for p in parts], "<u8")
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            seen[:] += bits.sum(axis=0, dtype=np.int32)
        return len(hashes)

    for piece in slices(text or b"", 1 << 17):
        held += piece.lower().split()
        total += add(held)
        held = held[max(0, len(held) - shingle_words + 1) :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(held), HASH_SEED) if held else 0
    return int(np.packbits(seen * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches):
        for batch in batches:
            values = [simhash(t, shingle_words) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _keyed(classes: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once for each pair of its blocks, with a hash of the pair as ``key``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [
        F.shiftrightunsigned("fingerprint", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1))
        for a, b in zip(edges, edges[1:], strict=False)
    ]
    pairs = [
        F.xxhash64(F.lit(i), blocks[a], blocks[b]) for i, (a, b) in enumerate(combinations(range(len(blocks)), 2))
    ]
    return classes.select(
        F.explode(F.array(*pairs)).alias("key"), F.bit_count("fingerprint").alias("ones"), "fingerprint", "node"
    )


def _compare(max_bits: int):
    """Task function: links between fingerprints within reach, from rows sorted by key and set bits."""

    def tile_links(x, y, same: bool):
        apart = np.bitwise_count(x["f"][:, None] ^ y["f"][None, :])
        i, j = np.nonzero(apart <= max_bits)
        if same:
            i, j = i[i < j], j[i < j]
        return x["n"][i], y["n"][j]

    def run(batches):
        earlier: list[dict] = []
        found: list[tuple] = []
        held = 0

        def stars():
            node, other = local_stars(*(np.concatenate(x) for x in zip(*found, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other)], ["node", "other"])

        for batch in batches:
            key, ones, prints, nodes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            for at in range(0, len(key), TILE):
                part = slice(at, at + TILE)
                tile = {"k": key[part], "o": ones[part], "f": prints[part].view(np.uint64), "n": nodes[part]}
                first, last = tile["k"][0], tile["k"][-1]
                low = tile["o"][0]
                # Rows to come have this tile's last key or a later one, and within the key no fewer set bits.
                earlier = [
                    t for t in earlier if t["k"][-1] == first and (t["o"][t["k"] == first].max() + max_bits >= low)
                ]
                links = [tile_links(tile, tile, True), *(tile_links(t, tile, False) for t in earlier)]
                for pair in links:
                    if len(pair[0]):
                        found.append(pair)
                        held += len(pair[0])
                if held > MAX_HELD_LINKS:
                    reduced = stars()
                    found = [(reduced.column(0).to_numpy(), reduced.column(1).to_numpy())]
                    held = 0
                earlier = [t for t in earlier if t["k"][-1] == last] + [tile]
        if found:
            yield stars()

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, work_dir: str | None = None) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are not
    read, whatever their names. A null or blank text has fingerprint 0 and is
    linked like any other. Repeated rows come back as often as they went in, and
    an empty table gives an empty result.
    """
    work_dir = work_dir or new_run_dir(docs.sparkSession, "near_duplicates")
    prints = checkpoint_stage(fingerprints(docs, shingle_words), f"{work_dir}/fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # Equal fingerprints are one node, so a large group of copies costs no more than one document here.
    classes = checkpoint_stage(classes, f"{work_dir}/classes")
    keyed = _keyed(classes, max_bits).repartition("key").sortWithinPartitions("key", "ones")
    links = keyed.mapInArrow(_compare(max_bits), "node long, other long")
    components = connected_components(links, f"{work_dir}/components")
    named = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a ``doc_id`` are taken as one document and share its fate.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
