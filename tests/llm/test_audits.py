"""Filter audits, manifests and near-duplicate vectors against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from tollway.llm import embedding_dedup, filter_audit, manifest, queries

# Made-up texts: nulls, copies, capitals, signs, long and empty ones.
LONG_TEXT = " ".join(f"word{i}" for i in range(230))
TEXTS = [
    None, "", "a b", "a b", "LOUD WORDS", "x | y", LONG_TEXT, LONG_TEXT, LONG_TEXT.replace("word", "é"), "w " * 70_000,
    LONG_TEXT + " $", LONG_TEXT.upper(), "   one", "a\x0bb\x1cc", LONG_TEXT, "w " * 70_000,
]


def made_up(spark, rows):
    """Rows with two extra columns whose names the operators use themselves."""
    schema = "doc_id long, source string, lang string, n_chars long, text string, node string, part int, at int"
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], schema)


# --- filters -----------------------------------------------------------------------------------------------------


def plain_audit(docs, labels):
    """Every order applied step by step to the documents themselves."""
    first = {}
    for doc, _, text in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    fails, parts = {}, defaultdict(list)
    for doc, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text) is not None,
            first[text] != doc,
        )
        fails[doc] = {f for f, failed in zip("ABCDE", checks, strict=True) if failed}
        parts[lang or ""].append(doc)
    rows, removed_by = {}, defaultdict(int)
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in fails[d]}
                left -= gone
                removed_by[part, f] += len(gone)
                failing = [d for d in members if f in fails[d]]
                lost = [sum(labels.get(d, (0, 0))[k] for d in gone) for k in (0, 1)]
                rows[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(fails[d] == {f} for d in failing), *lost)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def found_audit(frame):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in frame.collect()}


def test_filters_in_every_order(spark, odd_dir):
    rows = [(i, "s", ("en", None, "de", "")[i % 4], 0, t) for i, t in enumerate(TEXTS)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 16, 2)}
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(made_up(spark, rows), known)
    assert found_audit(got) == plain_audit([(r[0], r[2], r[4]) for r in rows], labels)
    assert filter_audit.audit_filters(made_up(spark, rows).limit(0), known).count() == 0
    docs = queries.read(spark, odd_dir, "documents").select("doc_id", "lang", "text").collect()
    labels = {r["doc_id"]: (int(r["quality"] == 1), int(r["toxic"] == 1)) for r in queries.read(spark, odd_dir, "labels").collect()}
    assert found_audit(queries.filter_audit(spark, odd_dir)) == plain_audit([tuple(r) for r in docs], labels)


def test_repeated_and_missing_ids_are_counted(spark):
    rows = [(i, "s", "en", 0, "same") for i in (3, 3, None, None)]
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {r["failed"]: r["n"] for r in filter_audit.failures(made_up(spark, rows), known).collect()}
    assert counts == {filter_audit.SHORT: 2, filter_audit.SHORT | filter_audit.COPY: 2}


def test_lattice_counts_all_orders():
    lattice = filter_audit.FilterLattice(5)
    sizes = [int(s).bit_count() for s in lattice.sets]
    assert list(lattice.reaching) == [math.factorial(n) for n in sizes]
    assert list(lattice.leaving) == [math.factorial(5 - n) for n in sizes]


# --- manifests ---------------------------------------------------------------------------------------------------

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of ``nodes`` and for each one the runs beside its path, with its place in them."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            start = at - at % 16
            run = nodes[start : start + 16]
            paths[i].append((at - start, run))
            where[i] = at // 16
        nodes = [H(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows, now):
    def leaf(row, text):
        values = [None if v is None else str(v) for v in (*row[:4], text)]
        return H(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        own = sorted(sources[s], key=lambda r: r[0])
        trees[s] = (own, *plain_tree([leaf(r, r[4]) for r in own]))
    root, tops = plain_tree([trees[s][1] for s in order])
    found = {}
    for s, top in zip(order, tops, strict=True):
        own, subroot, paths = trees[s]
        for row, path in zip(own, paths, strict=True):
            beside = [n for at, run in path + top for i, n in enumerate(run) if i != at]
            node = leaf(row, now(row))
            for at, run in path + top:
                node = H(*run[:at], node, *run[at + 1 :])
            found[row[0]] = (leaf(row, row[4]), subroot, root, H(*beside), node, node == root)
    return found


@pytest.mark.parametrize("sizes", [(1,), (17,), (1, 2), (5000, 16, 1, 300), tuple([1] * 20)])
def test_proofs_match_a_tree_built_in_one_piece(spark, sizes):
    rows, names = [], [None, "", "é", "z", "Z", *map(str, range(20))]
    for name, size in zip(names, sizes, strict=False):
        ids = (7 * i % 100_003 for i in range(len(rows), len(rows) + size))
        rows += [(i, name, None if i % 3 else "en", i, f"Text {i}" if i % 5 else None) for i in ids]
    table = made_up(spark, rows)
    got = {r["doc_id"]: tuple(r)[1:] for r in manifest.prove_rows(table, changed=manifest.lowered(table["text"])).collect()}
    assert got == plain_proofs(rows, lambda r: r[4] and r[4].lower())


def test_proofs_of_odd_tables(spark, odd_dir):
    import zlib

    rows = [tuple(r) for r in queries.read(spark, odd_dir, "documents").select(*manifest.LEAF_COLUMNS).collect()]
    lower = {c: c + 32 for c in range(65, 91)}
    now = lambda r: r[4] and r[4].translate(lower) if zlib.crc32(str(r[0]).encode()) % 5 == 0 else r[4]
    assert {r["doc_id"]: tuple(r)[1:] for r in queries.manifest_proofs(spark, odd_dir).collect()} == plain_proofs(rows, now)


def test_empty_and_repeated_rows_have_proofs(spark):
    rows = [(1, None, None, None, None)] * 3 + [(None, None, None, None, "")]
    proofs = manifest.prove_rows(made_up(spark, rows)).collect()
    assert len(proofs) == 4 and all(r["verified"] for r in proofs)
    assert manifest.prove_rows(made_up(spark, rows).limit(0)).count() == 0


# --- near-duplicate vectors --------------------------------------------------------------------------------------


def plain_links(vectors, threshold=0.95):
    def cosine(a, b):
        if not a or not b or len(a) != len(b) or not all(x is not None and math.isfinite(x) for x in [*a, *b]):
            return -1.0
        size = math.hypot(*a) * math.hypot(*b)
        return math.fsum(x * y for x, y in zip(a, b, strict=True)) / size if size else -1.0

    linked = {i: {j for j, b in vectors.items() if i != j and cosine(a, b) >= threshold} for i, a in vectors.items()}
    found = {}
    for i in vectors:
        reached, edge = {i}, {i}
        while edge:
            edge = {k for j in edge for k in linked[j]} - reached
            reached |= edge
        found[i] = (len(linked[i]), min(reached), min(reached) == i)
    return found


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 16)  # so that the dense group is cut into parts
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=16).tolist() for i in range(100)}
    vectors |= {i: (np.array(vectors[5]) + rng.normal(size=16) * 0.15).tolist() for i in range(100, 180)}
    vectors |= {i: vectors[7] for i in range(180, 200)}
    vectors |= {200: None, 201: [], 202: [0.0] * 16, 203: [math.nan] * 16, 204: [None, 1.0], 205: [math.inf] * 2}
    vectors |= {206: [1.0], 207: [2.0], 208: [-1.0], 209: (np.array(vectors[7]) * 3).tolist(), 210: vectors[7][:8]}
    rows = [(i, v, 0, "x") for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int, key string")
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.similar_vectors(table).collect()}
    want = plain_links(vectors)
    assert set(got) == set(want)
    assert all(got[i][0] <= want[i][0] for i in want)  # hashing never makes up a link
    assert sum(got[i][0] for i in want) >= 0.99 * sum(w[0] for w in want.values()) > 1000
    assert {i: g[1:] for i, g in got.items()} == {i: w[1:] for i, w in want.items()}
    assert embedding_dedup.similar_vectors(table.limit(0)).count() == 0
