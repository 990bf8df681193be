"""The corpus pipeline from documents to token files, stage by stage, on small made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tollway.llm import queries

ENGLISH = "the quick brown fox number {0} jumps over the lazy dog while {1} children walk home from school and sing song {0}"
GERMAN = "der schnelle braune Fuchs Nummer {0} springt über den faulen Hund während {1} Kinder von der Schule nach Hause gehen"
ITEM = "A baker sells bread in the old market every morning and counts the coins before noon with her sister"
#: Columns of documents, and two more whose names the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, fingerprint string"


def _rows():
    """Made-up documents: plain ones, copies, a benchmark passage, nulls, texts without letters and a very long one."""
    plain = [(i, (ENGLISH if i % 2 else GERMAN).format(i * 7919, i * 31), "en" if i % 2 else "de") for i in range(60)]
    odd = [
        (100, plain[1][1], "en"),
        (101, plain[1][1].upper(), None),
        (102, f"Some words before. {ITEM} and some words after", "en"),
        (103, None, "en"),
        (104, "", None),
        (105, "12 34 !?", "en"),
        (106, "the house and the tree " * 60_000, "en"),
    ]
    return [(i, t, lang, (None, "a", "b")[i % 3], len(t or ""), 1, None) for i, t, lang in plain + odd]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_rows(), DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_filters_drop_what_they_name_and_keep_the_rest(spark, tables):
    docs = queries.read(spark, tables, "documents")
    ids = {r["doc_id"] for r in docs.collect()}
    gone = {"language": {103, 104, 105}, "near_duplicates": {100, 101}, "benchmark_leaks": {102}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        rows = kept.collect()
        ids -= gone[name]
        assert sorted(r["doc_id"] for r in rows) == sorted(ids), name
        docs = spark.createDataFrame(rows, DOCS)


def test_token_files_hold_the_mixed_documents(spark, tables):
    texts = {r[0]: r[1] for r in _rows()}
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    found = sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r["start"])
    assert found and max(Counter(r["doc_id"] for r in found).values()) <= 3
    start = 0
    for row in found:
        n = len(tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids) + 1
        assert (row["start"], row["n_tokens"]) == (start, n)
        start += n


def test_empty_tables_go_through(spark, tables):
    none = queries.read(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
