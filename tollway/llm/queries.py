"""Each operator over the corpus tables of a folder, as functions of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file or folder per table: ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language,
    licenses,
    manifest,
    mixing,
    simhash,
    token_files,
    vector_search,
    warc,
)
from tollway.llm import filter_audit as filters


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every conversation formatted for training."""
    return chat.chat_digests(read(spark, tables_dir, "conversations"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives of all pages hold for each page."""
    return warc.page_records(read(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    mix = mixing.mix_sources(read(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeat=3)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, tables_dir, "documents")
    return language.identify(docs, language.train(docs))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in the written token files."""
    return token_files.token_index(read(spark, tables_dir, "documents"), tokenizer_path(), end_id=1)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return vector_search.top_products(read(spark, tables_dir, "embeddings"), every=50, k=5)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in every order, by language."""
    return filters.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof of every document, checked after about a fifth of the texts lost their capitals."""
    docs = read(spark, tables_dir, "documents")
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest.prove_rows(docs, changed=F.when(hit, manifest.lowered(F.col("text"))).otherwise(F.col("text")))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return embedding_dedup.similar_vectors(read(spark, tables_dir, "embeddings"), threshold=0.95)
