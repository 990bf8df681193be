"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of input tables. All but the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollway.llm import decontamination, language, mixing, queries, simhash, token_files
from tollway.sources.sinks import checkpoint_stage, new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label each document with its predicted language; those without any letter go."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.remove_contaminated(docs, queries.read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop and repeat documents so that sources meet their target shares."""
    return mixing.repeat_documents(docs, weights=(5, 2, 1), max_repeat=3)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return the index of the documents in them."""
    return token_files.token_index(docs, queries.tokenizer_path(), end_id=1)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next reads it."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
