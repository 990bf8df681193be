"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A corpus changes all the time, and counting it again for each change is too slow.
Every change to a document is a signed number of tokens: an insert adds its count,
a delete takes it back, a revision adds the difference. A batch of changes is added
up by group and stored as one small table under the batch's number; the totals are
the sums over batches. Committing a batch again replaces its own table, so a
repeated commit counts once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.llm.encoding import word_encoder
from tollway.sources.sinks import path_exists, write_table

GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
INSERT, DELETE, REVISE = "insert", "delete", "revise"


def count_tokens(docs: DataFrame, tokenizer_file: str, tokenizer: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, n_tokens)`` of each row; a null text has no tokens.

    ``tokenizer`` names the version whose file is ``tokenizer_file``, which must be
    readable at that path on every executor.
    """

    def run(batches):
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            counts = encoder.count(batch.column("text").to_pylist())
            rest = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(counts)], ["doc_id", "source", "lang", "n_tokens"])

    read = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text")))
    counted = read.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def signed_totals(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each group's ``documents`` and ``tokens``.

    ``changes`` has ``change`` (insert, delete or revise), the group's columns,
    ``n_tokens`` and ``old_tokens``, the count known before: null for an insert, and
    all that matters for a delete. A revision stays in its group; one that moves a
    document is a delete and an insert. Null counts are 0, null group values are a
    group of their own, and any other kind of change is an error.
    """
    kind = F.col("change")
    known = F.when(kind.isin(INSERT, DELETE, REVISE), kind).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    )
    new = F.when(known == DELETE, 0).otherwise(F.coalesce("n_tokens", F.lit(0)))
    old = F.when(known == INSERT, 0).otherwise(F.coalesce("old_tokens", F.lit(0)))
    documents = F.when(kind == INSERT, 1).when(kind == DELETE, -1).otherwise(0)
    return changes.groupBy(*GROUP).agg(
        F.sum(documents).cast("long").alias("documents"), F.sum(new - old).cast("long").alias("tokens")
    )


def commit_batch(changes: DataFrame, store: str, batch: int) -> None:
    """Add the changes of batch number ``batch`` to the totals below ``store``.

    The batch counts from the moment its table is complete. After a failure, commit
    it again: whatever the first try left is replaced.
    """
    write_table(signed_totals(changes).coalesce(1), f"{store}/batch={int(batch)}")


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` of each group; groups without documents are left out."""
    batches = spark.read.schema(TOTALS).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], TOTALS)
    totals = batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")
