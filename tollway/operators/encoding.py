"""Dictionary codes for road segments.

Codes number the distinct segments 0, 1, 2, ... in ascending binary (code
point) order of the segment text. The numbering is computed without moving the
dictionary into one task: the distinct values are range-partitioned and sorted,
each partition's size is counted, and a running total of those sizes (one row
per partition) gives each partition's first code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.operators.cleaning import CLEAN_READINGS_SQL
from tollway.operators.lookup import join_lookup
from tollway.sources.sinks import checkpoint_stage, new_run_dir

UNSEEN_CODE = -1


def ordered_index(
    values: DataFrame, column: str, index: str, num_partitions: int | None = None
) -> DataFrame:
    """Number the distinct values of ``column`` from 0 in ascending order, as ``index``.

    Equivalent to ``row_number() over (order by column) - 1`` but distributed:
    the rank inside a range partition plus the number of values in all earlier
    partitions. The result depends only on the set of values.
    """
    spark = values.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so a plan that partitions twice may cut twice
    # in different places. The partition number is stored with each value, and the
    # sizes and the ranks below both read that copy.
    ranged = checkpoint_stage(
        values.select(column).distinct().repartitionByRange(n, F.col(column).asc()).withColumn("_part", F.spark_partition_id()),
        f"{new_run_dir(spark, 'ordered_index')}/values",
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is over the partition count, not the data.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    ranked = ranged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(column).asc()))
    )
    # ``offsets`` has one row per range partition, a bound fixed by ``n``.
    return ranked.join(F.broadcast(offsets), "_part").select(
        F.col(column), (F.col("_offset") + F.col("_rank") - 1).cast("int").alias(index)
    )


def segment_dictionary(df: DataFrame, column: str = "segment") -> DataFrame:
    """``(segment, segment_code)`` for the distinct non-null segments of ``df``."""
    segments = df.select(F.col(column).alias("segment")).filter(F.col("segment").isNotNull())
    return ordered_index(segments, "segment", "segment_code")


def encode_segments(
    df: DataFrame, dictionary: DataFrame, column: str = "segment", max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Add ``segment_code`` from a stored dictionary; segments missing from it get -1."""
    coded = join_lookup(
        df,
        dictionary.select(F.col("segment").alias(column), "segment_code"),
        column,
        how="left",
        max_broadcast_rows=max_broadcast_rows,
    )
    return coded.withColumn(
        "segment_code", F.coalesce(F.col("segment_code"), F.lit(UNSEEN_CODE)).cast("int")
    )


SEGMENT_CODES_SQL = f"""
SELECT segment, CAST(row_number() OVER (ORDER BY segment) - 1 AS INTEGER)
         AS segment_code
FROM (SELECT DISTINCT segment FROM ({CLEAN_READINGS_SQL}) c) d
"""
