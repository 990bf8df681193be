"""Stored yearly features that are brought up to date when archives fill gaps in the readings.

Below its folder a store keeps ``hourly`` (the additive parts of the roll-up of all readings),
``segment_codes`` and ``features``; the first and the last are partitioned by date. A refresh adds what
the archives have and the readings lack. It rewrites only the dates with new readings, from the stored
parts and all added ones, so a refresh that was stopped, or is repeated, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.operators import backfill
from tollway.operators import ingest as ops
from tollway.operators.cleaning import clean_readings, clean_timed_readings
from tollway.operators.encoding import ordered_index, segment_dictionary
from tollway.operators.features import FEATURE_COLUMNS, yearly_features
from tollway.operators.lookup import join_lookup
from tollway.operators.rollup import HOURLY_KEYS
from tollway.sources.archives import archive_records
from tollway.sources.sinks import checkpoint_stage, new_run_dir, write_partitions, write_table
from tollway.sources.tables import Tables
from tollway.streaming.merge import hourly_partials, hourly_view


def store_features(spark: SparkSession, readings: DataFrame, day_types: DataFrame, store: str) -> None:
    """Build the features of ``readings`` and keep what later refreshes need."""
    parts = checkpoint_stage(hourly_partials(clean_readings(readings)).repartition("date"), f"{store}/hourly", ["date"])
    codes = checkpoint_stage(segment_dictionary(parts), f"{store}/segment_codes")
    _write_features(parts.withColumn("added_rows", F.lit(0).cast("long")), day_types, codes, store)


def _write_features(parts: DataFrame, day_types: DataFrame, codes: DataFrame, store: str) -> None:
    """Replace the features of the dates in ``parts``."""
    features = yearly_features(hourly_view(parts), day_types, codes)
    # The calendar may list a date several times; each of its rows gets the count of its hour.
    counts = parts.select(*HOURLY_KEYS, "added_rows")
    write_partitions(features.join(counts, list(HOURLY_KEYS)).repartition("date"), f"{store}/features", ["date"])


def extend_codes(spark: SparkSession, segments: DataFrame, store: str) -> DataFrame:
    """Number the segments without a stored code after the highest one, and store them too."""
    codes = spark.read.parquet(f"{store}/segment_codes")
    highest = codes.agg(F.max("segment_code")).first()[0]
    first = 0 if highest is None else highest + 1
    new = ordered_index(segments.join(codes, "segment", "left_anti"), "segment", "segment_code")
    write_table(new.select("segment", (F.col("segment_code") + first).alias("segment_code")), f"{store}/segment_codes", mode="append")
    return spark.read.parquet(f"{store}/segment_codes")


def refresh_features(spark: SparkSession, added: DataFrame, day_types: DataFrame, store: str) -> None:
    """Bring the store up to date with ``added``: all readings that archives hold beyond the stored ones.

    ``added`` has ``reading_time`` in place of the readings' ``time`` text, as ``missing_readings`` gives it.
    """
    new = checkpoint_stage(hourly_partials(clean_timed_readings(added)), f"{new_run_dir(spark, 'refresh')}/added")
    codes = extend_codes(spark, new.select("segment").distinct(), store)
    stored = spark.read.parquet(f"{store}/hourly").select(*new.columns)
    held = join_lookup(stored, new.select("date").distinct(), "date", how="left_semi").withColumn("added_rows", F.lit(0).cast("long"))
    both = held.unionByName(new.withColumn("added_rows", F.col("n")))
    merged = both.groupBy(*HOURLY_KEYS).agg(*(F.sum(c).alias(c) for c in ("volume", "speed_sum", "n", "added_rows")))
    _write_features(merged, day_types, codes, store)


def refresh_yearly_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the features of the readings, refresh them from the archives and return the stored result.

    ``added_rows`` counts the archived readings in each hour.
    """
    store = out_dir or new_run_dir(spark, "refresh_yearly_features")
    t = Tables(spark, tables_dir)
    store_features(spark, t.readings, t.day_types, store)
    records = checkpoint_stage(archive_records(t.archives), f"{store}/records")
    archived = backfill.timed_readings(ops.ingested_readings(records))
    refresh_features(spark, backfill.missing_readings(backfill.timed_readings(t.readings), archived), t.day_types, store)
    return stored_features(spark, store)


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """The features as last refreshed."""
    return spark.read.parquet(f"{store}/features").select(*FEATURE_COLUMNS, "added_rows")
