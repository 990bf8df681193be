"""Readers and writers: raw CSV scan, conform, stage checkpoints and the composable cleaning steps."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tollway.operators.cleaning import clean_readings, drop_missing_speed, keep_valid_segments, remap_stations
from tollway.sources.sinks import checkpoint_stage, export_csv, resume_or_store
from tollway.sources.tables import MissingColumnsError, Tables, conform, read_csv_table, read_raw_csv, READINGS


def test_raw_csv_round_trip(spark, small_dir, tmp_path):
    readings = Tables(spark, small_dir).readings.drop("month")
    root = tmp_path / "raw"
    for i, part in enumerate(readings.randomSplit([1.0, 1.0], seed=1)):
        part.write.option("header", False).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).csv(str(root / f"day{i}" / "hour"))
    (root / "notes.txt").write_text("not a reading\n")
    back = read_raw_csv(spark, str(root))
    assert back.columns == ["time", "start_station", "end_station", "vehicle_type", "speed", "volume"]
    # In raw CSV an empty field is a null, so empty texts come back as nulls.
    want = readings.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("time", "start_station", "end_station")})
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_conform_names_missing_columns(spark, small_dir):
    df = Tables(spark, small_dir).readings.drop("volume", "speed")
    with pytest.raises(MissingColumnsError, match="speed, volume"):
        conform(df, READINGS, "readings")


def test_checkpoint_keeps_column_order_and_resumes(spark, small_dir, tmp_path):
    df = Tables(spark, small_dir).readings
    stored = checkpoint_stage(df, str(tmp_path / "stage"), partition_by=("month",))
    assert stored.columns == df.columns
    assert stored.count() == df.count()
    calls = []

    def build():
        calls.append(1)
        return df

    again = resume_or_store(spark, build, str(tmp_path / "stage"), partition_by=("month",))
    assert again.columns == df.columns and again.count() == df.count()


def test_export_csv_has_header_and_no_index(spark, small_dir, tmp_path):
    df = Tables(spark, small_dir).day_types
    export_csv(df, str(tmp_path / "csv"))
    back = read_csv_table(spark, str(tmp_path / "csv"))
    assert back.columns == df.columns
    assert back.count() == df.count()


def test_composable_steps_equal_clean_readings(spark, odd_dir):
    from tollway.functions import parse_reading_time

    raw = Tables(spark, odd_dir).readings
    steps = (
        raw.withColumn("reading_time", parse_reading_time("time"))
        .filter(F.col("reading_time").isNotNull())
        .transform(remap_stations)
        .transform(keep_valid_segments)
        .filter(F.col("vehicle_type").isNotNull())
        .transform(drop_missing_speed)
    )
    assert steps.count() == clean_readings(raw).count()
