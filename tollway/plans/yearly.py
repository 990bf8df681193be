"""The whole-year feature job and the reports built on its stages.

Each function here takes a ``SparkSession`` and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.operators.calendars import calendar_conflicts as _calendar_conflicts
from tollway.operators.calendars import calendar_days as _calendar_days
from tollway.operators.calendars import date_day_types as _date_day_types
from tollway.operators.cleaning import clean_readings as _clean_readings
from tollway.operators.cleaning import rejected_readings as _rejected_readings
from tollway.operators.encoding import segment_dictionary
from tollway.operators.features import calendar_features, sort_features, table_shape
from tollway.operators.features import yearly_features as _yearly_features
from tollway.operators.ingest import file_readings
from tollway.operators.rollup import daily_segment_volume as _daily_segment_volume
from tollway.operators.rollup import hourly_rollup as _hourly_rollup
from tollway.operators.rollup import weighted_hourly_speed as _weighted_hourly_speed
from tollway.sources.sinks import checkpoint_stage, export_csv, new_run_dir
from tollway.sources.tables import DAY_TYPES, Tables, read_csv_table, read_lines, require_columns


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings."""
    return _clean_readings(Tables(spark, tables_dir).readings)


def rejected_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings that cleaning drops, written as a quarantine table and read back."""
    out_dir = out_dir or new_run_dir(spark, "rejected_readings")
    rejected = _rejected_readings(Tables(spark, tables_dir).readings)
    return checkpoint_stage(rejected, f"{out_dir}/quarantine")


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and mean speed per date, hour, segment and vehicle type."""
    return _hourly_rollup(_clean_readings(Tables(spark, tables_dir).readings))


def weighted_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly roll-up with a volume-weighted mean speed next to the plain mean."""
    return _weighted_hourly_speed(_clean_readings(Tables(spark, tables_dir).readings))


def daily_segment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and mean speed per segment and vehicle type."""
    return _daily_segment_volume(_clean_readings(Tables(spark, tables_dir).readings))


def segment_codes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The segment dictionary, stored as a table so that later scoring reuses the same codes."""
    out_dir = out_dir or new_run_dir(spark, "segment_codes")
    clean = _clean_readings(Tables(spark, tables_dir).readings)
    return checkpoint_stage(segment_dictionary(clean), f"{out_dir}/segment_codes")


def date_day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved day type of every date with cleaned readings."""
    t = Tables(spark, tables_dir)
    return _date_day_types(_clean_readings(t.readings), t.day_types)


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calendar 2015-2021 with resolved day types."""
    return _calendar_days(Tables(spark, tables_dir).day_types)


def calendar_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates listed more than once in either calendar."""
    t = Tables(spark, tables_dir)
    return _calendar_conflicts(t.day_types, t.holiday_days)


@dataclass
class YearlyRun:
    """Outputs of one run of the whole-year feature job."""

    out_dir: str
    clean: DataFrame
    hourly: DataFrame
    dictionary: DataFrame
    features: DataFrame
    shapes: DataFrame


def run_yearly_job(
    spark: SparkSession, readings: DataFrame, day_types: DataFrame, out_dir: str
) -> YearlyRun:
    """Clean, roll up, encode, join the calendar, sort and write the whole-year features.

    Stores the hourly roll-up and the segment dictionary below ``out_dir`` and
    continues from the stored copies; writes the features as Parquet to
    ``out_dir/features`` (replacing earlier output) and as CSV with a header to
    ``out_dir/features_csv``. ``out_dir/shapes`` reports the row and column
    counts of the inputs and of each stage.
    """
    require_columns(readings, ["time", "start_station", "end_station", "vehicle_type", "speed", "volume"], "readings")
    require_columns(day_types, ["date_start", "day_type"], "day_types")
    clean = _clean_readings(readings)
    # The roll-up counts the cleaned readings on its way, so they are cleaned once.
    counted = checkpoint_stage(_hourly_rollup(clean, counted=True), f"{out_dir}/hourly")
    hourly = counted.drop("n_readings")
    dictionary = checkpoint_stage(segment_dictionary(hourly), f"{out_dir}/segment_codes")
    features = sort_features(_yearly_features(hourly, day_types, dictionary))
    stored = checkpoint_stage(features, f"{out_dir}/features")
    export_csv(sort_features(stored), f"{out_dir}/features_csv")
    shapes = (
        table_shape(readings, "readings")
        .unionByName(table_shape(day_types, "day_types"))
        .unionByName(table_shape(counted, "clean_readings", len(clean.columns), F.sum("n_readings")))
        .unionByName(table_shape(hourly, "hourly_rollup"))
        .unionByName(table_shape(stored, "yearly_features"))
    )
    shapes = checkpoint_stage(shapes.coalesce(1), f"{out_dir}/shapes")
    return YearlyRun(out_dir, clean, hourly, dictionary, stored, shapes)


def _yearly_run(spark: SparkSession, tables_dir: str, out_dir: str | None) -> YearlyRun:
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "yearly_features")
    return run_yearly_job(spark, t.readings, t.day_types, out_dir)


def yearly_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole-year job and return the stored features."""
    return _yearly_run(spark, tables_dir, out_dir).features


def features_from_files(spark: SparkSession, readings_dir: str, calendar_csv: str, out_dir: str) -> DataFrame:
    """The whole-year features from plain files: headerless reading files in nested folders, and a calendar with a header.

    Lines that are no readings are left out, so a stray header line does no harm.
    """
    readings = file_readings(read_lines(spark, readings_dir))
    return run_yearly_job(spark, readings, read_csv_table(spark, calendar_csv, DAY_TYPES), out_dir).features


def stage_shapes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row and column counts of the inputs and stages of the whole-year job."""
    return _yearly_run(spark, tables_dir, out_dir).shapes


def feature_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` whole-year feature rows in the job's sort order (a top-n, not a full sort)."""
    return sort_features(yearly_features_frame(spark, tables_dir)).limit(n)


def yearly_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-year features without writing them.

    The hourly roll-up is stored once (in a fresh folder below the shared
    checkpoint folder), so the segment dictionary and the features both read
    it instead of recomputing it from the readings.
    """
    return coded_features(spark, tables_dir, new_run_dir(spark, "hourly_rollup"))[0]


def coded_features(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The whole-year features and the segment dictionary they are coded with, which is stored below ``out_dir``."""
    t = Tables(spark, tables_dir)
    hourly = checkpoint_stage(_hourly_rollup(_clean_readings(t.readings)), f"{out_dir}/hourly")
    dictionary = checkpoint_stage(segment_dictionary(hourly), f"{out_dir}/segment_codes")
    return _yearly_features(hourly, t.day_types, dictionary), dictionary


def calendar_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-year features without segment codes: one pass over the readings, nothing stored."""
    t = Tables(spark, tables_dir)
    return calendar_features(_hourly_rollup(_clean_readings(t.readings)), t.day_types)
