"""The holiday feature job and the holiday reports.

Each function takes a ``SparkSession`` and the folder holding the input tables
and returns a DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tollway.model import holiday_model as hm
from tollway.operators import forecast
from tollway.operators import holidays as h
from tollway.operators.cleaning import clean_readings
from tollway.operators.encoding import segment_dictionary
from tollway.operators.features import sort_features
from tollway.plans.yearly import calendar_features_frame
from tollway.sources.sinks import checkpoint_stage, export_csv, new_run_dir, path_exists, plan_key, resume_or_store
from tollway.sources.tables import Tables, require_columns

logger = logging.getLogger(__name__)

READING_INPUT = ["time", "start_station", "end_station", "vehicle_type", "speed", "volume"]


@dataclass
class HolidayRun:
    """Outputs of one run of the holiday feature job."""

    out_dir: str
    readings: DataFrame
    rolled: DataFrame
    features: DataFrame


def run_holiday_job(
    spark: SparkSession,
    readings: DataFrame,
    holiday_days: DataFrame,
    eve_readings: DataFrame,
    out_dir: str,
    extra_keys: tuple[str, ...] = (),
) -> HolidayRun:
    """Tag, clean, roll up, encode, sort and write the holiday features.

    The tagged readings and the roll-up are stored below ``out_dir/stages``. A rerun
    over the same inputs continues a run that was stopped from its last stored stage;
    after a finished run, or with other inputs, it starts afresh. The features are
    written partitioned by holiday and year to ``out_dir/features`` and exported as one
    CSV dataset per holiday (with a header) to ``out_dir/features_csv/holiday=<name>``.
    """
    require_columns(readings, READING_INPUT, "readings")
    require_columns(holiday_days, ["date_start", "holiday", "day_order"] + list(extra_keys), "holiday_days")
    require_columns(eve_readings, ["prior_to"] + READING_INPUT, "eve_readings")
    key = plan_key([readings, holiday_days, eve_readings], extra_keys)
    finished = f"{out_dir}/finished/{key}"
    runs = spark.read.schema("run string").parquet(finished).count() if path_exists(spark, finished) else 0
    stages = f"{out_dir}/stages/{key}-{runs}"
    tagged = resume_or_store(
        spark,
        lambda: h.holiday_readings(readings, holiday_days, eve_readings),
        f"{stages}/readings",
        partition_by=("year",),
        columns=h.HOLIDAY_READING_COLUMNS + ("abnormal",),
    )
    rolled = resume_or_store(
        spark,
        lambda: h.holiday_rollup(tagged, extra_keys),
        f"{stages}/rollup",
        partition_by=("year",),
        columns=h.HOLIDAY_KEYS + tuple(extra_keys) + ("volume", "speed"),
    )
    features = checkpoint_stage(
        sort_features(h.holiday_features(rolled, segment_dictionary(rolled), extra_keys)),
        f"{out_dir}/features",
        partition_by=("holiday", "year"),
    )
    export_csv(sort_features(features), f"{out_dir}/features_csv", partition_by=("holiday",))
    spark.createDataFrame([(stages,)], "run string").write.mode("append").parquet(finished)
    return HolidayRun(out_dir, tagged, rolled, features)


def _run(spark: SparkSession, tables_dir: str, out_dir: str | None, extra_keys=()) -> HolidayRun:
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "holiday_features")
    return run_holiday_job(spark, t.readings, t.holiday_days, t.eve_readings, out_dir, extra_keys)


def holiday_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, tagged readings of the five holidays and their eves, before roll-up."""
    t = Tables(spark, tables_dir)
    return h.holiday_readings(t.readings, t.holiday_days, t.eve_readings).select(*h.HOLIDAY_READING_COLUMNS)


def stored_holiday_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The calendar's holiday readings out of a store of all cleaned readings by date.

    The store (``out_dir/by_date``) is written once and serves later jobs too: each reads only the
    dates it asks for.
    """
    t = Tables(spark, tables_dir)
    stored = h.store_by_date(clean_readings(t.readings), f"{out_dir or new_run_dir(spark, 'readings_by_date')}/by_date")
    return h.calendar_holiday_readings(stored, t.holiday_days).select(*h.HOLIDAY_READING_COLUMNS)


def holiday_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the holiday job and return the stored features."""
    return _run(spark, tables_dir, out_dir).features.select(*h.HOLIDAY_FEATURE_COLUMNS)


def holiday_features_abnormal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The holiday job keyed also by the calendar's abnormal flag."""
    return _run(spark, tables_dir, out_dir, extra_keys=("abnormal",)).features.select(
        *h.HOLIDAY_FEATURE_COLUMNS, "abnormal"
    )


def holiday_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-up of holidays and their eves as a lazy DataFrame, without segment codes."""
    t = Tables(spark, tables_dir)
    return h.holiday_rollup(h.holiday_readings(t.readings, t.holiday_days, t.eve_readings))


def holiday_eve_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car traffic on each holiday against its eve, per segment."""
    return h.holiday_eve_comparison(holiday_hours(spark, tables_dir))


def holiday_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide car profile of each holiday day by hour."""
    return h.holiday_day_profile(holiday_hours(spark, tables_dir))


def holiday_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday car volume against working days, per segment and hour (eves not used)."""
    t = Tables(spark, tables_dir)
    readings = clean_readings(h.readings_of_holidays(t.readings, t.holiday_days))
    calendar_part = h.calendar_holiday_readings(readings, t.holiday_days)
    return h.holiday_uplift(h.holiday_rollup(calendar_part), calendar_features_frame(spark, tables_dir))


def forecast_holiday_speeds(spark: SparkSession, tables_dir: str, year: int = 2021, out_dir: str | None = None) -> DataFrame:
    """The speed class to expect on every segment for each hour of the holidays of ``year`` and their eves.

    Learns from the holidays observed so far. ``out_dir`` gets the accuracy on held-out rows
    (``accuracy``), the model fitted on all rows (``model``) and the forecast (``forecast``).
    """
    out_dir = out_dir or new_run_dir(spark, "forecast_holiday_speeds")
    t = Tables(spark, tables_dir)
    rows = checkpoint_stage(hm.learning_rows(holiday_hours(spark, tables_dir)), f"{out_dir}/learning_rows")
    accuracy = checkpoint_stage(hm.trial(rows), f"{out_dir}/accuracy")
    logger.info("holiday speeds on held-out rows: %s", accuracy.first())
    hm.fit(rows).write().overwrite().save(f"{out_dir}/model")
    hours = forecast.holiday_hours(forecast.holidays_ahead(t.holiday_days, year), rows.select("segment").distinct())
    scored = hm.predict(PipelineModel.load(f"{out_dir}/model"), hm.known_beforehand(hours))
    return checkpoint_stage(scored.select("holiday", "date", "day_order", "hour", "segment", "prediction"), f"{out_dir}/forecast")
