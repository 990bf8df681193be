"""Forecasts of car speeds that are held against what then happened.

Each function takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.model import backtest, next_hour
from tollway.operators import next_hour as known
from tollway.plans.training import training_frame
from tollway.plans.yearly import hourly_rollup
from tollway.sources.sinks import checkpoint_stage, new_run_dir
from tollway.sources.tables import Tables


def next_hour_speeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Car speeds of the latest tenth of all dates, each forecast from the hours before it, next to the last known speed.

    The model learns from the earlier dates and is saved to ``out_dir/model``.
    """
    out_dir = out_dir or new_run_dir(spark, "next_hour_speeds")
    hours = known.car_hours(hourly_rollup(spark, tables_dir), Tables(spark, tables_dir).day_types)
    hours = checkpoint_stage(hours, f"{out_dir}/car_hours")
    expected = checkpoint_stage(known.expected_speeds(hours), f"{out_dir}/expected")
    rows = checkpoint_stage(known.recent_departures(expected), f"{out_dir}/features")
    columns = ["date", "hour", "segment", "speed", "last_speed"]
    first = known.first_forecast_date(hours)
    if first is None:
        return rows.select(*columns, F.lit(0.0).alias("predicted_speed")).filter("false")
    next_hour.fit(rows.filter(F.col("date") < first)).write().overwrite().save(f"{out_dir}/model")
    scored = next_hour.predict(PipelineModel.load(f"{out_dir}/model"), rows.filter(F.col("date") >= first))
    return scored.select(*columns, "predicted_speed")


def backtest_speed_classes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each month but the first, how many speed classes a classifier gets right that knows only the months before."""
    out_dir = out_dir or new_run_dir(spark, "backtest_speed_classes")
    counts = checkpoint_stage(backtest.class_counts(training_frame(spark, tables_dir)), f"{out_dir}/counts")
    return checkpoint_stage(backtest.month_by_month(counts), f"{out_dir}/months")
