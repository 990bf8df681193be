"""Training-table jobs: segment attributes, training rows, class balance, split, folds and feature matrix.

Each function takes a ``SparkSession`` and the folder holding the input tables
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.operators import training as ops
from tollway.operators.cleaning import clean_readings
from tollway.operators.encoding import segment_dictionary
from tollway.sources.sinks import checkpoint_stage, new_run_dir
from tollway.sources.tables import Tables, require_columns
from tollway.plans.yearly import coded_features


def training_frame(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training rows as a lazy DataFrame; ``out_dir`` gets their segment codes as the table ``segment_codes``."""
    t = Tables(spark, tables_dir)
    require_columns(t.readings, ["time", "start_station", "end_station", "vehicle_type", "speed", "volume"], "readings")
    require_columns(t.day_types, ["date_start", "day_type"], "day_types")
    require_columns(t.climbs, ["segment", "climb"], "climbs")
    features, _ = coded_features(spark, tables_dir, out_dir or new_run_dir(spark, "training_rows"))
    return ops.training_table(features, t.climbs)


def training_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the training rows, write them as a table and return the stored copy."""
    out_dir = out_dir or new_run_dir(spark, "training_table")
    return checkpoint_stage(training_frame(spark, tables_dir), f"{out_dir}/training")


def segment_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road segment dimension: road, direction, elevated and climb flags, code."""
    t = Tables(spark, tables_dir)
    dictionary = segment_dictionary(clean_readings(t.readings))
    return ops.segment_attributes(dictionary, t.climbs)


def speed_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label balance of the training rows per month."""
    return ops.speed_class_balance(training_frame(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the seeded test-side flag."""
    return ops.split_train_test(training_frame(spark, tables_dir))


def assign_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-side rows with their cross-validation fold."""
    split = ops.split_train_test(training_frame(spark, tables_dir))
    return ops.assign_folds(split.filter(~F.col("is_test")).drop("is_test"))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as an ordered feature array and label."""
    return ops.feature_matrix(training_frame(spark, tables_dir))
