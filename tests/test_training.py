"""Training table, attributes, balance, split, folds and feature matrix against the DuckDB oracle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tollway.operators import training as ops
from tollway.plans import training


@pytest.fixture(params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "name,sql",
    [
        ("training_table", ops.TRAINING_TABLE_SQL),
        ("segment_attributes", ops.SEGMENT_ATTRIBUTES_SQL),
        ("speed_class_balance", ops.SPEED_CLASS_BALANCE_SQL),
        ("split_train_test", ops.SPLIT_TRAIN_TEST_SQL),
        ("assign_cv_folds", ops.ASSIGN_CV_FOLDS_SQL),
        ("feature_matrix", ops.FEATURE_MATRIX_SQL),
    ],
)
def test_training_queries(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(training, name)(spark, tables_dir), tables_dir, sql)


def test_split_is_stable_and_keyed(spark, medium_dir):
    df = training.split_train_test(spark, medium_dir)
    again = ops.split_train_test(training.training_frame(spark, medium_dir).repartition(7))
    a = {(r["date"], r["hour"], r["segment"], r["is_test"]) for r in df.collect()}
    b = {(r["date"], r["hour"], r["segment"], r["is_test"]) for r in again.collect()}
    assert a == b
    keys = df.select("date", "hour", "segment", "is_test").distinct()
    assert keys.groupBy("date", "hour", "segment").count().filter("count > 1").count() == 0
    n = keys.count()
    share = keys.filter("is_test").count() / n
    if n >= 10_000:
        assert 0.09 <= share <= 0.11


def test_folds_balanced(spark, medium_dir):
    keys = training.assign_cv_folds(spark, medium_dir).select("date", "hour", "segment", "fold").distinct()
    n = keys.count()
    shares = [r["count"] / n for r in keys.groupBy("fold").count().collect()]
    assert len(shares) == 5
    if n >= 10_000:
        assert all(0.185 <= s <= 0.215 for s in shares)


def test_training_golden_classes(spark):
    # Made-up speeds at and around the class bounds, with a NaN.
    rows = [(49.9,), (50.0,), (80.0,), (80.5,), (float("nan"),)]
    df = spark.createDataFrame(rows, "speed double")
    from tollway.functions import speed_class

    assert [r[0] for r in df.select(speed_class("speed")).collect()] == [0, 1, 1, 2, 2]
    assert df.select(F.count("*")).first()[0] == 5
