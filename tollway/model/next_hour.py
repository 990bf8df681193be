"""A forest that forecasts how far the coming hour departs from a segment's expected speed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators.next_hour import DEPARTURES

FEATURES = (*DEPARTURES, "expected", "hour", "day_type")


def fit(rows: DataFrame, seed: int = 20) -> PipelineModel:
    """Learn from car hours with their features; the very first hour expects nothing yet and is left out."""
    known = rows.filter("expected IS NOT NULL").withColumn("departure", F.col("speed") - F.col("expected"))
    forest = RandomForestRegressor(labelCol="departure", predictionCol="forecast", numTrees=20, maxDepth=8, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_speed``, which is never below 0."""
    speed = F.greatest(F.lit(0.0), F.col("expected") + F.col("forecast"))
    return model.transform(rows).select(*rows.columns, speed.alias("predicted_speed"))
