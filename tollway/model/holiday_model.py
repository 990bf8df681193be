"""A classifier for speeds on holidays, learned from what is known beforehand.

Holidays and segments are names, of which there may be thousands. Each is encoded as the mean
speed of its training rows, drawn towards the overall mean where there are few of them. The
encoding is part of the fitted pipeline, so rows held out from training have no say in it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.functions import speed_class
from tollway.operators.training import CAR, key_bucket

NAMES = ("holiday", "segment", "segment_hour", "segment_day")
NUMBERS = ("day_order", "hour")
LABEL = "speed_class"
HELD_OUT_PERCENT = 10


def known_beforehand(rows: DataFrame) -> DataFrame:
    """``rows`` (holiday, day_order, hour, segment) with the combined names that the model reads too."""
    return rows.withColumns(
        {
            "segment_hour": F.concat_ws("|", "segment", "hour"),
            "segment_day": F.concat_ws("|", "segment", "holiday", "day_order"),
        }
    )


def learning_rows(features: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """Holiday hours of one vehicle type with their speed class, and whether they are held out from a trial."""
    rows = features.filter(F.col("vehicle_type") == vehicle_type).select(
        "date", "holiday", "day_order", "hour", "segment", "speed", speed_class("speed").cast("double").alias(LABEL)
    )
    key = ("holiday", "date", "hour", "segment")
    return known_beforehand(rows).withColumn("held_out", key_bucket("holiday", 100, key) < HELD_OUT_PERCENT)


def fit(rows: DataFrame, seed: int = 20) -> PipelineModel:
    """Fit encoding and forest on ``rows``."""
    numbered, means, speeds = ([f"{n}_{part}" for n in NAMES] for part in ("index", "mean", "speed"))
    # The encoder marks its results as categories; as expressions they are plain numbers, which trees can cut anywhere.
    plain = ", ".join(f"{m} + 0.0 AS {s}" for m, s in zip(means, speeds, strict=True))
    stages = [
        StringIndexer(inputCols=list(NAMES), outputCols=numbered, handleInvalid="keep"),
        TargetEncoder(inputCols=numbered, outputCols=means, labelCol="speed", targetType="continuous", smoothing=1.0, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"),
        VectorAssembler(inputCols=[*speeds, *NUMBERS], outputCol="features"),
        RandomForestClassifier(labelCol=LABEL, numTrees=40, maxDepth=12, maxBins=64, featureSubsetStrategy="0.6", seed=seed),
    ]
    return Pipeline(stages=stages).fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction`` 0, 1 or 2."""
    return model.transform(rows).select(*rows.columns, F.col("prediction").cast("int").alias("prediction"))


def trial(rows: DataFrame, seed: int = 20) -> DataFrame:
    """One row: how a model learned without the held-out rows does on them, against always naming their usual class."""
    model = fit(rows.filter("NOT held_out"), seed)
    scored = predict(model, rows.filter("held_out")).groupBy(LABEL).agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col(LABEL)).alias("right")
    )
    return scored.agg(
        F.sum("n").alias("n_rows"), (F.sum("right") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("usual_share")
    )
