"""Roll-ups of cleaned readings per segment and time bucket.

All aggregates here are algebraic (sums, counts, means), so Spark computes a
partial aggregate on each map task before the shuffle: a hot segment or gantry
costs one partial row per map task and group, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators.cleaning import CLEAN_READINGS_SQL

HOURLY_KEYS = ("date", "hour", "segment", "direction", "vehicle_type")


def total_volume(column: str = "volume") -> F.Column:
    """Sum of non-null volumes, 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def hourly_rollup(clean: DataFrame, counted: bool = False) -> DataFrame:
    """Total volume and plain (unweighted) mean speed per date, hour, segment and vehicle type.

    ``direction`` is a function of the segment and is carried as a key. With ``counted``, ``n_readings``
    says how many cleaned readings each row sums up.
    """
    counts = [F.count(F.lit(1)).alias("n_readings")] if counted else []
    return clean.groupBy(*HOURLY_KEYS).agg(
        total_volume().alias("volume"), F.avg("speed").alias("speed"), *counts
    )


def weighted_hourly_speed(clean: DataFrame) -> DataFrame:
    """``hourly_rollup`` with a volume-weighted mean speed and the number of readings."""
    has_volume = F.col("volume").isNotNull()
    weight = F.sum(F.when(has_volume, F.col("volume")))
    return (
        clean.groupBy(*HOURLY_KEYS)
        .agg(
            total_volume().alias("volume"),
            F.avg("speed").alias("mean_speed"),
            F.sum(F.when(has_volume, F.col("speed") * F.col("volume"))).alias("_sv"),
            weight.alias("_w"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .withColumn(
            "weighted_speed",
            F.when(F.col("_w") != 0, F.col("_sv") / F.col("_w")),
        )
        .select(*HOURLY_KEYS, "volume", "mean_speed", "weighted_speed", "n_readings")
    )


def daily_segment_volume(clean: DataFrame) -> DataFrame:
    """Daily total volume, plain mean speed and reading count per segment and vehicle type."""
    return clean.groupBy("date", "segment", "vehicle_type").agg(
        total_volume().alias("volume"),
        F.avg("speed").alias("speed"),
        F.count(F.lit(1)).alias("n_readings"),
    )


HOURLY_ROLLUP_SQL = f"""
SELECT date, hour, segment, direction, vehicle_type,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, avg(speed) AS speed
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY date, hour, segment, direction, vehicle_type
"""

WEIGHTED_HOURLY_SPEED_SQL = f"""
SELECT date, hour, segment, direction, vehicle_type,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, avg(speed) AS mean_speed,
       CASE WHEN sum(volume) <> 0
            THEN sum(CASE WHEN volume IS NOT NULL THEN speed * volume END) / sum(volume) END
         AS weighted_speed,
       count(*) AS n_readings
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY date, hour, segment, direction, vehicle_type
"""

DAILY_SEGMENT_VOLUME_SQL = f"""
SELECT date, segment, vehicle_type, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       avg(speed) AS speed, count(*) AS n_readings
FROM ({CLEAN_READINGS_SQL}) c
GROUP BY date, segment, vehicle_type
"""
