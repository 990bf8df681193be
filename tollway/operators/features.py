"""Whole-year hourly features: the hourly roll-up with calendar parts, segment code and day type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.operators.calendars import DAY_TYPE_LISTINGS_SQL, join_day_types
from tollway.operators.encoding import SEGMENT_CODES_SQL, encode_segments
from tollway.operators.rollup import HOURLY_ROLLUP_SQL

FEATURE_COLUMNS = (
    "date",
    "hour",
    "segment",
    "direction",
    "vehicle_type",
    "volume",
    "speed",
    "year",
    "month",
    "weekday",
    "segment_code",
    "day_type",
)

FEATURE_SORT = ("date", "segment_code", "hour", "vehicle_type")


def calendar_features(hourly: DataFrame, day_types: DataFrame) -> DataFrame:
    """Extend hourly roll-up rows with year, month, weekday and day type, but no segment code.

    The calendar joins after the roll-up, so it meets one row per segment-hour
    instead of one per reading.
    """
    return join_day_types(hourly, day_types).select(
        "date",
        "hour",
        "segment",
        "direction",
        "vehicle_type",
        "volume",
        "speed",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.col("weekday").cast("int").alias("weekday"),
        F.col("day_type").cast("int").alias("day_type"),
    )


def yearly_features(hourly: DataFrame, day_types: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Extend hourly roll-up rows with year, month, weekday, segment code and day type."""
    coded = encode_segments(calendar_features(hourly, day_types), dictionary)
    return coded.select(*FEATURE_COLUMNS)


def sort_features(df: DataFrame) -> DataFrame:
    """Ascending order by date, segment code, hour and vehicle type."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in FEATURE_SORT])


def table_shape(df: DataFrame, stage: str, n_columns: int | None = None, n_rows: Column | None = None) -> DataFrame:
    """One row: the stage name, its row count and its number of columns.

    ``n_rows`` sums up the count where ``df`` already holds it for groups of the stage's rows.
    """
    return df.agg((F.count(F.lit(1)) if n_rows is None else F.coalesce(n_rows, F.lit(0))).alias("n_rows")).select(
        F.lit(stage).alias("stage"), "n_rows", F.lit(n_columns or len(df.columns)).alias("n_columns")
    )


YEARLY_FEATURES_SQL = f"""
SELECT h.date, h.hour, h.segment, h.direction, h.vehicle_type, h.volume, h.speed,
       CAST(year(h.date) AS INTEGER) AS year, CAST(month(h.date) AS INTEGER) AS month,
       CAST(dayofweek(h.date) AS INTEGER) AS weekday, c.segment_code,
       CAST(coalesce(l.listed_day_type,
                     CASE WHEN dayofweek(h.date) IN (0, 6) THEN 1 ELSE 0 END) AS INTEGER)
         AS day_type
FROM ({HOURLY_ROLLUP_SQL}) h
LEFT JOIN ({DAY_TYPE_LISTINGS_SQL}) l ON h.date = l.date
JOIN ({SEGMENT_CODES_SQL}) c ON h.segment = c.segment
"""
