"""Day-type and holiday calendars and their joins.

Calendars are small lookup tables of fixed size (one row per listed day), so
they are joined by broadcast behind a checked row count. A date listed several
times multiplies the rows it joins, as the calendars intend: one date may be a
day of two holidays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.functions import resolve_day_type, weekday_of, yyyymmdd_to_date
from tollway.operators.cleaning import CLEAN_READINGS_SQL
from tollway.operators.lookup import join_lookup

# Holidays the holiday features cover, as the calendar names them (exact text).
SELECTED_HOLIDAYS = ("New Year", "Lunar New Year", "dragon", "moon", "national")

CALENDAR_FIRST_DAY = "2015-01-01"
CALENDAR_LAST_DAY = "2021-12-31"


def day_type_listings(day_types: DataFrame) -> DataFrame:
    """``(date, listed_day_type)`` per calendar row; malformed dates are dropped."""
    return day_types.select(
        yyyymmdd_to_date("date_start").alias("date"),
        F.col("day_type").cast("int").alias("listed_day_type"),
    ).filter(F.col("date").isNotNull())


def join_day_types(df: DataFrame, day_types: DataFrame) -> DataFrame:
    """Left-join the day-type calendar on ``date`` and resolve ``day_type`` (with ``weekday``).

    A listed value wins, even on a weekend; an unlisted or null value falls back
    to 1 on Saturday and Sunday, else 0.
    """
    joined = join_lookup(df, day_type_listings(day_types), "date", how="left")
    wd = weekday_of("date")
    return joined.withColumn("weekday", wd).withColumn(
        "day_type", resolve_day_type("listed_day_type", "weekday")
    )


def date_day_types(clean: DataFrame, day_types: DataFrame) -> DataFrame:
    """Resolved day type of every date that has cleaned readings, one row per listing."""
    dates = clean.select("date").distinct()
    listings = day_type_listings(day_types).withColumn("_listed", F.lit(True))
    joined = join_lookup(dates, listings, "date", how="left")
    return joined.select(
        "date",
        weekday_of("date").alias("weekday"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        resolve_day_type("listed_day_type", weekday_of("date")).alias("day_type"),
    )


def calendar_days(
    day_types: DataFrame, first_day: str = CALENDAR_FIRST_DAY, last_day: str = CALENDAR_LAST_DAY
) -> DataFrame:
    """Every date from ``first_day`` to ``last_day`` with each distinct resolved day type.

    ``n_listings`` counts the date's rows in the calendar (malformed dates skipped).
    """
    spark = day_types.sparkSession
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
        ).alias("date")
    )
    listings = day_type_listings(day_types)
    per_date = listings.groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("n_listings"),
        F.collect_set(
            resolve_day_type("listed_day_type", weekday_of("date"))
        ).alias("_types"),
    )
    joined = join_lookup(days, per_date, "date", how="left")
    weekend_rule = resolve_day_type(F.lit(None), weekday_of("date"))
    return joined.select(
        "date",
        weekday_of("date").alias("weekday"),
        F.explode(
            F.coalesce(F.col("_types"), F.array(weekend_rule))
        ).alias("day_type"),
        F.coalesce(F.col("n_listings"), F.lit(0)).alias("n_listings"),
    )


def calendar_conflicts(day_types: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """Dates listed more than once in either calendar, with their number of distinct values.

    For the day-type calendar a null value counts as a value of its own.
    """
    dt = day_types.select(
        F.lit("day_types").alias("source"),
        yyyymmdd_to_date("date_start").alias("date"),
        F.coalesce(F.col("day_type").cast("string"), F.lit("\u0000null")).alias("_value"),
    )
    hd = holiday_days.select(
        F.lit("holiday_days").alias("source"),
        yyyymmdd_to_date("date_start").alias("date"),
        F.col("holiday").alias("_value"),
    )
    both = dt.unionByName(hd).filter(F.col("date").isNotNull())
    return (
        both.groupBy("source", "date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_listings"),
            F.count_distinct(F.coalesce(F.col("_value"), F.lit("\u0000null"))).cast("int").alias("n_values"),
        )
        .filter(F.col("n_listings") > 1)
    )


def _date_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(CAST({column} AS VARCHAR), '^[0-9]{{8}}$') "
        f"THEN CAST(try_strptime(CAST({column} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


DAY_TYPE_LISTINGS_SQL = f"""
SELECT {_date_sql('date_start')} AS date, day_type AS listed_day_type
FROM day_types WHERE {_date_sql('date_start')} IS NOT NULL
"""


DATE_DAY_TYPES_SQL = f"""
SELECT d.date, CAST(dayofweek(d.date) AS INTEGER) AS weekday, l.date IS NOT NULL AS listed,
       CAST(coalesce(l.listed_day_type, CASE WHEN dayofweek(d.date) IN (0, 6) THEN 1 ELSE 0 END)
            AS INTEGER) AS day_type
FROM (SELECT DISTINCT date FROM ({CLEAN_READINGS_SQL}) c) d
LEFT JOIN ({DAY_TYPE_LISTINGS_SQL}) l ON d.date = l.date
"""

CALENDAR_DAYS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '{CALENDAR_FIRST_DAY}', DATE '{CALENDAR_LAST_DAY}',
                                     INTERVAL 1 DAY)) AS DATE) AS date
), listed AS (SELECT * FROM ({DAY_TYPE_LISTINGS_SQL}) l),
counts AS (SELECT date, CAST(count(*) AS INTEGER) AS n_listings FROM listed GROUP BY date)
SELECT DISTINCT days.date, CAST(dayofweek(days.date) AS INTEGER) AS weekday,
       CAST(coalesce(listed.listed_day_type,
                     CASE WHEN dayofweek(days.date) IN (0, 6) THEN 1 ELSE 0 END) AS INTEGER)
         AS day_type,
       coalesce(counts.n_listings, 0) AS n_listings
FROM days LEFT JOIN listed ON days.date = listed.date
LEFT JOIN counts ON days.date = counts.date
"""

CALENDAR_CONFLICTS_SQL = f"""
WITH rows AS (
  SELECT 'day_types' AS source, {_date_sql('date_start')} AS date,
         coalesce(CAST(day_type AS VARCHAR), chr(0) || 'null') AS v FROM day_types
  UNION ALL
  SELECT 'holiday_days', {_date_sql('date_start')}, coalesce(holiday, chr(0) || 'null')
  FROM holiday_days
)
SELECT source, date, CAST(count(*) AS INTEGER) AS n_listings,
       CAST(count(DISTINCT v) AS INTEGER) AS n_values
FROM rows WHERE date IS NOT NULL
GROUP BY source, date HAVING count(*) > 1
"""
