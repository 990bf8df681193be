"""What is known about a segment's speed just before an hour begins.

Each car hour gets the speed to expect there from earlier days, and how far speeds have lately been
from what was expected: on the segment itself, on those before and behind it, and on its road.
Nothing here looks at the hour itself or at later ones.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.functions import resolve_day_type, weekday_of
from tollway.operators.calendars import day_type_listings
from tollway.operators.lookup import join_lookup
from tollway.operators.training import CAR

#: A mean over few hours is drawn towards a broader one, as if that had been seen this many times.
PRIOR_HOURS = 2
#: Departures from the expected speed that a forecast reads, in km/h; 0 where nothing was reported.
DEPARTURES = ("last_departure", "hour_departure", "hours_departure", "day_departure", "before", "behind", "road")


def hour_number(date: str = "date", hour: str = "hour") -> Column:
    """Hours since 1970, without a gap over midnight."""
    return F.unix_date(date).cast("long") * 24 + F.col(hour)


def car_hours(hourly: DataFrame, day_types: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """``(date, hour, segment, speed, at, day_type)`` of the hourly roll-up; a date listed twice takes its higher day type."""
    listed = day_type_listings(day_types).groupBy("date").agg(F.max("listed_day_type").alias("listed"))
    rows = hourly.filter(F.col("vehicle_type") == vehicle_type).select("date", "hour", "segment", "speed", hour_number().alias("at"))
    return join_lookup(rows, listed, "date").select(*rows.columns, resolve_day_type("listed", weekday_of("date")).alias("day_type"))


def expected_speeds(rows: DataFrame) -> DataFrame:
    """``rows`` with ``last_speed``, the segment's latest earlier speed, and ``expected``, from earlier hours alone.

    The expected speed is the mean at the same hour and day type so far, drawn towards the means of
    the hour, the segment and all segments. It is null in the very first hour only.
    """
    # One row an hour, so a single task runs through them.
    everywhere = rows.groupBy("at").agg(F.sum("speed").alias("speed"), F.count("speed").alias("n"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    overall = everywhere.select("at", (F.sum("speed").over(so_far) / F.sum("n").over(so_far)).alias("expected"))

    # Rows of a segment, at most one an hour, stay together for all windows.
    known = join_lookup(rows, overall, "at").repartition("segment")
    known = known.withColumn("last_speed", F.lag("speed").over(Window.partitionBy("segment").orderBy("at")))
    for keys in (["segment"], ["segment", "hour"], ["segment", "hour", "day_type"]):
        earlier = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.coalesce(F.sum("speed").over(earlier), F.lit(0.0)) + PRIOR_HOURS * F.col("expected")
        known = known.withColumn("expected", seen / (F.count("speed").over(earlier) + PRIOR_HOURS))
    return known


def recent_departures(known: DataFrame) -> DataFrame:
    """``known`` with the ``DEPARTURES`` from the expected speed before each hour.

    ``known`` is read several times, so store it first.
    """
    known = known.withColumn("_off", F.col("speed") - F.col("expected"))
    start, end, road = F.substring_index("segment", "-", 1), F.substring_index("segment", "-", -1), F.substring("segment", 1, 2)
    by_time = Window.partitionBy("segment").orderBy("at")
    lately = lambda hours: F.avg("_off").over(by_time.rangeBetween(-hours, -1))
    rows = known.withColumns(
        {
            "last_departure": F.lag("_off").over(by_time),
            "hour_departure": lately(1),
            "hours_departure": lately(3),
            "day_departure": lately(24),
            "_start": start,
            "_end": end,
            "_road": road,
        }
    )
    # Name of the departure, place where the others are taken together, and where a segment looks for them.
    for name, place, sought in (("before", end, "_start"), ("behind", start, "_end"), ("road", road, "_road")):
        others = known.groupBy(place.alias(sought), (F.col("at") + 1).alias("at")).agg(F.avg("_off").alias(name))
        rows = rows.join(others, [sought, "at"], "left")
    return rows.select(*(c for c in known.columns if c != "_off"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in DEPARTURES))


def first_forecast_date(rows: DataFrame, parts: int = 10) -> datetime.date | None:
    """Where the latest of the distinct dates of ``rows`` begin: one in ``parts``, rounded down. None if that is none."""
    dates = rows.select("date").distinct()
    n = dates.count() // parts
    return dates.orderBy(F.desc("date")).limit(n).agg(F.min("date")).first()[0] if n else None
