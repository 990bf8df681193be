"""Rows for hours that are still to come, with the features that the speed classifiers know beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.functions import direction_code, is_elevated, weekday_of, yyyymmdd_to_date
from tollway.operators.calendars import SELECTED_HOLIDAYS
from tollway.operators.holidays import EVE_ORDER
from tollway.operators.lookup import bounded_broadcast
from tollway.operators.training import LONG_HOLIDAY

#: Hours to come that one task makes and scores.
HOURS_PER_TASK = 50_000


def every_hour() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23)))


def year_ahead(segments: DataFrame, calendar: DataFrame, year: int) -> DataFrame:
    """Each of ``segments`` (segment, climb) at each hour of each day of ``year``, without long holidays.

    A day that ``calendar`` gives two types comes once with each. Columns are those the
    speed classifier reads, but for the segment code. A small table of segments has many hours to come,
    so their days are dealt out over more tasks the more segments there are.
    """
    days = calendar.filter((F.year("date") == year) & (F.col("day_type") != LONG_HOLIDAY)).select("date", "day_type")
    span = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    dated = segments.select("segment", "climb", F.explode(span).alias("date")).join(bounded_broadcast(days), "date")
    dealt = dated.repartition(segments.count() * 366 * 24 // HOURS_PER_TASK + 1, "segment", "climb", "date")
    return dealt.select(
        "segment",
        "climb",
        "date",
        "day_type",
        every_hour().alias("hour"),
        F.month("date").alias("month"),
        weekday_of("date").alias("weekday"),
        direction_code(F.substring_index("segment", "-", 1)).alias("direction"),
        is_elevated("segment").alias("elevated"),
    )


def holidays_ahead(holiday_days: DataFrame, year: int, names=SELECTED_HOLIDAYS) -> DataFrame:
    """``(holiday, date, day_order)`` of the named holidays of ``year``, each with the day before it as day -1."""
    listed = (
        holiday_days.filter((F.col("year") == year) & F.col("holiday").isin(list(names)))
        .select("holiday", yyyymmdd_to_date("date_start").alias("date"), "day_order")
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    eves = listed.groupBy("holiday").agg(F.date_sub(F.min("date"), 1).alias("date")).withColumn("day_order", F.lit(EVE_ORDER))
    return listed.unionByName(eves)


def holiday_hours(days: DataFrame, segments: DataFrame) -> DataFrame:
    """Each segment at each hour of each of ``days``.

    Holidays are a few days a year. They are gathered by a key that all segments share and dealt
    out from there, so the segments stay where they are.
    """
    listed = days.agg(F.collect_set(F.struct("holiday", "date", "day_order")).alias("days")).withColumn("_all", F.lit(1))
    dated = segments.select("segment", F.lit(1).alias("_all")).join(F.broadcast(listed), "_all").select("segment", F.inline("days"))
    return dated.select("holiday", "date", "day_order", every_hour().alias("hour"), "segment")
