"""Forecasts: every hour is there once, and the models know more than the usual class."""

from __future__ import annotations

import datetime as dt

import pytest
from tollway.operators import forecast
from tollway.plans import holiday


def share_right(rows, forecasts, keys):
    """Rows that a forecast speaks of: how many it gets right, and how many are of the most frequent class."""
    known = rows.join(forecasts.select(*keys, "prediction").distinct(), keys)
    counts = known.groupBy("speed_class").agg({"*": "count"}).collect()
    return known.filter("speed_class = prediction").count(), max(r[1] for r in counts), sum(r[1] for r in counts)


def test_holidays_of_next_year(spark, small_dir, tmp_out):
    got = holiday.forecast_holiday_speeds(spark, small_dir, out_dir=tmp_out).cache()
    accuracy = spark.read.parquet(f"{tmp_out}/accuracy").first()
    assert accuracy["accuracy"] > accuracy["usual_share"]
    rows = spark.read.parquet(f"{tmp_out}/learning_rows")
    assert got.count() == got.select("holiday", "date", "day_order").distinct().count() * 24 * rows.select("segment").distinct().count()
    right, usual, n = share_right(rows, got, ["holiday", "day_order", "hour", "segment"])
    assert right > usual and n > 100


@pytest.mark.parametrize("rows", [[], [(1, 2021, 20210101, "New Year", 1, None), (2, 2021, 2021010, "moon", 1, 0), (3, 2020, 20201001, "moon", 1, 0)]])
def test_holidays_start_with_their_eve(spark, rows):
    days = spark.createDataFrame(rows, "row_index long, year int, date_start int, holiday string, day_order int, abnormal int")
    want = [(dt.date(2020, 12, 31), -1), (dt.date(2021, 1, 1), 1)] if rows else []
    found = forecast.holidays_ahead(days, 2021)
    assert sorted((r["date"], r["day_order"]) for r in found.collect()) == want
    segments = spark.createDataFrame([("a-b",), ("b-c",)], "segment string")
    assert forecast.holiday_hours(found, segments).count() == len(want) * 48
