"""Reports and audits on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tollway.operators.holidays import holiday_eve_comparison
from tollway.operators.ingest import archive_coverage, reconcile_days
from tollway.operators.quality import conflicting_readings

READING = "time string, start_station string, end_station string, vehicle_type int, speed double, volume bigint"
NORTH = ("01F0017N", "01F0005N")
SOUTH = ("01F0005S", "01F0017S")


def values(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_conflicting_readings(spark):
    nan = float("nan")
    rows = [
        # One row differs from two alike.
        ("2020/01/06 07:00", *SOUTH, 31, 60.0, 10),
        ("2020/01/06 07:00", *SOUTH, 31, 60.0, 10),
        ("2020/01/06 07:00", *SOUTH, 31, 62.0, 10),
        # Exact repeats are no conflict, nor are two vehicle types.
        ("2020/01/06 07:05", *SOUTH, 31, 60.0, 10),
        ("2020/01/06 07:05", *SOUTH, 31, 60.0, 10),
        ("2020/01/06 07:05", *SOUTH, 32, 70.0, 1),
        # Null and NaN are two values without a range; zero is a speed here.
        ("2020/01/06 07:10", *SOUTH, 31, None, 3),
        ("2020/01/06 07:10", *SOUTH, 31, nan, 3),
        ("2020/01/06 07:15", *SOUTH, 31, 0.0, None),
        ("2020/01/06 07:15", *SOUTH, 31, 70.0, None),
        # The old and the new number of one gantry meet.
        ("2020/01/06 07:00", "01F0467S", "01F0509S", 31, 40.0, 1),
        ("2020/01/06 07:00", "01F0467S", "01F0511S", 31, 50.0, 2),
        # Pairs that change road are not cleaned readings.
        ("2020/01/06 07:00", "01F0005S", "03F0006S", 31, 40.0, 1),
        ("2020/01/06 07:00", "01F0005S", "03F0006S", 31, 50.0, 2),
    ]
    found = conflicting_readings(spark.createDataFrame(rows, READING))
    columns = ("n_rows", "n_distinct", "min_speed", "max_speed", "min_volume", "max_volume")
    at = lambda minute: dt.datetime(2020, 1, 6, 7, minute)
    assert values(found, "reading_time", "segment", "vehicle_type", *columns) == {
        (at(0), "01F0005S-01F0017S", 31, 3, 2, 60.0, 62.0, 10, 10),
        (at(10), "01F0005S-01F0017S", 31, 2, 2, None, None, 3, 3),
        (at(15), "01F0005S-01F0017S", 31, 2, 2, 0.0, 70.0, None, None),
        (at(0), "01F0467S-01F0511S", 31, 2, 2, 40.0, 50.0, 1, 2),
    }


def test_holiday_eve_comparison(spark):
    rows = [
        ("moon", 2020, "both", 31, -1, 10, 80.0),
        ("moon", 2020, "both", 31, -1, 30, 60.0),
        ("moon", 2020, "both", 31, 1, 60, 50.0),
        ("moon", 2020, "both", 31, 1, 40, 60.0),
        ("moon", 2020, "both", 31, 2, 20, 70.0),
        ("moon", 2020, "both", 42, 1, 900, 10.0),
        ("moon", 2020, "eve only", 31, -1, 5, 90.0),
        ("moon", 2020, "empty eve", 31, -1, 0, 50.0),
        ("moon", 2020, "empty eve", 31, 1, 4, 60.0),
        ("moon", 2020, "trucks", 42, 1, 4, 60.0),
    ]
    schema = "holiday string, year int, segment string, vehicle_type int, day_order int, volume bigint, speed double"
    found = holiday_eve_comparison(spark.createDataFrame(rows, schema))
    eve, day = ("eve_hours", "eve_volume", "eve_speed"), ("holiday_hours", "holiday_volume", "holiday_speed")
    assert values(found, "segment", *eve, *day, "volume_ratio") == {
        ("both", 2, 40, 70.0, 3, 120, 60.0, 2.0),
        ("eve only", 1, 5, 90.0, 0, None, None, None),
        ("empty eve", 1, 0, 50.0, 1, 4, 60.0, None),
    }


def test_archive_coverage(spark):
    first, leap, before = dt.date(2020, 1, 1), dt.date(2020, 2, 29), dt.date(2019, 12, 31)
    manifest = spark.createDataFrame([(first,), (leap,), (before,)], "archive_date date")
    inventory = spark.createDataFrame(
        [(first, True), (first, False), (before, True), (None, False)], "archive_date date, readable boolean"
    )
    ingested = spark.createDataFrame([(first,)] * 3 + [(before,)], "archive_date date")
    found = archive_coverage(manifest, inventory, ingested)
    assert found.count() == 366
    some = found.where("listed + archives + readable + rows > 0")
    assert values(some, "date", "listed", "archives", "readable", "rows") == {(first, 1, 2, 1, 3), (leap, 1, 0, 0, 0)}


def test_reconcile_days(spark):
    alike = [("2020/03/07 08:00", *SOUTH, 31, 80.0, 2), ("2020/03/07 08:05", *SOUTH, 31, 80.0, 3)]
    archived = [
        *alike,
        ("2020/03/07 08:00", *SOUTH, 32, 70.0, None),
        ("2020/03/07 08:00", *NORTH, 31, 70.0, 4),
        ("2020/03/08 00:00", *SOUTH, 31, 80.0, 9),  # no readable archive of that day
    ]
    stored = [
        *alike,
        ("2020/03/07 08:10", *SOUTH, 31, 0.0, 8),  # no vehicle passed, so cleaning drops it
        ("2020/03/07 08:00", *SOUTH, 41, 60.0, 7),
        ("2020/03/07 08:00", *NORTH, 31, 70.0, 5),
    ]
    days = spark.createDataFrame([(dt.date(2020, 3, 7),)] * 2, "archive_date date")
    found = reconcile_days(spark.createDataFrame(archived, READING), spark.createDataFrame(stored, READING), days)
    counts = ("archive_rows", "table_rows", "archive_volume", "table_volume", "matches")
    assert values(found, "date", "segment", "vehicle_type", *counts) == {
        (dt.date(2020, 3, 7), "01F0005S-01F0017S", 31, 2, 2, 5, 5, True),
        (dt.date(2020, 3, 7), "01F0005S-01F0017S", 32, 1, 0, 0, 0, False),
        (dt.date(2020, 3, 7), "01F0005S-01F0017S", 41, 0, 1, 0, 7, False),
        (dt.date(2020, 3, 7), "01F0017N-01F0005N", 31, 1, 1, 4, 5, False),
    }
