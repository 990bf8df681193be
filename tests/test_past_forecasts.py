"""Forecasts held against the past: they know nothing of the hours they speak of, and beat simple guesses."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tollway.model import backtest
from tollway.operators import next_hour as nh
from tollway.plans import forecasts, training

HOURS = "date date, hour int, segment string, vehicle_type int, speed double"
DAY = dt.date(2020, 3, 2)


def car_hours(spark, rows):
    days = spark.createDataFrame([], "date_start int, day_type int")
    return nh.car_hours(spark.createDataFrame(rows, HOURS), days)


def test_next_hour_beats_the_last_speed(spark, small_dir, tmp_out):
    got = forecasts.next_hour_speeds(spark, small_dir, out_dir=tmp_out).cache()
    hours = spark.read.parquet(f"{tmp_out}/car_hours")
    dates = sorted(r["date"] for r in hours.select("date").distinct().collect())
    latest = dates[len(dates) - len(dates) // 10 :]
    assert got.count() == hours.filter(F.col("date").isin(latest)).count() > 0
    assert got.filter("predicted_speed IS NULL OR isnan(predicted_speed)").isEmpty()

    # The last speed, found in plain Python.
    last, want = {}, {}
    for r in sorted(hours.collect(), key=lambda r: r["at"]):
        want[r["date"], r["hour"], r["segment"]] = last.get(r["segment"])
        last[r["segment"]] = r["speed"]
    assert all(r["last_speed"] == want[r["date"], r["hour"], r["segment"]] for r in got.collect())
    errors = got.filter("last_speed IS NOT NULL").selectExpr("avg(abs(speed - predicted_speed))", "avg(abs(speed - last_speed))").first()
    assert errors[0] < errors[1]


def test_later_speeds_change_no_earlier_features(spark):
    segments = ["01F0001N-01F0002N", "01F0002N-01F0003N", "01F0003N-01F0004N"]
    rows = [(DAY + dt.timedelta(d), h, s, 31, 60.0 + 7 * d + 3 * h + i) for d in range(4) for h in (0, 1, 22, 23) for i, s in enumerate(segments)]
    now = (DAY + dt.timedelta(3), 0)
    changed = [(*r[:4], 5.0 if r[:2] >= now else r[4]) for r in rows]

    def known(rows):
        found = nh.recent_departures(nh.expected_speeds(car_hours(spark, rows))).drop("speed").collect()
        return {(r["date"], r["hour"], r["segment"]): r for r in found if (r["date"], r["hour"]) <= now}

    before = known(rows)
    assert before == known(changed)
    # Over midnight, the middle segment sees the one before it, the one behind it and the road.
    middle = before[(*now, segments[1])]
    assert len(before) == 39 and all(middle[c] != 0 for c in nh.DEPARTURES)


def test_few_dates_give_no_forecast(spark):
    rows = [(DAY + dt.timedelta(d), 5, "01F0001N-01F0002N", 31, 80.0) for d in range(9)]
    assert nh.first_forecast_date(car_hours(spark, rows)) is None
    assert nh.first_forecast_date(car_hours(spark, [*rows, (DAY + dt.timedelta(30), 5, "x", 31, 80.0)])) == DAY + dt.timedelta(30)
    assert nh.first_forecast_date(car_hours(spark, [])) is None


def usual_hits(rows):
    """By month: rows to learn from, rows, and those of the usual class, in plain Python."""
    found = {}
    for month in sorted({(r["date"].year, r["date"].month) for r in rows})[1:]:
        earlier = [r for r in rows if (r["date"].year, r["date"].month) < month]
        overall, here = Counter(r["speed_class"] for r in earlier), {}
        for r in earlier:
            here.setdefault((r["segment"], r["hour"], r["day_type"]), Counter())[r["speed_class"]] += 1
        now = [r for r in rows if (r["date"].year, r["date"].month) == month]
        hits = 0
        for r in now:
            seen = here.get((r["segment"], r["hour"], r["day_type"]), overall)
            hits += r["speed_class"] == max(range(3), key=lambda c: (seen[c], -c))
        found[month] = len(earlier), len(now), hits
    return found


def test_months_are_forecast_from_earlier_ones(spark, small_dir, tmp_out):
    got = forecasts.backtest_speed_classes(spark, small_dir, out_dir=tmp_out).collect()
    rows = training.training_frame(spark, small_dir).select("date", "segment", "hour", "day_type", "speed_class").collect()
    assert {(r["year"], r["month"]): (r["n_train"], r["n_rows"], r["n_usual"]) for r in got} == usual_hits(rows)
    predicted = {(r["year"], r["month"]) for r in got}
    classes = Counter(r["speed_class"] for r in rows if (r["date"].year, r["date"].month) in predicted)
    assert sum(r["n_correct"] for r in got) > max(classes.values())


def test_later_months_change_no_earlier_forecast(spark, small_dir):
    rows = training.training_frame(spark, small_dir)
    counts = backtest.class_counts(rows).cache()
    whole = {(r["year"], r["month"]): r for r in backtest.month_by_month(counts).collect()}
    part = backtest.month_by_month(counts.filter("period <= 202004")).collect()
    assert len(part) > 1 and all(whole[r["year"], r["month"]] == r for r in part)
    assert backtest.month_by_month(counts.filter("false")).collect() == []
