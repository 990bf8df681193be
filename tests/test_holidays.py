"""Holiday readings, features and reports against the DuckDB oracle."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tollway.operators import holidays as h
from tollway.sources.tables import Tables
from tollway.plans import holiday


@pytest.fixture(params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_holiday_readings(spark, tables_dir):
    assert_matches_sql(holiday.holiday_readings(spark, tables_dir), tables_dir, h.HOLIDAY_READINGS_SQL)


def test_holiday_features(spark, tables_dir, tmp_out):
    df = holiday.holiday_features(spark, tables_dir, out_dir=tmp_out)
    assert_matches_sql(df, tables_dir, h.HOLIDAY_FEATURES_SQL)
    names = {f"holiday={r['holiday']}" for r in df.select("holiday").distinct().collect()}
    csv_parts = {p for p in os.listdir(f"{tmp_out}/features_csv") if p.startswith("holiday=")}
    assert csv_parts == names
    written = {p for p in os.listdir(f"{tmp_out}/features") if p.startswith("holiday=")}
    assert written == names


def test_holiday_features_abnormal(spark, tables_dir, tmp_out):
    df = holiday.holiday_features_abnormal(spark, tables_dir, out_dir=tmp_out)
    assert_matches_sql(df, tables_dir, h.HOLIDAY_FEATURES_ABNORMAL_SQL)
    assert df.filter(F.col("day_order") == -1).count() == 0


def test_stopped_holiday_run_resumes_and_finished_one_starts_afresh(spark, odd_dir, tmp_out, monkeypatch):
    t = Tables(spark, odd_dir)
    run = lambda readings: holiday.run_holiday_job(spark, readings, t.holiday_days, t.eve_readings, tmp_out).features.count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(holiday, "sort_features", stop)
        with pytest.raises(RuntimeError):
            run(t.readings)
    stage = glob.glob(f"{tmp_out}/stages/*/rollup/_SUCCESS")
    assert len(stage) == 1
    stamp = os.path.getmtime(stage[0])
    first = run(t.readings)
    assert glob.glob(f"{tmp_out}/stages/*/rollup/_SUCCESS") == stage and os.path.getmtime(stage[0]) == stamp
    assert 0 < run(t.readings.limit(0)) < first
    assert run(t.readings) == first


@pytest.mark.parametrize(
    "name,sql",
    [
        ("holiday_eve_comparison", h.HOLIDAY_EVE_COMPARISON_SQL),
        ("holiday_day_profile", h.HOLIDAY_DAY_PROFILE_SQL),
        ("holiday_uplift", h.HOLIDAY_UPLIFT_SQL),
    ],
)
def test_holiday_reports(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(holiday, name)(spark, tables_dir), tables_dir, sql)


def test_stored_readings_are_read_for_holidays_only(spark, tables_dir):
    got = holiday.stored_holiday_readings(spark, tables_dir)
    assert_matches_sql(got, tables_dir, f"SELECT * FROM ({h.HOLIDAY_READINGS_SQL}) r WHERE source = 'calendar'")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
