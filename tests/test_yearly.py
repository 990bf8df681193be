"""Cleaning, roll-ups, dictionary, calendars and whole-year features against the DuckDB oracle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tollway.operators.calendars import (
    CALENDAR_CONFLICTS_SQL,
    CALENDAR_DAYS_SQL,
    DATE_DAY_TYPES_SQL,
)
from tollway.operators.cleaning import CLEAN_READINGS_SQL, REJECTED_READINGS_SQL
from tollway.operators.encoding import SEGMENT_CODES_SQL
from tollway.operators.features import YEARLY_FEATURES_SQL
from tollway.operators.rollup import (
    DAILY_SEGMENT_VOLUME_SQL,
    HOURLY_ROLLUP_SQL,
    WEIGHTED_HOURLY_SPEED_SQL,
)
from tollway.plans import yearly


@pytest.fixture(params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_readings(spark, tables_dir):
    assert_matches_sql(yearly.clean_readings(spark, tables_dir), tables_dir, CLEAN_READINGS_SQL)


def test_rejected_readings(spark, tables_dir):
    assert_matches_sql(yearly.rejected_readings(spark, tables_dir), tables_dir, REJECTED_READINGS_SQL)


def test_clean_and_rejected_account_for_every_row(spark, odd_dir):
    from tollway.sources.tables import Tables

    n = Tables(spark, odd_dir).readings.count()
    assert yearly.clean_readings(spark, odd_dir).count() + yearly.rejected_readings(spark, odd_dir).count() == n


def test_hourly_rollup(spark, tables_dir):
    assert_matches_sql(yearly.hourly_rollup(spark, tables_dir), tables_dir, HOURLY_ROLLUP_SQL)


def test_hourly_rollup_preserves_volume(spark, odd_dir):
    clean = yearly.clean_readings(spark, odd_dir)
    hourly = yearly.hourly_rollup(spark, odd_dir)
    want = clean.agg(F.coalesce(F.sum("volume"), F.lit(0))).first()[0]
    assert hourly.agg(F.sum("volume")).first()[0] == want


def test_weighted_hourly_speed(spark, tables_dir):
    assert_matches_sql(yearly.weighted_hourly_speed(spark, tables_dir), tables_dir, WEIGHTED_HOURLY_SPEED_SQL)


def test_daily_segment_volume(spark, tables_dir):
    assert_matches_sql(yearly.daily_segment_volume(spark, tables_dir), tables_dir, DAILY_SEGMENT_VOLUME_SQL)


def test_segment_codes(spark, tables_dir):
    assert_matches_sql(yearly.segment_codes(spark, tables_dir), tables_dir, SEGMENT_CODES_SQL)


def test_segment_codes_ignore_partitioning(spark, odd_dir):
    from tollway.operators.cleaning import clean_readings
    from tollway.operators.encoding import ordered_index, segment_dictionary
    from tollway.sources.tables import Tables

    clean = clean_readings(Tables(spark, odd_dir).readings)
    a = {r["segment"]: r["segment_code"] for r in segment_dictionary(clean).collect()}
    b = {
        r["segment"]: r["segment_code"]
        for r in ordered_index(clean.repartition(3).select("segment"), "segment", "segment_code", 5).collect()
    }
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    assert [s for s, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_yearly_features(spark, tables_dir, tmp_out):
    df = yearly.yearly_features(spark, tables_dir, out_dir=tmp_out)
    assert_matches_sql(df, tables_dir, YEARLY_FEATURES_SQL)


def test_yearly_job_writes_sorted_parquet_and_csv(spark, odd_dir, tmp_out):
    import glob

    import pyarrow.parquet as pq

    from tollway.sources.tables import Tables

    t = Tables(spark, odd_dir)
    run = yearly.run_yearly_job(spark, t.readings, t.day_types, tmp_out)
    csv = spark.read.option("header", True).csv(f"{tmp_out}/features_csv")
    assert csv.columns == list(run.features.columns)
    assert csv.count() == run.features.count()
    keys = []
    for part in sorted(glob.glob(f"{tmp_out}/features/part-*.parquet")):
        table = pq.read_table(part, columns=["date", "segment_code", "hour", "vehicle_type"])
        keys.extend(zip(*[table.column(c).to_pylist() for c in table.column_names]))
    assert keys == sorted(keys)
    shapes = {r["stage"]: (r["n_rows"], r["n_columns"]) for r in run.shapes.collect()}
    stages = ("readings", "day_types", "clean_readings", "hourly_rollup", "yearly_features")
    assert [shapes[s][1] for s in stages] == [7, 3, 10, 7, 12]
    assert shapes["yearly_features"][0] == run.features.count()


def test_missing_column_is_named(spark, odd_dir, tmp_out):
    from tollway.sources.tables import MissingColumnsError, Tables

    t = Tables(spark, odd_dir)
    with pytest.raises(MissingColumnsError, match="speed"):
        yearly.run_yearly_job(spark, t.readings.drop("speed"), t.day_types, tmp_out)


def test_date_day_types(spark, tables_dir):
    assert_matches_sql(yearly.date_day_types(spark, tables_dir), tables_dir, DATE_DAY_TYPES_SQL)


def test_calendar_days(spark, tables_dir):
    assert_matches_sql(yearly.calendar_days(spark, tables_dir), tables_dir, CALENDAR_DAYS_SQL)


def test_calendar_conflicts(spark, tables_dir):
    assert_matches_sql(yearly.calendar_conflicts(spark, tables_dir), tables_dir, CALENDAR_CONFLICTS_SQL)


def test_yearly_job_replaces_earlier_output(spark, small_dir, tmp_out):
    from tollway.sources.tables import Tables

    t = Tables(spark, small_dir)
    first = yearly.run_yearly_job(spark, t.readings, t.day_types, tmp_out).features.count()
    second = yearly.run_yearly_job(spark, t.readings, t.day_types, tmp_out).features.count()
    assert first == second
    assert spark.read.option("header", True).csv(f"{tmp_out}/features_csv").count() == first


def test_feature_preview_is_first_rows_in_order(spark, small_dir):
    preview = yearly.feature_preview(spark, small_dir).collect()
    full = sorted(
        (tuple(r) for r in yearly.yearly_features_frame(spark, small_dir).collect()),
        key=lambda r: (r[0], r[10], r[1], r[4]),
    )
    assert len(preview) == 5
    assert [(r[0], r[10], r[1], r[4]) for r in preview] == [(r[0], r[10], r[1], r[4]) for r in full[:5]]
