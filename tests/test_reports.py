"""Traffic reports and readings audits against the DuckDB oracle, plus law checks for approximations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck
from tollway.operators import analytics, quality
from tollway.operators.cleaning import CLEAN_READINGS_SQL
from tollway.plans import reports


@pytest.fixture(params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


ORACLE_CASES = [
    ("segment_hour_profile", analytics.SEGMENT_HOUR_PROFILE_SQL),
    ("monthly_road_volume", analytics.MONTHLY_ROAD_VOLUME_SQL),
    ("congested_hours", analytics.CONGESTED_HOURS_SQL),
    ("top_congested_segments", analytics.TOP_CONGESTED_SEGMENTS_SQL),
    ("peak_hours", analytics.PEAK_HOURS_SQL),
    ("vehicle_mix", analytics.VEHICLE_MIX_SQL),
    ("network_hourly_volume", analytics.NETWORK_HOURLY_VOLUME_SQL),
    ("segment_speed_percentiles", analytics.SEGMENT_SPEED_PERCENTILES_SQL),
    ("day_type_speed", analytics.DAY_TYPE_SPEED_SQL),
    ("segment_speed_classes", analytics.SEGMENT_SPEED_CLASSES_SQL),
    ("duplicate_readings", quality.DUPLICATE_READINGS_SQL),
    ("conflicting_readings", quality.CONFLICTING_READINGS_SQL),
    ("late_readings", quality.LATE_READINGS_SQL),
    ("station_inventory", quality.STATION_INVENTORY_SQL),
    ("segment_inventory", quality.SEGMENT_INVENTORY_SQL),
    ("alias_audit", quality.ALIAS_AUDIT_SQL),
    ("readings_quality_report", quality.READINGS_QUALITY_REPORT_SQL),
    ("slot_completeness", quality.SLOT_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_report_matches_oracle(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(reports, name)(spark, tables_dir), tables_dir, sql)


def test_partition_readings(spark, odd_dir, tmp_out):
    df = reports.partition_readings(spark, odd_dir, out_dir=tmp_out)
    assert_matches_sql(df, odd_dir, quality.PARTITION_READINGS_SQL)
    quarantined = spark.read.parquet(f"{tmp_out}/quarantine").count()
    total = spark.read.parquet(f"{odd_dir}/readings.parquet").count()
    assert df.count() + quarantined == total
    assert {p.split("=")[0] for p in __import__("os").listdir(f"{tmp_out}/readings") if "=" in p} == {"year"}


def _exact_ranks(con):
    """Per segment-month, the sorted car speeds (brute force)."""
    rows = con.execute(
        f"SELECT segment, CAST(year(date) AS INT), CAST(month(date) AS INT), list(speed ORDER BY speed) "
        f"FROM ({CLEAN_READINGS_SQL}) c WHERE vehicle_type = 31 GROUP BY ALL"
    ).fetchall()
    return {(r[0], r[1], r[2]): r[3] for r in rows}


def test_approx_speed_quantiles_within_rank_error(spark, odd_dir):
    got = reports.approx_speed_quantiles(spark, odd_dir).collect()
    exact = _exact_ranks(duck(odd_dir))
    assert len(got) == len(exact)
    for r in got:
        speeds = exact[(r["segment"], r["year"], r["month"])]
        n = len(speeds)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for p, value in ((50, r["p50"]), (85, r["p85"])):
            k = math.ceil(p * n / 100)
            ranks = [i + 1 for i, s in enumerate(speeds) if s == value]
            assert ranks, "approximate percentile is not an observed speed"
            assert min(abs(i - k) for i in ranks) <= slack


def test_approx_active_stations_within_five_percent(spark, odd_dir):
    got = {r["date"]: r["stations"] for r in reports.approx_active_stations(spark, odd_dir).collect()}
    con = duck(odd_dir)
    exact = dict(
        con.execute(
            f"SELECT date, count(DISTINCT st) FROM (SELECT date, unnest([start_station, end_station]) AS st "
            f"FROM ({CLEAN_READINGS_SQL}) c) x GROUP BY date"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= math.ceil(0.05 * n)


def test_top_congested_keeps_ten_per_month(spark, odd_dir):
    df = reports.top_congested_segments(spark, odd_dir)
    per_month = df.groupBy("year", "month").agg(F.max("rank").alias("m"), F.count("*").alias("c")).collect()
    assert all(r["m"] == r["c"] <= 10 for r in per_month)
