"""Refreshed features against features built anew from the completed readings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tollway.operators import backfill
from tollway.plans import ingest, refresh, yearly
from tollway.sources.tables import Tables


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshed_features_equal_new_ones(spark, data_root, folder, tmp_out):
    tables = f"{data_root}/{folder}"
    t = Tables(spark, tables)
    got = refresh.refresh_yearly_features(spark, tables, out_dir=tmp_out).cache()
    completed = ingest.backfill_readings(spark, tables).withColumn("time", F.date_format("reading_time", "yyyy/MM/dd HH:mm:ss")).cache()
    want = yearly.run_yearly_job(spark, completed, t.day_types, f"{tmp_out}/anew").features
    plain = lambda df: df.selectExpr("* EXCEPT (speed, segment_code, added_rows)", "round(speed, 8) AS speed")
    fresh = plain(want.withColumn("added_rows", F.lit(0)))
    assert plain(got).exceptAll(fresh).count() == 0 and fresh.exceptAll(plain(got)).count() == 0

    # Known segments keep their codes, new ones follow in order.
    before = {r["segment"]: r["segment_code"] for r in yearly.segment_codes(spark, tables).collect()}
    after = {r["segment"]: r["segment_code"] for r in got.select("segment", "segment_code").distinct().collect()}
    new = sorted(set(after) - set(before))
    assert after == before | {s: len(before) + i for i, s in enumerate(new)}
    clean = yearly._clean_readings(completed.filter("source = 'archive'"))
    assert got.dropDuplicates(["date", "hour", "segment", "vehicle_type"]).agg(F.sum("added_rows")).first()[0] == clean.count() > 0

    # A second refresh with the same archives rewrites the same dates alike and leaves the others alone.
    kept = got.collect()
    stored = files(f"{tmp_out}/features")
    archived = backfill.timed_readings(ingest.ingest_archives(spark, tables))
    refresh.refresh_features(spark, backfill.missing_readings(backfill.timed_readings(t.readings), archived), t.day_types, tmp_out)
    assert sorted(refresh.stored_features(spark, tmp_out).collect()) == sorted(kept)
    days = {str(r["date"]) for r in got.filter("added_rows > 0").select("date").distinct().collect()}
    assert {f.split("date=")[1][:10] for f in stored - files(f"{tmp_out}/features")} == days
