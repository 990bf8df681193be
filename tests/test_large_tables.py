"""Jobs over all readings keep a task's rows few and each row's work small."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tollway.functions import parse_reading_time
from tollway.operators import backfill, forecast, quality
from tollway.operators.cleaning import clean_readings, clean_timed_readings
from tollway.plans import ingest
from tollway.sources.archives import newest_content
from tollway.sources.sinks import write_table
from tollway.sources.tables import READINGS


@pytest.fixture()
def readings(spark):
    """Made-up readings: 40 intervals, of which one is there twice and one has two speeds."""
    row = ("2020/01/05 10:{:02}", "01F0005S", "01F0017S", 31, 90.0, 7, 1)
    rows = [(row[0].format(i), *row[1:]) for i in range(40)]
    return spark.createDataFrame([*rows, rows[0], (*rows[1][:4], 45.0, 7, 1)], READINGS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_counted_in_small_parts(readings, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 4)
    found = quality.duplicate_readings(readings)
    assert [(r["time"], r["copies"]) for r in found.collect()] == [("2020/01/05 10:00", 2)]
    assert found.rdd.getNumPartitions() == 11


def test_quality_report_counts_repeats_in_small_parts(readings, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 4)
    report = quality.readings_quality_report(readings)
    assert [(r["rows"], r["repeated"]) for r in report.collect()] == [(42, 1)]
    assert ", 11), REPARTITION_BY_NUM" in _plan(report)


def test_conflicts_move_rows_once(readings, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 4)
    found = quality.conflicting_readings(readings)
    assert [(r["n_rows"], r["n_distinct"], r["min_speed"], r["max_speed"]) for r in found.collect()] == [(2, 2, 45.0, 90.0)]
    assert _plan(quality.conflicting_readings(readings)).count("Exchange") == 1


def test_times_are_parsed_without_a_look_at_every_character(readings):
    parsed = readings.select(parse_reading_time("time").alias("t"))
    assert parsed.filter("t IS NULL").count() == 0
    assert "translate(" not in _plan(parsed)


def test_partitions_are_written_side_by_side(spark, readings, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def spy(writer, path):
        seen.append(int(spark.conf.get(setting)))
        write(writer, path)

    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    write_table(readings, str(tmp_path / "table"), ["month", "volume"])
    assert seen[0] > 1
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(str(tmp_path / "table")).count() == 42


def test_times_are_parsed_after_the_cheap_rules(readings):
    plan = _plan(clean_readings(readings))
    assert "inline(" not in plan
    # A plan prints its first steps last.
    assert plan.index("explode(array(") < plan.index("isnotnull(speed")


def test_more_archives_take_more_tasks(spark, tmp_path, monkeypatch):
    archives = spark.createDataFrame([(f"day-{i}", b"") for i in range(50)], "path string, content binary")
    assert newest_content(archives).rdd.getNumPartitions() == 50
    written = []
    monkeypatch.setattr(ingest, "write_partitions", lambda df, path, keys: written.append(df.rdd.getNumPartitions()))
    monkeypatch.setattr(ingest, "new_run_dir", lambda spark, job: str(tmp_path / job))
    ids = archives.selectExpr("path AS archive_id")
    ingest.replace_archives(spark, ids, ids, str(tmp_path / "table"), ["archive_id"])
    assert written == [50]


def test_minutes_of_an_hour_are_compared_together(readings):
    # Made-up archive: a known interval, one half a minute later, one of the next hour and one of another day.
    timed = backfill.timed_readings(readings)
    later = "reading_time + INTERVAL '{}' {} AS reading_time"
    known = timed.filter("minute(reading_time) = 3")
    others = [known.selectExpr(later.format(*by), *known.columns[1:]) for by in ((30, "SECOND"), (1, "HOUR"), (1, "DAY"))]
    archived = known
    for other in others:
        archived = archived.unionByName(other)
    found = backfill.missing_readings(timed, archived)
    assert sorted(str(r["reading_time"])[8:] for r in found.collect()) == ["05 10:03:30", "05 11:03:00", "06 10:03:00"]
    assert "partial_bit_or(" in _plan(found)


def test_archives_are_compared_with_the_stored_copy(spark, small_dir, tmp_path, monkeypatch):
    compared, missing = [], backfill.missing_readings
    monkeypatch.setattr(backfill, "missing_readings", lambda stored, archived: compared.append(stored) or missing(stored, archived))
    ingest.backfill_readings(spark, small_dir, str(tmp_path / "out"))
    assert "rlike" not in _plan(compared[0]).lower()


def test_parsed_times_are_not_parsed_again(readings):
    cleaned = clean_timed_readings(backfill.timed_readings(readings))
    assert sorted(cleaned.collect()) == sorted(clean_readings(readings).collect())
    assert _plan(cleaned).count("explode(array(") == _plan(clean_readings(readings)).count("explode(array(")


def test_hours_to_come_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(forecast, "HOURS_PER_TASK", 2_000)
    segments = spark.createDataFrame([("01F0005S-01F0017S", 0)], "segment string, climb int").coalesce(1)
    days = spark.sql("SELECT explode(sequence(DATE'2021-01-01', DATE'2021-12-31')) AS date, 0 AS day_type")
    hours = forecast.year_ahead(segments, days, 2021)
    assert hours.rdd.getNumPartitions() == 5
    assert hours.count() == 365 * 24
