"""Filling gaps in the readings from downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators.cleaning import remap_stations, with_valid_time
from tollway.operators.lookup import join_lookup
from tollway.sources.sinks import checkpoint_stage, new_run_dir

#: What tells an interval of a pair of gantries and a vehicle type from all others.
INTERVAL = ("reading_time", "start_station", "end_station", "vehicle_type")
VALUES = ("speed", "volume")
COLUMNS = (*INTERVAL, *VALUES, "year", "month", "source")


def timed_readings(rows: DataFrame) -> DataFrame:
    """Readings with their parsed time and current gantry numbers; rows without a valid time go, all else stays."""
    return remap_stations(with_valid_time(rows.select("time", "start_station", "end_station", "vehicle_type", "speed", "volume"))).select(
        *INTERVAL, *VALUES
    )


def _with_minute(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_minute``, the bit of their minute, and ``_hour``, their time without it; together they are the exact time."""
    return rows.withColumns(
        {
            "_hour": F.expr("reading_time - minute(reading_time) * INTERVAL '1' MINUTE"),
            "_minute": F.expr("shiftleft(1L, minute(reading_time))"),
        }
    )


def missing_readings(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """The rows of ``archived`` whose interval ``stored`` lacks, each once.

    Both hold ``INTERVAL`` and ``VALUES``. A stored row blocks an archived one whatever its speed or
    volume. Archived rows without gantries or vehicle type name no interval and stay out. Where an
    interval was archived with several values, each is kept.

    Of the stored rows, only those of archived days are compared. Their minutes are gathered as the bits
    of one number for each hour, so a row moves for each hour and not for each reading.
    """
    folder = new_run_dir(archived.sparkSession, "missing_readings")
    named = checkpoint_stage(archived.dropna(subset=list(INTERVAL)).select(*INTERVAL, *VALUES).distinct(), f"{folder}/archived")
    days = named.select(F.to_date("reading_time").alias("_day")).distinct()
    asked = join_lookup(stored.select(*INTERVAL, F.to_date("reading_time").alias("_day")), days, "_day", how="left_semi")
    hour = ("_hour", "start_station", "end_station", "vehicle_type")
    held = _with_minute(asked).groupBy(*hour).agg(F.bit_or("_minute").alias("_minutes")).alias("held")
    named = _with_minute(named).alias("named")
    same = [F.col(f"named.{c}") == F.col(f"held.{c}") for c in hour]
    there = F.col("_minutes").bitwiseAND(F.col("_minute")) != 0
    return named.join(held, [*same, there], "left_anti").select(*INTERVAL, *VALUES)


def from_source(rows: DataFrame, source: str) -> DataFrame:
    """``rows`` as part of the completed table: with the year and month of their time and where they are from."""
    parts = {"year": F.year("reading_time"), "month": F.month("reading_time"), "source": F.lit(source)}
    return rows.withColumns(parts).select(*COLUMNS)


def completed_readings(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """All of ``stored`` and what only ``archived`` has, with ``source`` ``readings`` or ``archive``."""
    return from_source(stored, "readings").unionByName(from_source(missing_readings(stored, archived), "archive"))
