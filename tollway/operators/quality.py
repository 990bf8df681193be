"""Audits of the raw readings: repeats, conflicts, late filing, gantries, pairs and defects.

These read the readings as they came (no cleaning unless stated). Most are
aggregations with a partial step before the shuffle. Those that look for repeated
rows or intervals would only fill memory with such a step, as few rows repeat; they
deal the rows out once, by time and gantries, so a hot gantry is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.functions import STATION_ALIASES, parse_reading_time, remap_station, segment_id, segment_status
from tollway.operators.cleaning import (
    _remap_sql,
    _time_sql,
    nan_sql,
    annotate_readings,
    compute_once,
    project_clean,
    with_valid_time,
)

READING_COLUMNS = ("time", "start_station", "end_station", "vehicle_type", "speed", "volume", "month")
SLOTS_PER_DAY = 288
#: Readings that one task compares with each other, few enough to stay in memory.
ROWS_PER_TASK = 500_000


def _together(rows: DataFrame, readings: DataFrame, *keys: str) -> DataFrame:
    """``rows`` of ``readings`` dealt out by ``keys``, over more tasks the more readings there are."""
    return rows.repartition(readings.count() // ROWS_PER_TASK + 1, *keys)


def _copies(readings: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, with its number of copies in the column ``name``."""
    rows = _together(readings, readings, "time", "start_station", "end_station")
    return rows.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Rows occurring more than once exactly (nulls and NaN match), with their number of copies."""
    return _copies(readings, "copies").filter(F.col("copies") > 1)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Intervals reported more than once for a segment and vehicle type with differing values.

    Cleaned as ``clean_readings`` except that missing speeds are kept. Rows are dealt
    out by interval once; that serves both the distinct ``(speed, volume)`` pairs and
    the count per interval.
    """
    annotated = annotate_readings(readings, keep=("vehicle_type", "speed", "volume"))
    kept = annotated.filter(F.col("_reason").isNull() | (F.col("_reason") == "missing_speed"))
    keys = ["reading_time", "segment", "vehicle_type"]
    rows = project_clean(kept).select(*keys, "speed", "volume")
    rows = _together(rows, readings, *keys)
    pairs = rows.groupBy(*keys, "speed", "volume").agg(F.count(F.lit(1)).alias("_c"))
    real_speed = F.when(~F.isnan("speed"), F.col("speed"))
    return (
        pairs.groupBy(*keys)
        .agg(
            F.sum("_c").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min(real_speed).alias("min_speed"),
            F.max(real_speed).alias("max_speed"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .filter(F.col("n_distinct") >= 2)
    )


def late_readings(readings: DataFrame, year: int = 2020) -> DataFrame:
    """Readings filed under a month other than their own time's month (or outside ``year``)."""
    t = compute_once(readings.withColumn("_t", parse_reading_time("time"))).filter(F.col("_t").isNotNull())
    t = t.withColumn("time_year", F.year("_t")).withColumn("time_month", F.month("_t"))
    return (
        t.filter((F.col("time_month") != F.col("month")) | (F.col("time_year") != year))
        .groupBy("month", "time_year", "time_month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("_t").alias("first_time"),
            F.max("_t").alias("last_time"),
        )
    )


def _char_at(text: F.Column, position: int) -> F.Column:
    return F.when(F.length(text) >= position, F.substring(text, position, 1))


def station_inventory(readings: DataFrame) -> DataFrame:
    """Every gantry ID in either column (as given) with road, kind, direction, counts and time span."""
    t = readings.select(
        "start_station", "end_station", parse_reading_time("time").alias("_t")
    )
    roles = t.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station").alias("station"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("end_station").alias("station"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("r"),
        "_t",
    ).select("r.station", "r.s", "r.e", "_t")
    st = F.col("station")
    return (
        roles.filter(st.isNotNull())
        .groupBy("station")
        .agg(
            F.sum("s").cast("bigint").alias("start_rows"),
            F.sum("e").cast("bigint").alias("end_rows"),
            F.min("_t").alias("first_time"),
            F.max("_t").alias("last_time"),
        )
        .select(
            "station",
            F.when(F.length(st) >= 2, F.substring(st, 1, 2)).alias("road"),
            _char_at(st, 3).alias("kind"),
            _char_at(st, 8).alias("direction"),
            "start_rows",
            "end_rows",
            "first_time",
            "last_time",
        )
    )


def segment_inventory(readings: DataFrame) -> DataFrame:
    """Every reported gantry pair (as given) with rows, validity after remapping and date span."""
    pairs = readings.filter(F.col("start_station").isNotNull() & F.col("end_station").isNotNull())
    t = pairs.select(
        "start_station",
        "end_station",
        F.to_date(parse_reading_time("time")).alias("_d"),
    )
    grouped = t.groupBy("start_station", "end_station").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date")
    )
    return grouped.select(
        "start_station",
        "end_station",
        "rows",
        segment_status(remap_station("start_station"), remap_station("end_station")).alias("status"),
        "first_date",
        "last_date",
    )


def alias_audit(readings: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rows still naming a renumbered gantry, per column and old ID, with their time span."""
    aliases = STATION_ALIASES if aliases is None else aliases
    olds = list(aliases)
    used = F.col("start_station").isin(olds) | F.col("end_station").isin(olds)
    t = readings.filter(used).select("start_station", "end_station", parse_reading_time("time").alias("_t"))
    uses = t.select(
        F.explode(
            F.array(
                F.struct(F.lit("start_station").alias("column"), F.col("start_station").alias("old_station")),
                F.struct(F.lit("end_station").alias("column"), F.col("end_station").alias("old_station")),
            )
        ).alias("u"),
        "_t",
    ).select("u.column", "u.old_station", "_t")
    mapping = F.create_map(*[x for kv in aliases.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (
        uses.filter(F.col("old_station").isin(olds))
        .groupBy("column", "old_station")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_t").alias("first_time"), F.max("_t").alias("last_time"))
        .select(
            "column",
            "old_station",
            mapping[F.col("old_station")].alias("new_station"),
            "rows",
            "first_time",
            "last_time",
        )
    )


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per folder month, independent counts of each defect in the raw readings.

    Rows are first collapsed to distinct rows with a copy count; every defect is
    a function of the row, so each count is a weighted sum over distinct rows and
    ``repeated`` is rows minus distinct rows.
    """
    distinct = _copies(readings, "_c")
    s = remap_station("start_station")
    e = remap_station("end_station")
    both = F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
    status = segment_status(s, e)
    speed = F.col("speed")
    flags = {
        "bad_time": parse_reading_time("time").isNull(),
        "null_station": ~both,
        "other_road": both & (status == "other_road"),
        "other_direction": both & (status == "other_direction"),
        "null_vehicle_type": F.col("vehicle_type").isNull(),
        "zero_speed": speed == 0,
        "null_speed": speed.isNull(),
        "nan_speed": F.isnan(speed),
        "negative_speed": (speed < 0) & ~F.isnan(speed),
        "null_volume": F.col("volume").isNull(),
    }
    aggs = [F.sum("_c").alias("rows")]
    aggs += [
        F.sum(F.when(cond, F.col("_c")).otherwise(0)).cast("bigint").alias(name)
        for name, cond in flags.items()
    ]
    aggs.append((F.sum("_c") - F.count(F.lit(1))).alias("repeated"))
    return distinct.groupBy("month").agg(*aggs)


def slot_completeness(readings: DataFrame) -> DataFrame:
    """Per segment and day, distinct five-minute intervals reported and how many of 288 are missing.

    Uses rows with a valid time and a same-road, same-direction pair after
    remapping; speeds and vehicle types are not checked.
    """
    annotated = annotate_readings(readings, keep=("vehicle_type", "speed"))
    ok = annotated.filter(
        F.col("_reason").isNull() | F.col("_reason").isin("null_vehicle_type", "missing_speed")
    )
    rt = F.col("_reading_time")
    slot = F.floor((F.hour(rt) * 60 + F.minute(rt)) / 5)
    slots = ok.select(
        segment_id("_start", "_end").alias("segment"), F.to_date(rt).alias("date"), slot.alias("_slot")
    ).distinct()
    return slots.groupBy("segment", "date").agg(F.count(F.lit(1)).cast("int").alias("intervals")).withColumn(
        "missing", (F.lit(SLOTS_PER_DAY) - F.col("intervals")).cast("int")
    )


def valid_time_rows(readings: DataFrame) -> DataFrame:
    """Rows with a valid time, with ``reading_time``, ``folder_month`` and the time's year and month."""
    t = with_valid_time(readings)
    return t.select(
        "reading_time",
        "start_station",
        "end_station",
        "vehicle_type",
        "speed",
        "volume",
        F.col("month").alias("folder_month"),
        F.year("reading_time").alias("year"),
        F.month("reading_time").alias("month"),
    )


def invalid_time_rows(readings: DataFrame) -> DataFrame:
    """Rows whose time is not valid, unchanged."""
    return readings.filter(parse_reading_time("time").isNull())


_RAW = f"""
SELECT *, {_time_sql('time')} AS rt, {_remap_sql('start_station')} AS s, {_remap_sql('end_station')} AS e
FROM readings
"""

DUPLICATE_READINGS_SQL = """
SELECT time, start_station, end_station, vehicle_type, speed, volume, month, count(*) AS copies
FROM readings GROUP BY ALL HAVING count(*) > 1
"""

LATE_READINGS_SQL = f"""
SELECT month, CAST(year(rt) AS INTEGER) AS time_year, CAST(month(rt) AS INTEGER) AS time_month,
       count(*) AS n_rows, min(rt) AS first_time, max(rt) AS last_time
FROM ({_RAW}) r WHERE rt IS NOT NULL AND (month(rt) <> month OR year(rt) <> 2020)
GROUP BY ALL
"""

STATION_INVENTORY_SQL = f"""
WITH roles AS (
  SELECT start_station AS station, 1 AS s, 0 AS e, rt FROM ({_RAW}) r
  UNION ALL SELECT end_station, 0, 1, rt FROM ({_RAW}) r
)
SELECT station,
       CASE WHEN length(station) >= 2 THEN substring(station, 1, 2) END AS road,
       CASE WHEN length(station) >= 3 THEN substring(station, 3, 1) END AS kind,
       CASE WHEN length(station) >= 8 THEN substring(station, 8, 1) END AS direction,
       CAST(sum(s) AS BIGINT) AS start_rows, CAST(sum(e) AS BIGINT) AS end_rows,
       min(rt) AS first_time, max(rt) AS last_time
FROM roles WHERE station IS NOT NULL GROUP BY station
"""

SEGMENT_INVENTORY_SQL = f"""
SELECT start_station, end_station, count(*) AS rows,
       CASE WHEN substring(any_value(s), 1, 2) <> substring(any_value(e), 1, 2) THEN 'other_road'
            WHEN substring(any_value(s), 8, 1) <> substring(any_value(e), 8, 1) THEN 'other_direction'
            ELSE 'valid' END AS status,
       min(CAST(rt AS DATE)) AS first_date, max(CAST(rt AS DATE)) AS last_date
FROM ({_RAW}) r WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
"""

ALIAS_AUDIT_SQL = f"""
WITH uses AS (
  SELECT 'start_station' AS "column", start_station AS old_station, rt FROM ({_RAW}) r
  UNION ALL SELECT 'end_station', end_station, rt FROM ({_RAW}) r
)
SELECT "column", old_station,
       CASE old_station WHEN '01F0509S' THEN '01F0511S' ELSE '01F0511N' END AS new_station,
       count(*) AS rows, min(rt) AS first_time, max(rt) AS last_time
FROM uses WHERE old_station IN ('01F0509S', '01F0509N') GROUP BY ALL
"""

READINGS_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({_RAW}) x),
flags AS (
  SELECT month,
    rt IS NULL AS bad_time,
    start_station IS NULL OR end_station IS NULL AS null_station,
    start_station IS NOT NULL AND end_station IS NOT NULL AND substring(s, 1, 2) <> substring(e, 1, 2) AS other_road,
    start_station IS NOT NULL AND end_station IS NOT NULL AND substring(s, 1, 2) = substring(e, 1, 2)
      AND substring(s, 8, 1) <> substring(e, 8, 1) AS other_direction,
    vehicle_type IS NULL AS null_vehicle_type,
    coalesce(speed = 0 AND NOT {nan_sql('speed')}, false) AS zero_speed,
    speed IS NULL AS null_speed,
    {nan_sql('speed')} AS nan_speed,
    coalesce(speed < 0 AND NOT {nan_sql('speed')}, false) AS negative_speed,
    volume IS NULL AS null_volume
  FROM r
), distincts AS (
  SELECT month, count(*) AS n FROM (SELECT DISTINCT * FROM readings) d GROUP BY month
)
SELECT f.month, count(*) AS rows,
  count(*) FILTER (WHERE bad_time) AS bad_time, count(*) FILTER (WHERE null_station) AS null_station,
  count(*) FILTER (WHERE other_road) AS other_road, count(*) FILTER (WHERE other_direction) AS other_direction,
  count(*) FILTER (WHERE null_vehicle_type) AS null_vehicle_type, count(*) FILTER (WHERE zero_speed) AS zero_speed,
  count(*) FILTER (WHERE null_speed) AS null_speed, count(*) FILTER (WHERE nan_speed) AS nan_speed,
  count(*) FILTER (WHERE negative_speed) AS negative_speed, count(*) FILTER (WHERE null_volume) AS null_volume,
  count(*) - any_value(d.n) AS repeated
FROM flags f JOIN distincts d ON f.month IS NOT DISTINCT FROM d.month
GROUP BY f.month
"""

SLOT_COMPLETENESS_SQL = f"""
SELECT segment, date, CAST(count(DISTINCT slot) AS INTEGER) AS intervals,
       CAST(288 - count(DISTINCT slot) AS INTEGER) AS missing
FROM (SELECT s || '-' || e AS segment, CAST(rt AS DATE) AS date,
             (hour(rt) * 60 + minute(rt)) // 5 AS slot
      FROM ({_RAW}) r
      WHERE rt IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL
        AND substring(s, 1, 2) = substring(e, 1, 2) AND substring(s, 8, 1) = substring(e, 8, 1)) x
GROUP BY segment, date
"""

PARTITION_READINGS_SQL = f"""
SELECT rt AS reading_time, start_station, end_station, vehicle_type, speed, volume,
       month AS folder_month, CAST(year(rt) AS INTEGER) AS year, CAST(month(rt) AS INTEGER) AS month
FROM ({_RAW}) r WHERE rt IS NOT NULL
"""

CONFLICTING_READINGS_SQL = f"""
WITH kept AS (
  SELECT rt AS reading_time, s || '-' || e AS segment, vehicle_type, speed, volume
  FROM ({_RAW}) r
  WHERE rt IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL
    AND substring(s, 1, 2) = substring(e, 1, 2) AND substring(s, 8, 1) = substring(e, 8, 1)
    AND vehicle_type IS NOT NULL
), pairs AS (
  SELECT reading_time, segment, vehicle_type, speed, volume, count(*) AS c FROM kept GROUP BY ALL
)
SELECT reading_time, segment, vehicle_type, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       min(speed) FILTER (WHERE NOT {nan_sql('speed')}) AS min_speed,
       max(speed) FILTER (WHERE NOT {nan_sql('speed')}) AS max_speed,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM pairs GROUP BY reading_time, segment, vehicle_type HAVING count(*) >= 2
"""
