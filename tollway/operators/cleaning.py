"""Row-level cleaning of raw gantry-pair readings.

``annotate_readings`` computes the parsed time, the remapped gantries and the
first rule a row fails, and ``rejected_readings`` keeps the rows that fail one,
with their reason. ``clean_readings`` keeps the others. It needs no reason, so it
checks the cheap rules first and parses the time of what is left. Both are narrow
(map-only) transformations of the same rules, so together they account
for every input row exactly once and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway.functions import (
    direction_code,
    direction_letter,
    parse_reading_time,
    remap_station,
    road_of,
    segment_id,
)

# The cleaning rules in the order they are checked; a rejected row carries the first it fails.
REJECT_REASONS = (
    "bad_time",
    "null_station",
    "other_road",
    "other_direction",
    "null_vehicle_type",
    "missing_speed",
)

CLEAN_COLUMNS = (
    "reading_time",
    "date",
    "hour",
    "start_station",
    "end_station",
    "segment",
    "direction",
    "vehicle_type",
    "speed",
    "volume",
)


def missing_speed(speed: Column | str = "speed") -> Column:
    """Speed is null, NaN or 0; zero means no vehicle passed. Negative speeds are kept."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return s.isNull() | F.isnan(s) | (s == 0)


def compute_once(df: DataFrame) -> DataFrame:
    """Keep later filters on ``df``'s computed columns from being pushed below them.

    Catalyst pushes a filter through a projection by inlining the projected
    expressions, so a filter on a parsed column would parse every row twice.
    Passing each row through a one-element ``inline`` keeps the filter above.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def with_parsed_time(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its time text parsed as the column ``name``, once per row like ``compute_once``.

    Only the time goes through the one-element array; the other columns pass it by, which is cheaper.
    """
    return df.select("*", F.explode(F.array(parse_reading_time("time"))).alias(name))


def failed_rules(start: Column, end: Column) -> dict[str, Column]:
    """Whether a row with these gantries fails each rule but ``bad_time``, in the order they are checked."""
    return {
        "null_station": start.isNull() | end.isNull(),
        "other_road": road_of(start) != road_of(end),
        "other_direction": direction_letter(start) != direction_letter(end),
        "null_vehicle_type": F.col("vehicle_type").isNull(),
        "missing_speed": missing_speed("speed"),
    }


def annotate_readings(
    df: DataFrame, aliases: dict[str, str] | None = None, keep: tuple[str, ...] | None = None
) -> DataFrame:
    """Add ``_reading_time``, ``_start``, ``_end`` (remapped gantries) and ``_reason``.

    ``_reason`` is null for a row that passes every rule. ``keep`` names the
    input columns to carry along (all of them by default).

    The annotations are computed once per row (see ``compute_once``), so the
    time parser does not run again in a later filter on ``_reason``.
    """
    keep = tuple(df.columns) if keep is None else tuple(keep)
    start = remap_station("start_station", aliases)
    end = remap_station("end_station", aliases)
    computed = df.select(
        *keep,
        parse_reading_time("time").alias("_reading_time"),
        start.alias("_start"),
        end.alias("_end"),
    )
    reason = F.when(F.col("_reading_time").isNull(), F.lit("bad_time"))
    for name, failed in failed_rules(F.col("_start"), F.col("_end")).items():
        reason = reason.when(failed, F.lit(name))
    return compute_once(computed.withColumn("_reason", reason))


def project_clean(annotated: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned-reading columns of annotated rows (no filtering), plus the ``carry`` columns."""
    rt = F.col("_reading_time")
    return annotated.select(
        rt.alias("reading_time"),
        F.to_date(rt).alias("date"),
        F.hour(rt).alias("hour"),
        F.col("_start").alias("start_station"),
        F.col("_end").alias("end_station"),
        segment_id("_start", "_end").alias("segment"),
        direction_code("_start").alias("direction"),
        F.col("vehicle_type").cast("int").alias("vehicle_type"),
        F.col("speed").cast("double").alias("speed"),
        F.col("volume").cast("bigint").alias("volume"),
        *[F.col(c) for c in carry],
    )


def clean_readings(
    df: DataFrame, aliases: dict[str, str] | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Readings that pass every rule: valid time, both gantries, same road and direction
    after remapping renumbered gantries, a vehicle type and a speed that is not missing.

    Repeated rows stay repeated. ``carry`` names input columns to keep alongside.
    """
    keep = dict.fromkeys(("time", "vehicle_type", "speed", "volume", *carry))
    timed = with_parsed_time(_pass_other_rules(df, aliases, *keep), "_reading_time")
    return project_clean(timed.filter(F.col("_reading_time").isNotNull()), carry)


def clean_timed_readings(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """``clean_readings`` of rows that hold their parsed ``reading_time`` in place of its text."""
    timed = F.col("reading_time").alias("_reading_time")
    return project_clean(_pass_other_rules(df.dropna(subset=["reading_time"]), aliases, timed, "vehicle_type", "speed", "volume"))


def _pass_other_rules(df: DataFrame, aliases: dict[str, str] | None, *keep: Column | str) -> DataFrame:
    """``keep`` and the remapped gantries ``_start`` and ``_end`` of the rows that pass every rule but that of their time."""
    start, end = remap_station("start_station", aliases), remap_station("end_station", aliases)
    for failed in failed_rules(start, end).values():
        df = df.filter(~failed)
    return df.select(*keep, start.alias("_start"), end.alias("_end"))


def remap_stations(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Replace renumbered gantry IDs by their current ID in both station columns."""
    return df.withColumns(
        {
            "start_station": remap_station("start_station", aliases),
            "end_station": remap_station("end_station", aliases),
        }
    )


def keep_valid_segments(df: DataFrame) -> DataFrame:
    """Keep readings whose two (remapped) gantries share road and direction; drops null stations."""
    s, e = F.col("start_station"), F.col("end_station")
    return df.filter(
        s.isNotNull() & e.isNotNull() & (road_of(s) == road_of(e)) & (direction_letter(s) == direction_letter(e))
    )


def drop_missing_speed(df: DataFrame) -> DataFrame:
    """Drop readings whose speed is null, NaN or 0 (no vehicle passed); negative speeds stay."""
    return df.filter(~missing_speed("speed"))


def rejected_readings(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Readings that cleaning drops, unchanged, with ``reason``: the first rule they fail."""
    annotated = annotate_readings(df, aliases)
    return annotated.filter(F.col("_reason").isNotNull()).select(
        *[F.col(c) for c in df.columns], F.col("_reason").alias("reason")
    )


def with_valid_time(df: DataFrame) -> DataFrame:
    """Rows whose time text is valid, with ``reading_time``; nothing else is checked."""
    return with_parsed_time(df, "reading_time").filter(F.col("reading_time").isNotNull())


# ---------------------------------------------------------------------------
# The same rules as DuckDB SQL, which the tests compare the Spark results with.
# ---------------------------------------------------------------------------

_TIME_PATTERN_SQL = r"'^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?$'"


def _time_sql(column: str) -> str:
    """DuckDB expression parsing a reading's time text like ``parse_reading_time``."""
    t = f"trim({column})"

    def g(i: int) -> str:
        return f"TRY_CAST(nullif(regexp_extract({t}, {_TIME_PATTERN_SQL}, {i}), '') AS INTEGER)"

    sec = f"coalesce({g(6)}, 0)"
    valid_date = (
        f"try_strptime(printf('%04d-%02d-%02d', {g(1)}, {g(2)}, {g(3)}), '%Y-%m-%d') IS NOT NULL"
    )
    return (
        f"CASE WHEN regexp_full_match(coalesce({t}, ''), {_TIME_PATTERN_SQL}) "
        f"AND {g(4)} < 24 AND {g(5)} < 60 AND {sec} < 60 AND {valid_date} "
        f"THEN make_timestamp({g(1)}, {g(2)}, {g(3)}, {g(4)}, {g(5)}, CAST({sec} AS DOUBLE)) END"
    )


def nan_sql(column: str) -> str:
    """DuckDB test for NaN through the value's text, which DuckDB evaluates the same in every clause."""
    return f"coalesce(lower(CAST({column} AS VARCHAR)) = 'nan', false)"


def _remap_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} = '01F0509S' THEN '01F0511S' "
        f"WHEN {column} = '01F0509N' THEN '01F0511N' ELSE {column} END"
    )


def annotated_sql(source: str, extra_columns: str = "") -> str:
    """DuckDB query adding ``rt``, ``s``, ``e`` and ``reason`` to every row of ``source``."""
    return f"""
SELECT *,
  CASE
    WHEN rt IS NULL THEN 'bad_time'
    WHEN s IS NULL OR e IS NULL THEN 'null_station'
    WHEN substring(s, 1, 2) <> substring(e, 1, 2) THEN 'other_road'
    WHEN substring(s, 8, 1) <> substring(e, 8, 1) THEN 'other_direction'
    WHEN vehicle_type IS NULL THEN 'null_vehicle_type'
    WHEN speed IS NULL OR {nan_sql('speed')} OR speed = 0 THEN 'missing_speed'
  END AS reason
FROM (
  SELECT *, {_time_sql('time')} AS rt,
         {_remap_sql('start_station')} AS s, {_remap_sql('end_station')} AS e
  FROM {source}
) annotated_rows
"""


def clean_sql(source: str = "readings", extra: str = "") -> str:
    """DuckDB query of the cleaned rows of ``source``; ``extra`` lists more columns to carry."""
    carry = f", {extra}" if extra else ""
    return f"""
SELECT rt AS reading_time, CAST(rt AS DATE) AS date, CAST(hour(rt) AS INTEGER) AS hour,
       s AS start_station, e AS end_station, s || '-' || e AS segment,
       CASE WHEN s LIKE '%S' THEN 0 ELSE 1 END AS direction,
       vehicle_type, speed, volume{carry}
FROM ({annotated_sql(source)}) a
WHERE reason IS NULL
"""


CLEAN_READINGS_SQL = clean_sql("readings")

REJECTED_READINGS_SQL = f"""
SELECT time, start_station, end_station, vehicle_type, speed, volume, month, reason
FROM ({annotated_sql('readings')}) a
WHERE reason IS NOT NULL
"""
