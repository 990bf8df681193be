"""Holiday readings and hourly holiday features.

Readings of the selected holidays come from a broadcast join of the cleaned
readings to the (fixed-size) holiday calendar, which also drops every reading
of a non-holiday date before anything is shuffled. The days before each
holiday come from separate extracts, tagged with the holiday they precede and
day order -1, and are appended by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.functions import weekday_of, yyyymmdd_to_date
from tollway.operators.calendars import SELECTED_HOLIDAYS, _date_sql
from tollway.operators.cleaning import clean_readings, clean_sql
from tollway.operators.encoding import encode_segments, segment_dictionary
from tollway.operators.lookup import join_lookup
from tollway.operators.rollup import total_volume
from tollway.sources.sinks import checkpoint_stage

# Eve extracts name the holiday they precede; the calendar's name for each.
EVE_HOLIDAYS = {
    "NewYear": "New Year",
    "Lunar": "Lunar New Year",
    "Dragon": "dragon",
    "Moon": "moon",
    "Nation": "national",
}
EVE_ORDER = -1

CLEAN_PART = ("reading_time", "date", "hour", "segment", "direction", "vehicle_type", "speed", "volume")

HOLIDAY_READING_COLUMNS = ("source", "holiday", "day_order", "year") + CLEAN_PART

HOLIDAY_KEYS = ("date", "hour", "segment", "direction", "vehicle_type", "holiday", "day_order", "year")

HOLIDAY_FEATURE_COLUMNS = (
    "date",
    "hour",
    "segment",
    "direction",
    "vehicle_type",
    "volume",
    "speed",
    "year",
    "month",
    "weekday",
    "segment_code",
    "holiday",
    "day_order",
)


def select_holidays(holiday_days: DataFrame, names=SELECTED_HOLIDAYS) -> DataFrame:
    """``(date, holiday, day_order, abnormal)`` of the calendar rows of the named holidays."""
    return (
        holiday_days.filter(F.col("holiday").isin(list(names)))
        .select(
            yyyymmdd_to_date("date_start").alias("date"),
            "holiday",
            F.col("day_order").cast("int").alias("day_order"),
            F.col("abnormal").cast("int").alias("abnormal"),
        )
        .filter(F.col("date").isNotNull())
    )


def calendar_holiday_readings(clean: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """Cleaned readings of holiday dates, one row per matching calendar row."""
    calendar = select_holidays(holiday_days)
    joined = join_lookup(clean, calendar, "date", how="inner")
    return joined.select(
        F.lit("calendar").alias("source"),
        "holiday",
        "day_order",
        F.year("date").alias("year"),
        *CLEAN_PART,
        "abnormal",
    )


def eve_holiday_readings(eve_readings: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Cleaned eve readings tagged with the holiday they precede and day order -1.

    Rows of an unknown extract are dropped. Eves carry no abnormal flag.
    """
    names = EVE_HOLIDAYS if names is None else names
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    tagged = eve_readings.withColumn("holiday", mapping[F.col("prior_to")]).filter(
        F.col("holiday").isNotNull()
    )
    clean = clean_readings(tagged, carry=("holiday",))
    return clean.select(
        F.lit("eve").alias("source"),
        "holiday",
        F.lit(EVE_ORDER).alias("day_order"),
        F.year("date").alias("year"),
        *CLEAN_PART,
        F.lit(None).cast("int").alias("abnormal"),
    )


def readings_of_holidays(readings: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """The raw readings whose time text begins with a holiday's date, told before any time is parsed.

    Month and day may be written with one or two digits, so each date has up to four spellings.
    """
    spellings = F.array(*(F.date_format("date", f"yyyy/{month}/{day}") for month in ("MM", "M") for day in ("dd", "d")))
    texts = select_holidays(holiday_days).select(F.explode(F.array_distinct(spellings)).alias("_day")).distinct()
    dated = readings.withColumn("_day", F.substring_index(F.trim("time"), " ", 1))
    return join_lookup(dated, texts, "_day", how="left_semi").drop("_day")


def holiday_readings(readings: DataFrame, holiday_days: DataFrame, eve_readings: DataFrame) -> DataFrame:
    """Cleaned readings of the selected holidays and their eves, with ``abnormal`` from the calendar."""
    calendar_part = calendar_holiday_readings(clean_readings(readings_of_holidays(readings, holiday_days)), holiday_days)
    return calendar_part.unionByName(eve_holiday_readings(eve_readings), allowMissingColumns=True)


def holiday_rollup(tagged: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Volume and mean speed per hour, segment, vehicle type, holiday, day order and year.

    Groups with a null key are dropped, so grouping also by ``abnormal`` loses
    every eve row and every holiday row whose listing has no flag.
    """
    keys = list(HOLIDAY_KEYS) + list(extra_keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return tagged.filter(not_null).groupBy(*keys).agg(
        total_volume().alias("volume"), F.avg("speed").alias("speed")
    )


def store_by_date(clean: DataFrame, path: str) -> DataFrame:
    """Store cleaned readings in a folder per date and read them back.

    A join of the stored table with a calendar reads only the dates that the calendar selects.
    """
    return checkpoint_stage(clean.repartition("date"), path, partition_by=("date",))


def holiday_features(rolled: DataFrame, dictionary: DataFrame | None = None, extra_keys=()) -> DataFrame:
    """Add month, weekday and segment code (of this output's segments) to the holiday roll-up."""
    dictionary = segment_dictionary(rolled) if dictionary is None else dictionary
    coded = encode_segments(rolled, dictionary)
    return coded.select(
        "date",
        "hour",
        "segment",
        "direction",
        "vehicle_type",
        "volume",
        "speed",
        F.col("year").cast("int").alias("year"),
        F.month("date").alias("month"),
        weekday_of("date").alias("weekday"),
        "segment_code",
        "holiday",
        "day_order",
        *extra_keys,
    )


def holiday_eve_comparison(features: DataFrame, vehicle_type: int = 31) -> DataFrame:
    """Per holiday, year and segment: car hours, volume and speed on the eve against the holiday."""
    car = features.filter(F.col("vehicle_type") == vehicle_type)
    eve = F.col("day_order") == EVE_ORDER
    day = F.col("day_order") >= 1
    out = car.groupBy("holiday", "year", "segment").agg(
        F.count(F.when(eve, 1)).alias("eve_hours"),
        F.sum(F.when(eve, F.col("volume"))).cast("bigint").alias("eve_volume"),
        F.avg(F.when(eve, F.col("speed"))).alias("eve_speed"),
        F.count(F.when(day, 1)).alias("holiday_hours"),
        F.sum(F.when(day, F.col("volume"))).cast("bigint").alias("holiday_volume"),
        F.avg(F.when(day, F.col("speed"))).alias("holiday_speed"),
    )
    ratio = (F.col("holiday_volume") / F.col("holiday_hours")) / (F.col("eve_volume") / F.col("eve_hours"))
    return out.withColumn(
        "volume_ratio",
        F.when(
            (F.col("eve_hours") > 0) & (F.col("holiday_hours") > 0) & (F.col("eve_volume") != 0), ratio
        ),
    )


def holiday_day_profile(features: DataFrame, vehicle_type: int = 31) -> DataFrame:
    """Network-wide car profile per holiday, year, day order and hour."""
    return (
        features.filter(F.col("vehicle_type") == vehicle_type)
        .groupBy("holiday", "year", "day_order", "hour")
        .agg(
            F.count_distinct("segment").alias("segments"),
            F.sum("volume").cast("bigint").alias("volume"),
            F.avg("speed").alias("mean_speed"),
        )
    )


def holiday_uplift(holiday_hours: DataFrame, yearly: DataFrame, vehicle_type: int = 31) -> DataFrame:
    """Mean holiday car volume per segment and hour relative to the same segment and hour on working days.

    Both sides are aggregated to one row per key before they are joined.
    """
    holiday_side = (
        holiday_hours.filter((F.col("vehicle_type") == vehicle_type) & (F.col("day_order") >= 1))
        .groupBy("holiday", "year", "segment", "hour")
        .agg(F.avg("volume").alias("holiday_volume"))
    )
    workday_side = (
        yearly.filter((F.col("vehicle_type") == vehicle_type) & (F.col("day_type") == 0))
        .groupBy("segment", "hour")
        .agg(F.avg("volume").alias("workday_volume"))
    )
    joined = holiday_side.join(workday_side, ["segment", "hour"], "left")
    return joined.select(
        "holiday",
        "year",
        "segment",
        "hour",
        "holiday_volume",
        "workday_volume",
        F.when(F.col("workday_volume") != 0, F.col("holiday_volume") / F.col("workday_volume")).alias(
            "uplift"
        ),
    )


_NAMES_SQL = ", ".join(f"'{n}'" for n in SELECTED_HOLIDAYS)
_EVE_CASE_SQL = "CASE prior_to " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in EVE_HOLIDAYS.items()) + " END"

HOLIDAY_CALENDAR_SQL = f"""
SELECT {_date_sql('date_start')} AS date, holiday, day_order, abnormal
FROM holiday_days WHERE holiday IN ({_NAMES_SQL}) AND {_date_sql('date_start')} IS NOT NULL
"""

HOLIDAY_READINGS_SQL = f"""
SELECT 'calendar' AS source, h.holiday, h.day_order, CAST(year(c.date) AS INTEGER) AS year,
       c.reading_time, c.date, c.hour, c.segment, c.direction, c.vehicle_type, c.speed, c.volume,
       h.abnormal
FROM ({clean_sql('readings')}) c JOIN ({HOLIDAY_CALENDAR_SQL}) h ON c.date = h.date
UNION ALL
SELECT 'eve', holiday, -1, CAST(year(date) AS INTEGER), reading_time, date, hour, segment,
       direction, vehicle_type, speed, volume, CAST(NULL AS INTEGER)
FROM ({clean_sql(f'(SELECT *, {_EVE_CASE_SQL} AS holiday FROM eve_readings)', 'holiday')}) e
WHERE holiday IS NOT NULL
"""


def holiday_features_sql(with_abnormal: bool = False) -> str:
    """DuckDB query of the holiday features, optionally keyed also by ``abnormal``."""
    extra = ", abnormal" if with_abnormal else ""
    where = "WHERE abnormal IS NOT NULL" if with_abnormal else ""
    return f"""
WITH rolled AS (
  SELECT date, hour, segment, direction, vehicle_type, holiday, day_order, year{extra},
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, avg(speed) AS speed
  FROM ({HOLIDAY_READINGS_SQL}) r {where}
  GROUP BY date, hour, segment, direction, vehicle_type, holiday, day_order, year{extra}
), codes AS (
  SELECT segment, CAST(row_number() OVER (ORDER BY segment) - 1 AS INTEGER) AS segment_code
  FROM (SELECT DISTINCT segment FROM rolled) d
)
SELECT date, hour, rolled.segment, direction, vehicle_type, volume, speed, year,
       CAST(month(date) AS INTEGER) AS month, CAST(dayofweek(date) AS INTEGER) AS weekday,
       segment_code, holiday, day_order{extra}
FROM rolled JOIN codes ON rolled.segment = codes.segment
"""


HOLIDAY_FEATURES_SQL = holiday_features_sql(False)
HOLIDAY_FEATURES_ABNORMAL_SQL = holiday_features_sql(True)

HOLIDAY_EVE_COMPARISON_SQL = f"""
WITH car AS (SELECT * FROM ({HOLIDAY_FEATURES_SQL}) f WHERE vehicle_type = 31),
agg AS (
  SELECT holiday, year, segment,
         count(*) FILTER (WHERE day_order = -1) AS eve_hours,
         CAST(sum(volume) FILTER (WHERE day_order = -1) AS BIGINT) AS eve_volume,
         avg(speed) FILTER (WHERE day_order = -1) AS eve_speed,
         count(*) FILTER (WHERE day_order >= 1) AS holiday_hours,
         CAST(sum(volume) FILTER (WHERE day_order >= 1) AS BIGINT) AS holiday_volume,
         avg(speed) FILTER (WHERE day_order >= 1) AS holiday_speed
  FROM car GROUP BY holiday, year, segment
)
SELECT *, CASE WHEN eve_hours > 0 AND holiday_hours > 0 AND eve_volume <> 0
               THEN (holiday_volume / holiday_hours) / (eve_volume / eve_hours) END AS volume_ratio
FROM agg
"""

HOLIDAY_DAY_PROFILE_SQL = f"""
SELECT holiday, year, day_order, hour, count(DISTINCT segment) AS segments,
       CAST(sum(volume) AS BIGINT) AS volume, avg(speed) AS mean_speed
FROM ({HOLIDAY_FEATURES_SQL}) f WHERE vehicle_type = 31 GROUP BY ALL
"""


def _holiday_uplift_sql() -> str:
    from tollway.operators.features import YEARLY_FEATURES_SQL

    return f"""
WITH h AS (
  SELECT holiday, year, segment, hour, avg(volume) AS holiday_volume
  FROM ({HOLIDAY_FEATURES_SQL}) f WHERE vehicle_type = 31 AND day_order >= 1 GROUP BY ALL
), w AS (
  SELECT segment, hour, avg(volume) AS workday_volume
  FROM ({YEARLY_FEATURES_SQL}) y WHERE vehicle_type = 31 AND day_type = 0 GROUP BY ALL
)
SELECT h.holiday, h.year, h.segment, h.hour, h.holiday_volume, w.workday_volume,
       CASE WHEN w.workday_volume <> 0 THEN h.holiday_volume / w.workday_volume END AS uplift
FROM h LEFT JOIN w ON h.segment = w.segment AND h.hour = w.hour
"""


HOLIDAY_UPLIFT_SQL = _holiday_uplift_sql()
