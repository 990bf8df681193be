"""Traffic reports built on cleaned readings, the hourly roll-up and the whole-year features.

Every report is an aggregation that Spark computes partially on each map task
before it shuffles. The few window functions run over already aggregated rows
whose groups are bounded by the road network (segments per month, speeds per
segment-month, vehicle types per segment-month), never over raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.functions import direction_letter, road_of
from tollway.functions.classes import CONGESTED_BELOW
from tollway.operators.cleaning import CLEAN_READINGS_SQL
from tollway.operators.features import YEARLY_FEATURES_SQL
from tollway.operators.rollup import HOURLY_ROLLUP_SQL, total_volume

CAR = 31


def segment_hour_profile(features: DataFrame) -> DataFrame:
    """Hours, mean speed and mean volume per segment, vehicle type, day type and hour of day."""
    return features.groupBy("segment", "vehicle_type", "day_type", "hour").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("speed").alias("mean_speed"),
        F.avg("volume").alias("mean_volume"),
    )


def monthly_road_volume(clean: DataFrame) -> DataFrame:
    """Volume per year, month, road and direction letter, with the number of segments reporting."""
    return (
        clean.select(
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            road_of("segment").alias("road"),
            direction_letter("start_station").alias("direction"),
            "segment",
            "volume",
        )
        .groupBy("year", "month", "road", "direction")
        .agg(total_volume().alias("volume"), F.count_distinct("segment").alias("segments"))
    )


def congested_hours(hourly: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """Per segment and day, the car hours and those whose mean speed fell below 50 km/h."""
    return (
        hourly.filter(F.col("vehicle_type") == vehicle_type)
        .groupBy("segment", "date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum(F.when(F.col("speed") < CONGESTED_BELOW, 1).otherwise(0))
            .cast("int")
            .alias("congested_hours"),
        )
    )


def top_congested_segments(congested: DataFrame, n: int = 10) -> DataFrame:
    """For each year and month, the ``n`` segments with most congested hours (ties by segment text).

    The filter on ``row_number`` lets Spark keep only the top ``n`` per month
    on each task before the shuffle (a window group limit).
    """
    monthly = (
        congested.withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
        .groupBy("year", "month", "segment")
        .agg(F.sum("congested_hours").cast("bigint").alias("congested_hours"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("congested_hours"), F.asc("segment"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "segment", "congested_hours")
    )


def peak_hours(features: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """Hour of day with the highest mean volume per segment and day type (earliest on ties)."""
    hourly_means = (
        features.filter(F.col("vehicle_type") == vehicle_type)
        .groupBy("segment", "day_type", "hour")
        .agg(F.avg("volume").alias("mean_volume"))
    )
    best = F.max(F.struct(F.col("mean_volume"), (-F.col("hour")).alias("neg_hour")))
    return (
        hourly_means.groupBy("segment", "day_type")
        .agg(best.alias("_best"))
        .select(
            "segment",
            "day_type",
            (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
            F.col("_best.mean_volume").alias("mean_volume"),
        )
    )


def vehicle_mix(clean: DataFrame) -> DataFrame:
    """Share of each vehicle type in the monthly volume of each segment."""
    monthly = (
        clean.withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
        .groupBy("segment", "year", "month", "vehicle_type")
        .agg(total_volume().alias("volume"))
    )
    total = F.sum("volume").over(Window.partitionBy("segment", "year", "month"))
    return monthly.withColumn(
        "share", F.when(total != 0, F.col("volume") / total)
    )


def network_hourly_volume(hourly: DataFrame) -> DataFrame:
    """Network-wide volume, segments reporting and mean speed per date, hour and vehicle type."""
    return hourly.groupBy("date", "hour", "vehicle_type").agg(
        F.sum("volume").cast("bigint").alias("volume"),
        F.count_distinct("segment").alias("segments"),
        F.avg("speed").alias("mean_speed"),
    )


def speed_percentiles(
    clean: DataFrame, percents=(50, 85), vehicle_type: int = CAR
) -> DataFrame:
    """Exact nearest-rank speed percentiles per segment, year and month.

    Readings are first counted per distinct speed (a partial aggregate), so the
    running count per segment-month runs over distinct speeds, not readings.
    The p-th percentile is the smallest speed whose running count reaches p% of
    the group's rows.
    """
    keys = ["segment", "year", "month"]
    counts = (
        clean.filter(F.col("vehicle_type") == vehicle_type)
        .select("segment", F.year("date").alias("year"), F.month("date").alias("month"), "speed")
        .groupBy(*keys, "speed")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("speed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(group))
    aggs = [F.first("_n").alias("n")] + [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col("speed"))).alias(f"p{p}")
        for p in percents
    ]
    return ranked.groupBy(*keys).agg(*aggs)


def approx_speed_quantiles(
    clean: DataFrame, percents=(50, 85), vehicle_type: int = CAR, accuracy: int = 10_000
) -> DataFrame:
    """Approximate speed percentiles per segment, year and month from mergeable sketches.

    The rank error is at most ``n / accuracy``; the row count is exact.
    """
    probs = [p / 100 for p in percents]
    q = F.percentile_approx("speed", probs, accuracy)
    out = (
        clean.filter(F.col("vehicle_type") == vehicle_type)
        .select("segment", F.year("date").alias("year"), F.month("date").alias("month"), "speed")
        .groupBy("segment", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "segment", "year", "month", "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)]
    )


def approx_active_stations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct gantries (start or end, after remapping) per date."""
    stations = clean.select("date", F.explode(F.array("start_station", "end_station")).alias("station"))
    return stations.groupBy("date").agg(F.approx_count_distinct("station", rsd).alias("stations"))


def day_type_speed(features: DataFrame, vehicle_type: int = CAR, day_types=(0, 1, 2)) -> DataFrame:
    """Per segment, car hours and mean speed on each day type, in one pass."""
    aggs = []
    for t in day_types:
        on_t = F.col("day_type") == t
        aggs.append(F.count(F.when(on_t, F.lit(1))).alias(f"hours_{t}"))
        aggs.append(F.avg(F.when(on_t, F.col("speed"))).alias(f"speed_{t}"))
    return features.filter(F.col("vehicle_type") == vehicle_type).groupBy("segment").agg(*aggs)


SEGMENT_HOUR_PROFILE_SQL = f"""
SELECT segment, vehicle_type, day_type, hour, count(*) AS n_hours,
       avg(speed) AS mean_speed, avg(volume) AS mean_volume
FROM ({YEARLY_FEATURES_SQL}) f GROUP BY ALL
"""

MONTHLY_ROAD_VOLUME_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       substring(segment, 1, 2) AS road, substring(start_station, 8, 1) AS direction,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(DISTINCT segment) AS segments
FROM ({CLEAN_READINGS_SQL}) c GROUP BY ALL
"""

CONGESTED_HOURS_SQL = f"""
SELECT segment, date, CAST(count(*) AS INTEGER) AS hours,
       CAST(sum(CASE WHEN speed < 50 THEN 1 ELSE 0 END) AS INTEGER) AS congested_hours
FROM ({HOURLY_ROLLUP_SQL}) h WHERE vehicle_type = 31 GROUP BY segment, date
"""

TOP_CONGESTED_SEGMENTS_SQL = f"""
SELECT year, month, rank, segment, congested_hours FROM (
  SELECT year, month, segment, congested_hours,
         CAST(row_number() OVER (PARTITION BY year, month
                                 ORDER BY congested_hours DESC, segment) AS INTEGER) AS rank
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, segment,
               CAST(sum(congested_hours) AS BIGINT) AS congested_hours
        FROM ({CONGESTED_HOURS_SQL}) c GROUP BY ALL) m
) r WHERE rank <= 10
"""

PEAK_HOURS_SQL = f"""
SELECT segment, day_type, CAST(hour AS INTEGER) AS peak_hour, mean_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY segment, day_type ORDER BY mean_volume DESC, hour) AS rn
  FROM (SELECT segment, day_type, hour, avg(volume) AS mean_volume
        FROM ({YEARLY_FEATURES_SQL}) f WHERE vehicle_type = 31 GROUP BY ALL) m
) r WHERE rn = 1
"""

VEHICLE_MIX_SQL = f"""
SELECT segment, year, month, vehicle_type, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY segment, year, month) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY segment, year, month) END AS share
FROM (SELECT segment, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             vehicle_type, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
      FROM ({CLEAN_READINGS_SQL}) c GROUP BY ALL) m
"""

NETWORK_HOURLY_VOLUME_SQL = f"""
SELECT date, hour, vehicle_type, CAST(sum(volume) AS BIGINT) AS volume,
       count(DISTINCT segment) AS segments, avg(speed) AS mean_speed
FROM ({HOURLY_ROLLUP_SQL}) h GROUP BY ALL
"""

SEGMENT_SPEED_PERCENTILES_SQL = f"""
WITH car AS (
  SELECT segment, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, speed
  FROM ({CLEAN_READINGS_SQL}) c WHERE vehicle_type = 31
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY segment, year, month ORDER BY speed) AS rn,
         count(*) OVER (PARTITION BY segment, year, month) AS n
  FROM car
)
SELECT segment, year, month, max(n) AS n,
       min(CASE WHEN rn * 100 >= n * 50 THEN speed END) AS p50,
       min(CASE WHEN rn * 100 >= n * 85 THEN speed END) AS p85
FROM ranked GROUP BY segment, year, month
"""

DAY_TYPE_SPEED_SQL = f"""
SELECT segment,
       count(*) FILTER (WHERE day_type = 0) AS hours_0, avg(speed) FILTER (WHERE day_type = 0) AS speed_0,
       count(*) FILTER (WHERE day_type = 1) AS hours_1, avg(speed) FILTER (WHERE day_type = 1) AS speed_1,
       count(*) FILTER (WHERE day_type = 2) AS hours_2, avg(speed) FILTER (WHERE day_type = 2) AS speed_2
FROM ({YEARLY_FEATURES_SQL}) f WHERE vehicle_type = 31 GROUP BY segment
"""

CONGESTION_ALERTS_SQL = f"""
SELECT segment, date, hour, volume, speed
FROM ({HOURLY_ROLLUP_SQL}) h WHERE vehicle_type = 31 AND speed < 50
"""


def segment_speed_classes(features: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """Per segment and day type, car hours in each speed class (the classifier's label) and their shares."""
    from tollway.functions import speed_class

    car = features.filter(F.col("vehicle_type") == vehicle_type).withColumn("_class", speed_class("speed"))
    counts = [F.count(F.when(F.col("_class") == c, 1)).alias(f"hours_{c}") for c in (0, 1, 2)]
    out = car.groupBy("segment", "day_type").agg(F.count(F.lit(1)).alias("hours"), *counts)
    return out.select(
        "segment", "day_type", "hours", *[f"hours_{c}" for c in (0, 1, 2)],
        *[(F.col(f"hours_{c}") / F.col("hours")).alias(f"share_{c}") for c in (0, 1, 2)],
    )


SEGMENT_SPEED_CLASSES_SQL = f"""
SELECT segment, day_type, count(*) AS hours,
       count(*) FILTER (WHERE speed < 50) AS hours_0,
       count(*) FILTER (WHERE speed >= 50 AND speed <= 80) AS hours_1,
       count(*) FILTER (WHERE NOT (speed < 50) AND NOT (speed >= 50 AND speed <= 80)) AS hours_2,
       count(*) FILTER (WHERE speed < 50) / count(*) AS share_0,
       count(*) FILTER (WHERE speed >= 50 AND speed <= 80) / count(*) AS share_1,
       count(*) FILTER (WHERE NOT (speed < 50) AND NOT (speed >= 50 AND speed <= 80)) / count(*) AS share_2
FROM ({YEARLY_FEATURES_SQL}) f WHERE vehicle_type = 31 GROUP BY segment, day_type
"""
