"""Traffic reports and readings audits over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding
``<table>.parquet`` files and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.operators import analytics, jams, quality, routes
from tollway.operators.cleaning import clean_readings
from tollway.operators.rollup import hourly_rollup
from tollway.plans.yearly import calendar_features_frame
from tollway.sources.sinks import new_run_dir, write_table
from tollway.sources.tables import Tables


def _clean(spark: SparkSession, tables_dir: str, vehicle_type: int | None = None) -> DataFrame:
    """Cleaned readings, of one vehicle type if given; that filter reaches the scan, before times are parsed."""
    readings = Tables(spark, tables_dir).readings
    if vehicle_type is not None:
        readings = readings.filter(F.col("vehicle_type") == vehicle_type)
    return clean_readings(readings)


def _hourly(spark: SparkSession, tables_dir: str, vehicle_type: int | None = None) -> DataFrame:
    return hourly_rollup(_clean(spark, tables_dir, vehicle_type))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).readings


def segment_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical hourly speed and volume per segment, vehicle type, day type and hour of day."""
    return analytics.segment_hour_profile(calendar_features_frame(spark, tables_dir))


def daily_segment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and mean speed per segment and vehicle type."""
    from tollway.operators.rollup import daily_segment_volume as daily

    return daily(_clean(spark, tables_dir))


def monthly_road_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per road and direction with segments reporting."""
    return analytics.monthly_road_volume(_clean(spark, tables_dir))


def congested_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car hours below 50 km/h per segment and day."""
    return analytics.congested_hours(_hourly(spark, tables_dir, analytics.CAR))


def top_congested_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most congested segments of each month."""
    return analytics.top_congested_segments(congested_hours(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak car hour per segment and day type."""
    return analytics.peak_hours(calendar_features_frame(spark, tables_dir))


def congestion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic jam with its extent in time and along the roads."""
    return jams.congestion_events(_hourly(spark, tables_dir, analytics.CAR), new_run_dir(spark, "congestion_events"))


def bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments where jams start, and how far the queues behind them reach."""
    return jams.bottlenecks(_hourly(spark, tables_dir, analytics.CAR), new_run_dir(spark, "bottlenecks"))


def gantry_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical car travel time between connected gantries, by day type and hour of day."""
    minutes = routes.segment_minutes(segment_hour_profile(spark, tables_dir))
    return routes.shortest_times(minutes, new_run_dir(spark, "gantry_travel_times"))


def vehicle_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-type shares of each segment's monthly volume."""
    return analytics.vehicle_mix(_clean(spark, tables_dir))


def network_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide hourly volume per vehicle type."""
    return analytics.network_hourly_volume(_hourly(spark, tables_dir))


def segment_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 85th-percentile car speed per segment and month."""
    return analytics.speed_percentiles(_clean(spark, tables_dir, analytics.CAR))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile car speed per segment and month."""
    return analytics.approx_speed_quantiles(_clean(spark, tables_dir, analytics.CAR))


def approx_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct gantries reporting per day."""
    return analytics.approx_active_stations(_clean(spark, tables_dir))


def day_type_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean car speed per segment on each day type."""
    return analytics.day_type_speed(calendar_features_frame(spark, tables_dir))


def segment_speed_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car hours per speed class for each segment and day type."""
    return analytics.segment_speed_classes(calendar_features_frame(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated readings rows with their copy counts."""
    return quality.duplicate_readings(_raw(spark, tables_dir))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals reported with differing speed or volume."""
    return quality.conflicting_readings(_raw(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings filed under another month than their own."""
    return quality.late_readings(_raw(spark, tables_dir))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gantry ID with decoded parts, counts and time span."""
    return quality.station_inventory(_raw(spark, tables_dir))


def segment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gantry pair with its validity and date span."""
    return quality.segment_inventory(_raw(spark, tables_dir))


def alias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of the renumbered gantry IDs."""
    return quality.alias_audit(_raw(spark, tables_dir))


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per folder month."""
    return quality.readings_quality_report(_raw(spark, tables_dir))


def slot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported five-minute intervals per segment and day."""
    return quality.slot_completeness(_raw(spark, tables_dir))


def partition_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite readings as Parquet partitioned by the year and month of their own time.

    Rows whose time is not valid go to ``out_dir/quarantine`` unchanged.
    Returns the stored table, columns in their documented order.
    """
    out_dir = out_dir or new_run_dir(spark, "partition_readings")
    raw = _raw(spark, tables_dir)
    rows = quality.valid_time_rows(raw)
    write_table(rows, f"{out_dir}/readings", partition_by=("year", "month"))
    write_table(quality.invalid_time_rows(raw), f"{out_dir}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/readings").select(*rows.columns)
