"""Typical travel times between gantries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators.analytics import CAR
from tollway.sources.sinks import checkpoint_stage

GROUP = ("day_type", "hour")
#: A shorter time must be shorter by more than rounding, which depends on the order in which segments are added.
ROUNDING = 1e-12


def mileage(gantry: F.Column) -> F.Column:
    """Position of a gantry on its road in kilometres; null on ramps, whose code isn't all digits."""
    code = F.substring(gantry, 4, 4)
    return F.when(code.rlike("^[0-9]{4}$"), code.cast("int") / 10)


def segment_minutes(profile: DataFrame, vehicle_type: int = CAR) -> DataFrame:
    """``(day_type, hour, origin, destination, minutes)`` to drive each segment at its usual speed."""
    start, end = F.substring_index("segment", "-", 1), F.substring_index("segment", "-", -1)
    return (
        profile.filter((F.col("vehicle_type") == vehicle_type) & (F.col("mean_speed") > 0))
        .select(
            *GROUP,
            start.alias("origin"),
            end.alias("destination"),
            (F.abs(mileage(start) - mileage(end)) / F.col("mean_speed") * 60).alias("minutes"),
        )
        .filter(F.col("minutes").isNotNull() & (F.col("origin") != F.col("destination")))
    )


def shortest_times(links: DataFrame, work_dir: str, groups: tuple[str, ...] = GROUP) -> DataFrame:
    """The least time between any two connected places, from the times of single links.

    ``links`` has ``origin``, ``destination``, ``minutes`` and the columns of ``groups``; links
    of different groups never make a route.

    Each pass puts the routes that the last pass found or shortened in front of all known routes,
    so routes double in length from pass to pass. It ends when no route gets shorter. A pass joins
    on the place where two routes meet, and keeps one row for each pair of places.
    """
    keys = [*groups, "origin", "destination"]
    known = links.groupBy(*keys).agg(F.min("minutes").alias("minutes")).withColumn("improved", F.lit(True))
    known, n = checkpoint_stage(known, f"{work_dir}/pass=0"), 0
    while not known.filter("improved").isEmpty():
        n += 1
        first = known.filter("improved").select(*groups, "origin", F.col("destination").alias("via"), F.col("minutes").alias("before"))
        then = known.select(*groups, F.col("origin").alias("via"), "destination", "minutes")
        longer = (
            first.join(then, [*groups, "via"])
            .filter("origin != destination")
            .groupBy(*keys)
            .agg(F.min(F.col("before") + F.col("minutes")).alias("found"))
        )
        shorter = F.col("minutes").isNull() | (F.col("found") < F.col("minutes") * (1 - ROUNDING))
        known = known.drop("improved").join(longer, keys, "full_outer").select(
            *keys,
            F.when(shorter, F.col("found")).otherwise(F.col("minutes")).alias("minutes"),
            F.coalesce(shorter, F.lit(False)).alias("improved"),
        )
        known = checkpoint_stage(known, f"{work_dir}/pass={n}")
    return known.drop("improved")
