"""Traffic jams as events in space and time.

Congested hours of one segment that follow each other without a gap are one stretch.
Stretches meet at gantries: in an hour in which one congested segment ends where
another one begins, all that touch that gantry are one jam. So a stretch is linked to
its gantries, never to every other stretch there, and the stretches that are connected
over any number of gantries and hours are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.functions.classes import CONGESTED_BELOW
from tollway.operators.analytics import CAR
from tollway.operators.components import connected_components
from tollway.operators.routes import shortest_times
from tollway.sources.sinks import checkpoint_stage

EPOCH = "1970-01-01"


def congested_rows(hourly: DataFrame, vehicle_type: int = CAR, below: float = CONGESTED_BELOW) -> DataFrame:
    """``(segment, slot, volume, speed)`` of the congested hours; ``slot`` numbers hours without a gap over midnight."""
    hours = F.datediff("date", F.lit(EPOCH).cast("date")).cast("long") * 24 + F.col("hour")
    return hourly.filter((F.col("vehicle_type") == vehicle_type) & (F.col("speed") < below)).select(
        "segment", hours.alias("slot"), "volume", "speed"
    )


def stretches(congested: DataFrame) -> DataFrame:
    """Congested rows with ``first_slot``: the start of the unbroken run of hours that each belongs to."""
    per_segment = Window.partitionBy("segment").orderBy("slot")
    starts = F.when(F.col("slot") - F.lag("slot").over(per_segment) == 1, None).otherwise(F.col("slot"))
    return congested.withColumn("_start", starts).select(
        *congested.columns, F.last("_start", ignorenulls=True).over(per_segment).alias("first_slot")
    )


def gantry_links(rows: DataFrame) -> DataFrame:
    """Links ``(node, other)`` from each stretch to the smallest one at a gantry where jams meet.

    A gantry joins what touches it only in hours in which a congested segment ends there and
    another one, or the same, begins there.
    """
    start, end = F.substring_index("segment", "-", 1), F.substring_index("segment", "-", -1)
    touching = rows.select(
        "node",
        "slot",
        F.inline(
            F.array(
                F.struct(start.alias("gantry"), F.lit(1).alias("leaves")), F.struct(end.alias("gantry"), F.lit(0).alias("leaves"))
            )
        ),
    )
    meeting = touching.groupBy("slot", "gantry").agg(F.min("node").alias("other"), F.min("leaves").alias("_in"), F.max("leaves").alias("_out"))
    return touching.join(meeting.filter("_in = 0 AND _out = 1"), ["slot", "gantry"]).select("node", "other").distinct()


def congestion_events(hourly: DataFrame, work_dir: str) -> DataFrame:
    """One row per jam: its first and last hour, segments, congested hours, volume and lowest speed.

    ``first_segment`` is the least segment, by code point, among those congested in the first hour.
    """
    rows = checkpoint_stage(stretches(congested_rows(hourly)), f"{work_dir}/congested")
    runs = rows.select("segment", "first_slot").distinct().withColumn("node", F.monotonically_increasing_id())
    runs = checkpoint_stage(runs, f"{work_dir}/stretches")
    rows = rows.join(runs, ["segment", "first_slot"])
    events = connected_components(gantry_links(rows), f"{work_dir}/events")
    date = lambda slot: F.date_add(F.lit(EPOCH).cast("date"), F.floor(slot / 24).cast("int"))
    time = lambda slot: date(slot).cast("timestamp_ntz") + F.make_dt_interval(hours=(slot % 24).cast("int"))
    return (
        rows.join(events, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("event"))
        .agg(
            F.min(F.struct("slot", "segment")).alias("first"),
            F.max("slot").alias("last"),
            F.count_distinct("segment").alias("segments"),
            F.count("*").alias("segment_hours"),
            F.sum("volume").alias("volume"),
            F.min("speed").alias("min_speed"),
        )
        .select(
            time(F.col("first.slot")).alias("start_time"),
            F.col("first.segment").alias("first_segment"),
            time(F.col("last")).alias("end_time"),
            "segments",
            "segment_hours",
            "volume",
            "min_speed",
        )
    )


def bottlenecks(hourly: DataFrame, work_dir: str, vehicle_type: int = CAR, below: float = CONGESTED_BELOW) -> DataFrame:
    """Segments where jams start: congested, while traffic on all observed segments ahead is free.

    One row per segment that ever was a bottleneck. Its queue in an hour is itself and every segment
    from which congested segments lead to it; ``max_queue`` and ``queue_hours`` are the largest
    number of segments in its queues and their sum.
    """
    start, end = F.substring_index("segment", "-", 1), F.substring_index("segment", "-", -1)
    rows = hourly.filter(F.col("vehicle_type") == vehicle_type).select(
        "date", "hour", "segment", start.alias("start"), end.alias("end"), F.coalesce(F.col("speed") < below, F.lit(False)).alias("congested")
    )
    rows = checkpoint_stage(rows, f"{work_dir}/hours")
    jammed = rows.filter("congested")
    slot = ["date", "hour"]
    ahead = rows.groupBy(*slot, F.col("start").alias("end")).agg(F.max("congested").alias("blocked")).filter("NOT blocked")
    heads = checkpoint_stage(jammed.join(ahead, [*slot, "end"]).select(*slot, "segment"), f"{work_dir}/heads")

    behind = jammed.select(*slot, F.col("segment").alias("origin"), F.col("end").alias("gantry"))
    before = jammed.select(*slot, F.col("segment").alias("destination"), F.col("start").alias("gantry"))
    steps = behind.join(before, [*slot, "gantry"]).filter("origin != destination")
    # As routes from segment to segment: whatever has a route to the head stands in its queue.
    queues = shortest_times(steps.select(*slot, "origin", "destination", F.lit(1.0).alias("minutes")), f"{work_dir}/queues", tuple(slot))
    lengths = queues.groupBy(*slot, F.col("destination").alias("segment")).agg(F.count("*").alias("behind"))
    per_hour = heads.join(lengths, [*slot, "segment"], "left").withColumn("queue", F.coalesce("behind", F.lit(0)) + 1)
    found = per_hour.groupBy("segment").agg(
        F.count("*").alias("bottleneck_hours"), F.max("queue").alias("max_queue"), F.sum("queue").alias("queue_hours")
    )
    return jammed.groupBy("segment").agg(F.count("*").alias("congested_hours")).join(found, "segment")
