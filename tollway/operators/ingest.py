"""From archive records to typed readings, member listings and per-archive audits.

``tollway.sources.archives.archive_records`` turns archives into records of
three kinds: one ``archive`` record (readable or the reason it is not), one
``member`` record per tar member and one ``line`` record per non-blank line of
each member that is read. Everything here is Spark expressions over those
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.operators.lookup import join_lookup
from tollway.sources.listings import archive_date

READING_FIELDS = ("time", "start_station", "end_station", "vehicle_type", "speed", "volume")

# Typed readings of accepted lines; ``ingested_readings`` also carries the archive path as ``_path``.
INGESTED_COLUMNS = (
    "archive_date",
    "member",
    "time",
    "start_station",
    "end_station",
    "vehicle_type",
    "speed",
    "volume",
    "year",
    "month",
)

_WHOLE = r"^-?\d+$"
_DECIMAL = r"^-?\d+(\.\d+)?$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` records at commas and add ``accepted`` and ``reason`` plus typed fields.

    A line is accepted when it has exactly six fields and fields 4 to 6 are
    empty or numbers (whole for vehicle type and volume). Empty fields are null.
    """
    fields = F.split(F.col("line"), ",", -1)

    def field(i: int) -> F.Column:
        return F.try_element_at(fields, F.lit(i))

    def number_ok(i: int, pattern: str) -> F.Column:
        return (field(i) == "") | field(i).rlike(pattern)

    six = F.size(fields) == 6
    numbers = number_ok(4, _WHOLE) & number_ok(5, _DECIMAL) & number_ok(6, _WHOLE)
    reason = F.when(~six, F.lit("field_count")).when(~numbers, F.lit("bad_number"))
    return lines.select(
        "path",
        "member",
        "line_number",
        "line",
        reason.alias("reason"),
        F.nullif(field(1), F.lit("")).alias("time"),
        F.nullif(field(2), F.lit("")).alias("start_station"),
        F.nullif(field(3), F.lit("")).alias("end_station"),
        F.nullif(field(4), F.lit("")).try_cast("int").alias("vehicle_type"),
        F.nullif(field(5), F.lit("")).try_cast("double").alias("speed"),
        F.nullif(field(6), F.lit("")).try_cast("bigint").alias("volume"),
    )


def ingested_readings(records: DataFrame) -> DataFrame:
    """Accepted lines as typed readings with the archive's date, year and month."""
    parsed = parse_lines(records.filter(F.col("kind") == "line"))
    day = archive_date("path")
    return parsed.filter(F.col("reason").isNull()).select(
        day.alias("archive_date"),
        "member",
        *READING_FIELDS,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.col("path").alias("_path"),
    )


def file_readings(lines: DataFrame) -> DataFrame:
    """Readings from the lines of plain files (column ``value``), accepted and typed like those of archives."""
    none = F.lit(None).cast("string")
    line = F.regexp_replace("value", r"\r+$", "")
    parsed = parse_lines(lines.select(none.alias("path"), none.alias("member"), F.lit(0).alias("line_number"), line.alias("line")))
    return parsed.filter(F.col("reason").isNull()).select(*READING_FIELDS)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Lines of read members that are not accepted, with the reason."""
    parsed = parse_lines(records.filter(F.col("kind") == "line"))
    return parsed.filter(F.col("reason").isNotNull()).select("path", "member", "line_number", "line", "reason")


def unreadable_archives(records: DataFrame) -> DataFrame:
    """Archives that are not a complete gzip-compressed tar, with the reason."""
    return records.filter((F.col("kind") == "archive") & F.col("error").isNotNull()).select(
        "path", F.col("error").alias("reason")
    )


def skipped_members(records: DataFrame) -> DataFrame:
    """Members of readable archives that are not read, with the first check they fail."""
    members = records.filter((F.col("kind") == "member") & ~F.col("read"))
    reason = (
        F.when(~F.col("is_csv"), F.lit("not_csv"))
        .when(~F.col("safe"), F.lit("unsafe_path"))
        .otherwise(F.lit("outside_day_folder"))
    )
    return members.select("path", "member", "size", reason.alias("reason"))


def archive_members(records: DataFrame) -> DataFrame:
    """Every member of each readable archive with the checks that decide whether it is read."""
    return records.filter(F.col("kind") == "member").select(
        "path", "member", "size", "is_csv", "safe", "in_day_folder", "read", "lines"
    )


def archive_inventory(archives: DataFrame, records: DataFrame) -> DataFrame:
    """One audit row per archive: date, readability and member and line counts.

    Counts are aggregated per archive before they meet the archive list, so
    the join is one row against one row.
    """
    status = records.filter(F.col("kind") == "archive").select(
        "path", F.col("error").isNull().alias("readable")
    )
    members = (
        records.filter(F.col("kind") == "member")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("read"), 1)).alias("read_members"),
        )
    )
    parsed = parse_lines(records.filter(F.col("kind") == "line"))
    lines = parsed.groupBy("path").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
    )
    joined = (
        archives.select("path", "length")
        .join(status, "path", "left")
        .join(members, "path", "left")
        .join(lines, "path", "left")
    )
    readable = F.coalesce(F.col("readable"), F.lit(False))

    def count_if_readable(c: str) -> F.Column:
        return F.when(readable, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return joined.select(
        "path",
        archive_date("path").alias("archive_date"),
        "length",
        readable.alias("readable"),
        count_if_readable("members"),
        count_if_readable("read_members"),
        count_if_readable("accepted_lines"),
        count_if_readable("rejected_lines"),
    )


def archive_coverage(manifest: DataFrame, inventory: DataFrame, ingested: DataFrame, year: int = 2020) -> DataFrame:
    """Per day of ``year``: archives listed, downloaded, readable and rows ingested (0 where none)."""
    spark = manifest.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("date")
    )
    listed = manifest.groupBy(F.col("archive_date").alias("date")).agg(F.count(F.lit(1)).alias("listed"))
    archives = inventory.groupBy(F.col("archive_date").alias("date")).agg(
        F.count(F.lit(1)).alias("archives"), F.count(F.when(F.col("readable"), 1)).alias("readable")
    )
    rows = ingested.groupBy(F.col("archive_date").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    out = days.join(listed, "date", "left").join(archives, "date", "left").join(rows, "date", "left")
    return out.select(
        "date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("listed", "archives", "readable", "rows")]
    )


def reconcile_days(ingested: DataFrame, readings: DataFrame, readable_days: DataFrame) -> DataFrame:
    """Per date, segment and vehicle type: cleaned rows and volume from archives against the stored readings.

    Only dates that are the day of a readable archive count. Both sides are
    aggregated before the full outer join, so it joins one row per key and side.
    """
    from tollway.operators.cleaning import clean_readings

    days = readable_days.select(F.col("archive_date").alias("date")).distinct()
    keys = ["date", "segment", "vehicle_type"]

    def side(df: DataFrame, rows: str, volume: str) -> DataFrame:
        clean = clean_readings(df.select(*READING_FIELDS))
        return (
            join_lookup(clean, days, "date", how="left_semi")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(rows), F.coalesce(F.sum("volume"), F.lit(0)).alias(volume))
        )

    a = side(ingested, "archive_rows", "archive_volume")
    t = side(readings, "table_rows", "table_volume")
    joined = a.join(t, keys, "full_outer")
    filled = joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("archive_rows", "table_rows", "archive_volume", "table_volume")],
    )
    return filled.withColumn(
        "matches",
        (F.col("archive_rows") == F.col("table_rows")) & (F.col("archive_volume") == F.col("table_volume")),
    )
