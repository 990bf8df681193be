"""Listing, archive ingest and archive audit jobs.

Each query function takes a ``SparkSession`` and the folder holding the input
tables and returns a DataFrame. Jobs that write use a fresh folder below the
shared working folder unless given ``out_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollway.operators import backfill
from tollway.operators import ingest as ops
from tollway.sources.archives import MAX_FILE_TASKS, archive_records, landed_records, list_archive_files
from tollway.sources.listings import (
    archive_date,
    extract_links,
    read_manifest,
    select_archives,
    write_manifest,
)
from tollway.sources.sinks import (
    checkpoint_stage,
    new_run_dir,
    path_exists,
    write_partitions,
    write_table,
)
from tollway.sources.tables import Tables, require_columns

PROGRESS_KEYS = ("path", "modification_time", "length")


def extract_table_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that are direct children of table cells in the stored listing pages, as absolute URLs."""
    return extract_links(Tables(spark, tables_dir).listing_pages)


def build_manifest(listing_pages: DataFrame, path: str, year: int = 2020) -> DataFrame:
    """Save the ``year`` archive URLs found in the pages as a one-column CSV and read it back."""
    write_manifest(select_archives(extract_links(listing_pages), year), path)
    manifest = read_manifest(listing_pages.sparkSession, path)
    return manifest.select("url", archive_date("url").alias("archive_date"))


def archive_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 2020 daily archive URLs, saved as CSV with the header ``url`` and read back."""
    out_dir = out_dir or new_run_dir(spark, "archive_manifest")
    return build_manifest(Tables(spark, tables_dir).listing_pages, f"{out_dir}/manifest")


@dataclass
class IngestRun:
    """Outputs of one ingest run."""

    out_dir: str
    records: DataFrame
    readings: DataFrame


def archive_id(path: F.Column | str = "path") -> F.Column:
    """Partition key of one archive: its day and a short digest of its path."""
    col = F.col(path) if isinstance(path, str) else path
    day = F.coalesce(F.date_format(archive_date(col), "yyyyMMdd"), F.lit("unknown"))
    return F.concat(day, F.lit("-"), F.substring(F.md5(col), 1, 8))


def replace_archives(spark: SparkSession, rows: DataFrame, archives: DataFrame, path: str, keys: list[str]) -> None:
    """Replace what ``archives`` (column ``archive_id``) left in the table at ``path`` by ``rows``.

    The table is partitioned by ``keys``, of which ``archive_id`` is one. Every
    partition that one of the archives has now, or had before, gets a marker row with
    ``_row`` false, so it is rewritten even when no row is left for it. Readers go
    through ``stored_table``, which leaves the markers out. Rows are dealt out by archive, so a
    task writes, and sorts, a few archives' rows, however many archives there are.
    """
    partitions = archives.select("archive_id").distinct()
    if len(keys) > 1:
        if not path_exists(spark, path):
            partitions = partitions.limit(0)
        else:
            held = spark.read.parquet(path).select(*keys).distinct()
            partitions = held.withColumn("archive_id", F.col("archive_id").cast("string")).join(partitions, "archive_id", "left_semi")
    markers = checkpoint_stage(partitions, f"{new_run_dir(spark, 'replaced')}/partitions")
    marked = rows.withColumn("_row", F.lit(True)).unionByName(markers.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    tasks = max(1, min(archives.count(), MAX_FILE_TASKS))
    write_partitions(marked.repartition(tasks, "archive_id"), path, keys)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that ``replace_archives`` keeps."""
    return spark.read.parquet(path).filter("_row").drop("_row")


def ingest_batch(spark: SparkSession, archives: DataFrame, out_dir: str, run_id: str, expand=archive_records) -> DataFrame:
    """Expand ``archives`` and replace their rows in ``out_dir/readings``; quarantine the rest.

    Returns the stored records of this batch (archive, member and line records).
    """
    records = checkpoint_stage(expand(archives), f"{out_dir}/records/run={run_id}")
    ids = records.filter(F.col("kind") == "archive").select(archive_id("path").alias("archive_id"))
    readings = ops.ingested_readings(records).withColumn("archive_id", archive_id(F.col("_path")))
    replace_archives(spark, readings.drop("_path"), ids, f"{out_dir}/readings", ["year", "month", "archive_id"])
    for name, frame in (
        ("unreadable_archives", ops.unreadable_archives(records)),
        ("skipped_members", ops.skipped_members(records)),
        ("rejected_lines", ops.rejected_lines(records)),
    ):
        quarantined = frame.withColumn("archive_id", archive_id("path"))
        replace_archives(spark, quarantined, ids, f"{out_dir}/quarantine/{name}", ["archive_id"])
    return records


def stored_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested readings stored below ``out_dir``, columns in their documented order."""
    return stored_table(spark, f"{out_dir}/readings").select(*ops.INGESTED_COLUMNS)


def run_ingest(spark: SparkSession, archives: DataFrame, out_dir: str, expand=archive_records) -> IngestRun:
    """Expand archives into readings stored at ``out_dir/readings``.

    The readings are partitioned by year, month and archive; each run replaces
    the partitions of the archives it ingests, so re-ingesting an archive
    replaces its earlier rows. Unreadable archives, skipped members and
    rejected lines go to ``out_dir/quarantine``. ``out_dir/progress`` records
    every ingested archive (path, modification time, length); a rerun skips
    those and ingests only new or re-landed archives. ``expand`` turns archives into records.
    """
    require_columns(archives, [*PROGRESS_KEYS] + (["content"] if expand is archive_records else []), "archives")
    progress_path = f"{out_dir}/progress"
    pending = archives
    if path_exists(spark, progress_path):
        done = spark.read.parquet(progress_path).select(*PROGRESS_KEYS)
        pending = archives.join(done, list(PROGRESS_KEYS), "left_anti")
    run_id = new_run_dir(spark, "ingest").rsplit("/", 1)[-1]
    records = ingest_batch(spark, pending, out_dir, run_id, expand)
    pending.select(*PROGRESS_KEYS).write.mode("append").parquet(progress_path)
    return IngestRun(out_dir, records, stored_readings(spark, out_dir))


def ingest_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every archive and return the stored, partitioned readings."""
    out_dir = out_dir or new_run_dir(spark, "ingest_archives")
    return run_ingest(spark, Tables(spark, tables_dir).archives, out_dir).readings


def ingest_landed_archives(spark: SparkSession, folder: str, out_dir: str) -> IngestRun:
    """Ingest the archive files that landed in ``folder``, reading each file inside its task.

    Files may be longer than a table cell can hold. Empty and damaged ones are quarantined.
    """
    return run_ingest(spark, list_archive_files(spark, folder), out_dir, expand=landed_records)


def _stored_records(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Archive records stored once, so that the audits do not expand the archives again."""
    return checkpoint_stage(archive_records(Tables(spark, tables_dir).archives), f"{new_run_dir(spark, job)}/records")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of each readable archive with its read checks and line count."""
    return ops.archive_members(archive_records(Tables(spark, tables_dir).archives))


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per downloaded archive."""
    records = _stored_records(spark, tables_dir, "archive_inventory")
    return ops.archive_inventory(Tables(spark, tables_dir).archives, records)


def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of 2020: archives listed, downloaded, readable and rows ingested."""
    t = Tables(spark, tables_dir)
    out_dir = new_run_dir(spark, "archive_coverage")
    records = checkpoint_stage(archive_records(t.archives), f"{out_dir}/records")
    manifest = build_manifest(t.listing_pages, f"{out_dir}/manifest")
    inventory = ops.archive_inventory(t.archives, records)
    return ops.archive_coverage(manifest, inventory, ops.ingested_readings(records))


DAILY_CSV_COLUMNS = ("archive_date", "time", "start_station", "end_station", "vehicle_type", "speed", "volume")


def consolidate_daily_csv(ingested: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV dataset per archive date (header and a leading row number, 0, 1, 2 and so on),
    then read all of them back as one table and store it outside the daily folders.

    Whitespace is kept on write and nulls are written unquoted-empty, so text
    and nulls come back exactly.
    """
    spark = ingested.sparkSession
    rows = ingested.select(
        *DAILY_CSV_COLUMNS, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")
    )
    rows = checkpoint_stage(rows, f"{out_dir}/numbered")
    # A day's rows are numbered within each part, after as many as its earlier parts hold.
    earlier = Window.partitionBy("archive_date").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("archive_date", "_part").agg(F.count(F.lit(1)).alias("_n"))
    part = F.struct("archive_date", "_part").alias("_key")  # equal also where the date is null
    parts = parts.select(part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("archive_date", "_part").orderBy("_at")
    daily = (
        rows.select("*", part, F.row_number().over(within).alias("_nth"))
        .join(parts, "_key")
        .select((F.col("_before") + F.col("_nth") - 1).alias("row_number"), *DAILY_CSV_COLUMNS)
    )
    (
        daily.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("archive_date")
        .csv(f"{out_dir}/daily")
    )
    schema = "row_number bigint, time string, start_station string, end_station string, vehicle_type int, speed double, volume bigint, archive_date date"
    back = (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{out_dir}/daily")
        .select(*DAILY_CSV_COLUMNS)
    )
    write_table(back, f"{out_dir}/consolidated")
    return spark.read.parquet(f"{out_dir}/consolidated").select(*DAILY_CSV_COLUMNS)


def daily_csv_consolidation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The CSV route of ingestion: daily CSV files consolidated into one table."""
    out_dir = out_dir or new_run_dir(spark, "daily_csv_consolidation")
    records = checkpoint_stage(archive_records(Tables(spark, tables_dir).archives), f"{out_dir}/records")
    return consolidate_daily_csv(ops.ingested_readings(records), out_dir)


def reconcile_archive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows against stored readings per day of a readable archive, segment and vehicle type."""
    t = Tables(spark, tables_dir)
    records = _stored_records(spark, tables_dir, "reconcile_archive_days")
    readable_days = ops.archive_inventory(t.archives, records).filter("readable")
    return ops.reconcile_days(ops.ingested_readings(records), t.readings, readable_days)


def backfill_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readings completed from the archives, stored by year and month below ``out_dir/readings``.

    The readings are stored first. What the archives add is found by the times in that copy, so each time text is parsed once.
    """
    out_dir = out_dir or new_run_dir(spark, "backfill_readings")
    t = Tables(spark, tables_dir)
    path, parts = f"{out_dir}/readings", ("year", "month")
    stored = checkpoint_stage(backfill.from_source(backfill.timed_readings(t.readings), "readings"), path, parts)
    records = checkpoint_stage(archive_records(t.archives), f"{out_dir}/records")
    archived = backfill.timed_readings(ops.ingested_readings(records))
    added = checkpoint_stage(backfill.from_source(backfill.missing_readings(stored, archived), "archive"), f"{out_dir}/added")
    write_table(added, path, parts, mode="append")
    return spark.read.schema(stored.schema).parquet(path).select(*backfill.COLUMNS)
