"""Declared schemas of the input tables and their readers.

Every reader validates that the required columns are present (naming any that
are missing) and projects them with a cast to the declared type, so that later
operators can rely on the types and Catalyst prunes all other columns at the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("start_station", T.StringType()),
        T.StructField("end_station", T.StringType()),
        T.StructField("vehicle_type", T.IntegerType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("month", T.IntegerType()),
    ]
)

EVE_READINGS = T.StructType(
    [T.StructField("prior_to", T.StringType())]
    + [f for f in READINGS.fields if f.name != "month"]
)

ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DAY_TYPES = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("date_start", T.IntegerType()),
        T.StructField("day_type", T.IntegerType()),
    ]
)

HOLIDAY_DAYS = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("date_start", T.IntegerType()),
        T.StructField("holiday", T.StringType()),
        T.StructField("day_order", T.IntegerType()),
        T.StructField("abnormal", T.IntegerType()),
    ]
)

CLIMBS = T.StructType(
    [T.StructField("segment", T.StringType()), T.StructField("climb", T.IntegerType())]
)

LISTING_PAGES = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS,
    "eve_readings": EVE_READINGS,
    "archives": ARCHIVES,
    "day_types": DAY_TYPES,
    "holiday_days": HOLIDAY_DAYS,
    "climbs": CLIMBS,
    "listing_pages": LISTING_PAGES,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail early, naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(
            f"{table} is missing required column(s): {', '.join(missing)}"
        )
    return df


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Check the columns of ``schema`` are present and select them cast to their declared types."""
    require_columns(df, schema.fieldNames(), table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table (partition discovery included) and conform it to its declared schema."""
    df = spark.read.parquet(path)
    if name is not None and name in SCHEMAS:
        return conform(df, SCHEMAS[name], name)
    return df


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a CSV with a header; infer types only when no schema is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


class Tables:
    """The input tables of one folder, each read lazily as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @property
    def eve_readings(self) -> DataFrame:
        return self.read("eve_readings")

    @property
    def archives(self) -> DataFrame:
        return self.read("archives")

    @property
    def day_types(self) -> DataFrame:
        return self.read("day_types")

    @property
    def holiday_days(self) -> DataFrame:
        return self.read("holiday_days")

    @property
    def climbs(self) -> DataFrame:
        return self.read("climbs")

    @property
    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")


RAW_CSV = T.StructType([f for f in READINGS.fields if f.name != "month"])


def read_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The lines of every file in a folder tree whose name matches ``pattern``, as the column ``value``."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n")
    return reader.text(path)


def read_raw_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Scan a folder tree of headerless six-column reading CSVs, naming the columns by position.

    Every file below ``path`` whose name matches ``pattern`` is read; empty
    fields are null.
    """
    return (
        spark.read.schema(RAW_CSV)
        .option("header", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
