"""Writers, stage checkpoints and the shared working folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Partitions of a table that a task writes side by side; it sorts the rows of any beyond these.
OPEN_PARTITIONS = 32
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate stages or outputs without an explicit path put
    them below this folder, which every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder or pass an explicit path"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tollway/{job}/{uuid.uuid4().hex}"


@contextmanager
def _side_by_side(spark: SparkSession):
    """Let tasks keep a file open for each partition, which saves sorting all rows; a session's own setting stays."""
    before = spark.conf.get(_OPEN_FILES)
    if int(before) <= 0:
        spark.conf.set(_OPEN_FILES, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (), mode: str = "overwrite"
) -> None:
    """Write a Parquet dataset, replacing earlier output at ``path`` by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _side_by_side(df.sparkSession):
        writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def checkpoint_stage(
    df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Store a stage and continue from the stored copy, keeping column order and types.

    Cuts the lineage so a lost executor or a restarted job does not recompute
    earlier stages. Partition columns come back last from Parquet, so the
    columns are re-selected in their original order.
    """
    write_table(df, path, partition_by)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def resume_or_store(
    spark: SparkSession,
    df_factory,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Read the stage stored at ``path`` if an earlier run committed it, else build and store it.

    ``df_factory`` is called only when the stage must be computed. A stage
    counts as complete once Spark's ``_SUCCESS`` marker is there, which is
    written when the write job commits, so a run stopped halfway redoes only the
    stage it was writing. With ``columns`` the stored copy is read in that
    column order without building the stage's plan at all.
    """
    if _committed(spark, path):
        if columns is not None:
            return spark.read.parquet(path).select(*columns)
        df = df_factory()
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return checkpoint_stage(df_factory(), path, partition_by)


def _committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (``_SUCCESS`` present)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def export_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Export as CSV with a header line and no row-number column, written by the executors."""
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output."""
    return _committed(spark, path)


def plan_key(frames: list[DataFrame], settings=()) -> str:
    """A digest of what ``frames`` read and do, and of the files they read as they are now."""
    import hashlib

    parts = [repr(tuple(settings))]
    for df in frames:
        parts.append(df._jdf.queryExecution().analyzed().canonicalized().toString())
        parts.append(input_fingerprint(df.sparkSession, sorted(df.inputFiles())))
    return hashlib.md5("\n".join(parts).encode()).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the tables at ``paths``: total bytes, file count and modification time of each.

    Lets a job reuse an output it stored earlier for the same inputs. It costs
    one status and one content-summary call per table, however many files the
    table holds.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        summary = fs.getContentSummary(hp)
        entries.append(
            f"{fs.makeQualified(hp).toString()}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"
        )
    return hashlib.md5("\n".join(entries).encode()).hexdigest()[:16]
