"""Expansion of downloaded daily ``tar.gz`` archives.

A gzip stream cannot be split, so each archive is expanded by one task; Spark
spreads the archives over tasks. Inside the task, ``expand_archives`` (run by
``mapInArrow``) only does what Spark cannot: it checks that the archive is a
complete gzip-compressed tar, lists its members and streams the lines of the
members to be read, in bounded Arrow batches. Splitting lines into fields,
validating and typing them happens afterwards in Spark expressions.

An archive is checked in full before any of its lines is emitted, so a cut
archive yields no rows at all.

Archives come as a table with their content, or as files in a folder. Files are
listed by the driver and read by the tasks piece by piece, however long they are.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import tarfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("is_csv", T.BooleanType()),
        T.StructField("safe", T.BooleanType()),
        T.StructField("in_day_folder", T.BooleanType()),
        T.StructField("read", T.BooleanType()),
        T.StructField("lines", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Tasks that expand archives; with more archives, each takes several.
MAX_FILE_TASKS = 10_000
_BATCH_ROWS = 8192
_CHUNK = 1 << 20


class _Gunzip(io.RawIOBase):
    """A readable stream of the decompressed bytes of a gzip stream."""

    def __init__(self, packed: BinaryIO):
        self._packed = packed
        self._z = zlib.decompressobj(wbits=31)
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._pending and not self._z.eof:
            # What is still packed comes before new bytes, and no step unpacks more than a chunk.
            packed = self._z.unconsumed_tail or self._packed.read(_CHUNK)
            if not packed:
                break
            self._pending = memoryview(self._z.decompress(packed, _CHUNK))
        n = min(len(buffer), len(self._pending))
        buffer[:n] = self._pending[:n]
        self._pending = self._pending[n:]
        return n

    def drain(self) -> bool:
        """Read to the end; true when the gzip trailer was reached and checked."""
        while self.readinto(bytearray(_CHUNK)):
            pass
        return self._z.eof


def _day_of(path: str) -> str | None:
    name = posixpath.basename(path or "")
    if name.endswith(".tar.gz") and len(name) >= 15 and name[-15:-7].isdigit():
        return name[-15:-7]
    return None


def member_checks(name: str, is_file: bool, day: str | None) -> tuple[bool, bool, bool]:
    """``(is_csv, safe, in_day_folder)`` for a tar member name."""
    parts = name.split("/")
    is_csv = bool(is_file and name.endswith(".csv"))
    safe = not name.startswith("/") and ".." not in parts
    in_day = day is not None and day in parts[:-1]
    return is_csv, safe, in_day


def _check(packed: BinaryIO) -> str | None:
    """None when ``packed`` is a complete gzip-compressed tar, else the reason it is not."""
    if not packed.read(1):
        return "empty"
    packed.seek(0)
    stream = _Gunzip(packed)
    try:
        with tarfile.open(fileobj=stream, mode="r|") as tar:
            for _ in tar:
                pass
        if not stream.drain():
            return "truncated"
    except (tarfile.TarError, zlib.error, EOFError, OSError) as exc:
        return f"unreadable: {type(exc).__name__}"
    return None


def _records(path: str, packed: BinaryIO) -> Iterator[dict]:
    error = _check(packed)
    yield {"kind": "archive", "path": path, "error": error}
    if error is not None:
        return
    day = _day_of(path)
    packed.seek(0)
    with tarfile.open(fileobj=_Gunzip(packed), mode="r|") as tar:
        for info in tar:
            is_csv, safe, in_day = member_checks(info.name, info.isfile(), day)
            read = is_csv and safe and in_day
            n_lines = None
            if read:
                handle = tar.extractfile(info)
                n_lines = 0
                for number, raw in enumerate(handle or (), start=1):
                    line = raw.removesuffix(b"\n").decode("utf-8", errors="replace").rstrip("\r")
                    if not line.strip():
                        continue
                    n_lines += 1
                    yield {
                        "kind": "line",
                        "path": path,
                        "member": info.name,
                        "line_number": number,
                        "line": line,
                    }
            yield {
                "kind": "member",
                "path": path,
                "member": info.name,
                "size": int(info.size),
                "is_csv": is_csv,
                "safe": safe,
                "in_day_folder": in_day,
                "read": read,
                "lines": n_lines,
            }


_ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("path", pa.string()),
        ("error", pa.string()),
        ("member", pa.string()),
        ("size", pa.int64()),
        ("is_csv", pa.bool_()),
        ("safe", pa.bool_()),
        ("in_day_folder", pa.bool_()),
        ("read", pa.bool_()),
        ("lines", pa.int64()),
        ("line_number", pa.int64()),
        ("line", pa.string()),
    ]
)


def expand_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: archive, member and line records of each ``(path, content)`` row."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield from _batches(_records(path, io.BytesIO(contents[i].as_py() or b"")))


def expand_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: the same records from the files that the column ``path`` names."""
    for path in chain.from_iterable(batch.column("path").to_pylist() for batch in batches):
        system, inner = fs.FileSystem.from_uri(path)
        with system.open_input_file(inner) as packed:
            yield from _batches(_records(path, packed))


def _batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while buffer := list(islice(records, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(buffer, schema=_ARROW_SCHEMA)


def newest_content(archives: DataFrame) -> DataFrame:
    """``(path, content)`` of every archive, dealt over about as many tasks as there are archives.

    Archives are small to move and slow to expand. A task holds the content of all its archives at
    once, so the more archives there are, the more tasks take them. Of several rows with one path only
    the newest counts, where the rows say when they were modified.
    """
    spread = archives.repartition(max(1, min(archives.count(), MAX_FILE_TASKS)), "path")
    if "modification_time" in archives.columns:
        order = F.struct("modification_time", F.length("content"), "content")
        spread = spread.groupBy("path").agg(F.max_by("content", order).alias("content"))
    return spread.select("path", "content")


def archive_records(archives: DataFrame) -> DataFrame:
    """Archive, member and line records of every archive (see ``RECORD_SCHEMA`` and ``newest_content``)."""
    return newest_content(archives).mapInArrow(expand_archives, RECORD_SCHEMA)


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each member that is read as a file below ``folder``; returns ``(path, bytes)`` of the files.

    Files lie in a folder for each archive and below it as in the archive, with unchanged content. A
    repeated task writes the same files again. Of several archives with one path the newest counts.
    """

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                packed, written = io.BytesIO(content or b""), []
                if _check(packed) is not None:
                    continue
                packed.seek(0)
                own = f"{folder}/{hashlib.md5(path.encode()).hexdigest()}"
                with tarfile.open(fileobj=_Gunzip(packed), mode="r|") as tar:
                    for i, info in enumerate(tar):
                        if all(member_checks(info.name, info.isfile(), _day_of(path))):
                            # A tar may hold one name twice, so each member has a folder of its own.
                            written.append((f"{own}/{i}/{info.name}", info.size))
                            _copy(tar.extractfile(info), written[-1][0])
                if written:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*written, strict=True))), ["path", "bytes"])

    return newest_content(archives).mapInArrow(run, "path string, bytes long")


def _copy(source: BinaryIO, uri: str) -> None:
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        while chunk := source.read(_CHUNK):
            out.write(chunk)


def list_archive_files(spark: SparkSession, folder: str, pattern: str = "*.tar.gz") -> DataFrame:
    """``(path, modification_time, length)`` of every file below ``folder`` whose name matches, empty ones too."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    rows = []
    while found.hasNext():
        status = found.next()
        if fnmatchcase(status.getPath().getName(), pattern):
            # Hadoop writes local paths as file:/..., other libraries read file:///...
            path = re.sub("^file:/+", "file:///", status.getPath().toString())
            changed = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC).replace(tzinfo=None)
            rows.append((path, changed, status.getLen()))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint")


def landed_records(files: DataFrame) -> DataFrame:
    """``archive_records`` of the files in ``path``; each file is opened by the task that expands it."""
    n = max(1, min(files.count(), MAX_FILE_TASKS))
    return files.select("path").distinct().repartition(n).mapInArrow(expand_files, RECORD_SCHEMA)
