"""Files that tasks write and read themselves, beside Spark's own tables.

Archives and token files have formats Spark has no writer for. Tasks write them
through ``pyarrow.fs`` into a folder that every executor reaches. Each attempt
of a task writes a file of its own and reports its name in a row; the rows are
stored as a Parquet manifest, which Spark commits once. Files of failed
or repeated attempts are in no manifest and so are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

#: Tasks that read files at the same time; with more files, each reads several.
MAX_READ_TASKS = 10_000


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """The path of a new file in ``folder`` and a binary stream that writes it."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str):
    """A seekable binary stream of the file at ``path``."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def spread(manifest: DataFrame) -> DataFrame:
    """``manifest`` with a file to each task, so that small manifests don't end up in one."""
    return manifest.repartition(max(1, min(manifest.count(), MAX_READ_TASKS)))
