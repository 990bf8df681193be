"""Training data as token ids: one array of ids for each file, with coded document boundaries.

A file holds the ids of its documents in a row, 2 bytes each where the vocabulary
allows it and 4 otherwise, then the Elias-Fano codes of the document ends and of
the ``doc_id`` values, then a fixed tail that says where those begin. Files and
the documents in them follow ascending ``doc_id``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollway.llm.elias_fano import EliasFano, encode
from tollway.llm.encoding import word_encoder
from tollway.llm.files import new_file, open_file, spread
from tollway.sources.sinks import checkpoint_stage, new_run_dir

MAGIC = b"TOKS"
#: Ids in the file, bytes of the boundary code, bytes of the doc_id code, bytes an id takes, magic.
_TAIL = "<qqqB4s"
MANIFEST = "part int, path string, n_docs long, n_ids long"


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, stream):
        self._stream = stream
        size = stream.size()
        if size < struct.calcsize(_TAIL):
            raise ValueError("no token file: too short")
        stream.seek(size - struct.calcsize(_TAIL))
        self.n_ids, bounds, names, self._wide, magic = struct.unpack(_TAIL, stream.read(struct.calcsize(_TAIL)))
        if magic != MAGIC or size != self.n_ids * self._wide + bounds + names + struct.calcsize(_TAIL):
            raise ValueError("no token file: its tail doesn't fit its length")
        stream.seek(self.n_ids * self._wide)
        self.ends = EliasFano(stream.read(bounds))
        self.doc_ids = EliasFano(stream.read(names))

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids of the file from position ``start`` up to ``stop``."""
        self._stream.seek(start * self._wide)
        return np.frombuffer(self._stream.read((stop - start) * self._wide), f"<u{self._wide}")

    def document(self, index: int) -> np.ndarray:
        """Ids of the document at ``index``, its end id included."""
        return self.ids(self.ends[index - 1] if index else 0, self.ends[index])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, max_id: int = 0xFFFF) -> DataFrame:
    """Encode ``docs`` into files below ``folder`` and return their stored manifest.

    ``docs`` needs ``doc_id`` (a whole number, not null) and ``text``; other columns
    are not read. Null text is empty, so its document is the end id alone. Repeated
    rows are written as often as they occur, and an empty table gives no files.
    ``tokenizer_file`` must be readable at the same path on every executor. Ids up to
    ``max_id`` must fit; above 65,535 they take 4 bytes each.
    """
    kind = np.dtype("<u2") if max_id <= 0xFFFF else np.dtype("<u4")

    def run(batches):
        out, ends, names, total = None, [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path, out = new_file(folder, ".tokens")
                encoder = word_encoder(tokenizer_file)
            names.append(batch.column("doc_id").to_numpy())
            sizes = np.ones(batch.num_rows, np.int64)
            done = 0  # documents whose end id is written
            for ids, counts in encoder.encode(batch.column("text").to_pylist()):
                if len(ids) and int(ids.max()) > max_id:
                    raise ValueError(f"token id {ids.max()} is above max_id {max_id}")
                sizes += counts
                # The part's first text may go on from the part before, its last one into the next.
                reach = int(np.flatnonzero(counts)[-1]) if len(ids) else done
                before = np.cumsum(counts)[done:reach]
                out.write(np.insert(ids.astype(kind), before, end_id).tobytes())
                done = max(done, reach)
            out.write(np.full(batch.num_rows - done, end_id, kind).tobytes())
            ends.append(total + np.cumsum(sizes))
            total = int(ends[-1][-1])
        if out is not None:
            bounds, doc_ids = np.concatenate(ends), np.concatenate(names)
            codes = encode(bounds), encode(doc_ids)
            out.write(b"".join(codes) + struct.pack(_TAIL, total, *map(len, codes), kind.itemsize, MAGIC))
            out.close()
            row = [[TaskContext.get().partitionId()], [path], [len(doc_ids)], [total]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], ["part", "path", "n_docs", "n_ids"]
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return checkpoint_stage(ordered.mapInArrow(run, MANIFEST), f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each stored document, read from the files.

    ``start`` counts the ids of all documents before it, over all files in order.
    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit numbers.
    """

    def run(batches):
        for batch in batches:
            for path, base, n_docs in zip(*(batch.column(c).to_pylist() for c in ("path", "base", "n_docs")), strict=True):
                with open_file(path) as stream:
                    tokens = TokenFile(stream)
                    if len(tokens) != n_docs:
                        raise ValueError(f"{path} holds {len(tokens)} documents, its manifest says {n_docs}")
                    for at in range(0, n_docs, 1024):
                        until = min(at + 1024, n_docs)
                        ends = tokens.ends.slice(at, until)
                        starts = np.concatenate([[tokens.ends[at - 1] if at else 0], ends[:-1]])
                        sums = [_crc(tokens, a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in (tokens.doc_ids.slice(at, until), starts + base, ends - starts, sums)],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    # One row for each file, so a single task can add up how many ids lie before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0).cast("long")))
    return spread(files).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _crc(tokens: TokenFile, start: int, stop: int, step: int = 1 << 20) -> int:
    found = 0
    for at in range(start, stop, step):
        found = zlib.crc32(tokens.ids(at, min(at + step, stop)).astype("<u4").tobytes(), found)
    return found


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return the index of their documents, read back from the files."""
    spark: SparkSession = docs.sparkSession
    manifest = write_token_files(docs, folder or new_run_dir(spark, "token_files"), tokenizer_file, end_id)
    return read_token_files(manifest)
