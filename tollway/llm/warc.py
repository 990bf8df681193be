"""Web archives in Zstandard-compressed WARC files.

Each file starts with a skippable frame that holds a dictionary, followed by one
frame per record, so records are read one by one and small pages still compress
well. Equal payloads are stored once: the page with the smallest ``page_id`` keeps
the payload, and the others refer to it.

The reader streams a file frame by frame, however large it is, and checks every
record: version line, headers, block length and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.files import new_file, open_file, spread
from tollway.sources.sinks import checkpoint_stage, new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 32 << 10
#: Pages whose beginnings make up a file's dictionary, and the bytes taken of each.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES = 16, 2 << 10
READ_BYTES = 1 << 20
MAX_BLOCK_BYTES = 1 << 31

RECORDS = (
    "path string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, problem string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def write_record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None) -> bytes:
    """One record. ``first`` names the page that holds the payload, or is null where this one does."""
    uri = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "surrogatepass")), url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if first is None else b"")
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Target-URI": uri or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Refers-To": page_urn(first), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _write_files(folder: str):
    """Task function: one archive for the rows of a task."""

    def run(batches):
        out, n = None, 0
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            first_rows = [] if out else [r for _, r in zip(range(DICTIONARY_PAGES), rows, strict=False)]
            if out is None and first_rows:
                path, out = new_file(folder, ".warc.zst")
                records = [write_record(*_parts(r))[:DICTIONARY_PAGE_BYTES] for r in first_rows]
                words = b"".join(records)[:DICTIONARY_BYTES]
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
                shared = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(dict_data=shared)
            for row in chain(first_rows, rows):
                out.write(packer.compress(write_record(*_parts(row))))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n])], ["path", "n_records"])

    return run


def _parts(row: tuple) -> tuple:
    page_id, url, html, first = row
    payload = html or b""
    return page_id, url, payload, len(payload), payload_digest(payload), first


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` into archives below ``folder``; returns their stored manifest.

    ``pages`` needs ``page_id`` (a whole number, not null), ``url`` and ``html``; other
    columns are not read. The payload is the html in UTF-8, null being empty. Empty
    payloads are equal like any others. Repeated rows give repeated records; where the
    repeated page holds a payload, each of its records does. An empty table gives no
    archives.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    digests = pages.select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    again = firsts.where("first != last").select("digest", "first")
    revisits = digests.join(again, "digest").where("page_id != first").distinct()
    # Pages meet their reference by page_id and payload, so a payload that many pages share is spread over all tasks.
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", F.encode("html", "utf-8").alias("html"), "first")
    return checkpoint_stage(rows.mapInArrow(_write_files(folder), "path string, n_records long"), f"{folder}/manifest")


def frames(stream):
    """``(offset, data)`` of each frame of an archive; data is an exception where a frame can't be decoded.

    A leading skippable frame with the dictionary magic is loaded first; it may be
    compressed itself. Later skippable frames are passed over. A record too long to hold
    is passed over with an exception in its place. After a frame that can't be decoded
    nothing more of the file can be trusted, so reading stops there.
    """
    held, at = b"", 0

    def need(n: int) -> bool:
        nonlocal held
        while len(held) < n and (more := stream.read(max(READ_BYTES, n - len(held)))):
            held += more
        return len(held) >= n

    options: dict = {}
    while need(1):
        if need(8) and int.from_bytes(held[:4], "little") & ~0xF == 0x184D2A50:
            magic, size = struct.unpack("<II", held[:8])
            if not need(8 + size):
                yield at, ValueError("skippable frame is cut short")
                return
            if magic == DICTIONARY_MAGIC and not at:
                words = held[8 : 8 + size]
                if words[:4] == FRAME_MAGIC:
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                options = {"dict_data": zstandard.ZstdCompressionDict(words)}
            held, at = held[8 + size :], at + 8 + size
            continue
        reader = zstandard.ZstdDecompressor(**options).decompressobj()
        start, parts, total = at, [], 0
        try:
            while True:
                parts.append(reader.decompress(held))
                total += len(parts[-1])
                if total > MAX_BLOCK_BYTES:
                    parts.clear()
                at += len(held) - len(reader.unused_data)
                held = reader.unused_data
                if reader.eof:
                    break
                if not need(1):
                    raise ValueError("frame is cut short")
        except (zstandard.ZstdError, ValueError) as error:
            yield start, error
            return
        too_long = ValueError(f"record is longer than {MAX_BLOCK_BYTES} bytes")
        yield start, too_long if total > MAX_BLOCK_BYTES else b"".join(parts)


def read_record(data: bytes) -> dict:
    """Headers, payload length and digest of a record; ``problem`` says what is wrong with it, or is null."""
    found = dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "problem"))
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not re.fullmatch(rb"WARC/1\.[01]", version):
        return found | {"problem": "no WARC header"}
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}
    found |= {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
    }
    missing = [k for k in ("warc-record-id", "warc-type", "content-length") if k not in headers]
    if missing:
        return found | {"problem": f"header missing: {', '.join(missing)}"}
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        return found | {"problem": "Content-Length is no number"}
    size = int(headers["content-length"])
    if rest[size:] != b"\r\n\r\n":
        return found | {"problem": f"block is not {size} bytes long"}
    block, stated = rest[:size], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", http)
        if found["record_type"] == "revisit":
            # The payload lies in another record; this one states its length and digest.
            return found | {"payload_bytes": int(length[1]) if length else None, "payload_digest": stated}
        if length and int(length[1]) != len(payload):
            return found | {"payload_bytes": len(payload), "problem": "payload is not as long as its header says"}
    digest = payload_digest(payload)
    wrong = stated is not None and stated != digest
    return found | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": "payload digest differs" if wrong else None,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of the archives named in the column ``path``; see ``RECORDS``.

    Records that fail a check come back with their ``problem``; so does the place
    where an archive is cut short or damaged.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    schema = pa.schema([(n, pa.int64() if n in ("offset", "payload_bytes") else pa.string()) for n in names])

    def run(batches):
        for path in chain.from_iterable(b.column("path").to_pylist() for b in batches):
            with open_file(path) as stream:
                rows = []
                for offset, data in frames(stream):
                    found = read_record(data) if isinstance(data, bytes) else {"problem": str(data)}
                    rows.append({"path": path, "offset": offset} | found)
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(archives.select("path")).mapInArrow(run, RECORDS)


def page_records(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages``, read the archives back and return what they hold for each page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``problem``.
    """
    manifest = write_archives(pages, folder or new_run_dir(pages.sparkSession, "web_archives"))
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_archives(manifest).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "problem",
    )
