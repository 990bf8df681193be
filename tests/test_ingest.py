"""Listing links, manifest and archive ingest against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
import tarfile
import tracemalloc
from html.parser import HTMLParser
from urllib.parse import urljoin

import duckdb
import pytest
from pyspark.sql import functions as F

from tollway.plans import ingest
from tollway.sources.tables import Tables


@pytest.fixture(params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


class _CellLinks(HTMLParser):
    """Collects hrefs of <a> elements whose parent element is a <td> inside a <tr>."""

    VOID = {"br", "img", "hr", "meta", "link", "input", "wbr", "col", "area", "base", "source"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and self.stack[-1:] == ["td"] and "tr" in self.stack:
            href = dict(attrs).get("href")
            if href is not None:
                self.hrefs.append(href)
        if tag not in self.VOID:
            self.stack.append(tag)

    def handle_endtag(self, tag):
        if tag in self.stack:
            while self.stack and self.stack.pop() != tag:
                pass


def _brute_links(tables_dir):
    con = duckdb.connect()
    out = []
    for url, html in con.execute(f"SELECT url, html FROM '{tables_dir}/listing_pages.parquet'").fetchall():
        p = _CellLinks()
        p.feed(html)
        out += [(url, i + 1, h, urljoin(url, h)) for i, h in enumerate(p.hrefs)]
    return sorted(out)


def test_extract_table_links(spark, tables_dir):
    got = sorted(tuple(r) for r in ingest.extract_table_links(spark, tables_dir).collect())
    assert got == _brute_links(tables_dir)


def test_archive_manifest(spark, tables_dir, tmp_out):
    df = ingest.archive_manifest(spark, tables_dir, out_dir=tmp_out)
    want = []
    for _, _, _, url in _brute_links(tables_dir):
        if "tar.gz" in url and url[-15:-11] == "2020":
            m = re.search(r"(.{8})\.tar\.gz", url)
            try:
                day = dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m and m.group(1).isdigit() else None
            except ValueError:
                day = None
            want.append((url, day))
    assert sorted(tuple(r) for r in df.collect()) == sorted(want)
    header = spark.read.text(f"{tmp_out}/manifest").filter(F.col("value") == "url").count()
    assert header >= 1


def _brute_ingest(tables_dir):
    """Readings of every archive, read directly with tarfile and plain string handling."""
    con = duckdb.connect()
    rows = []
    for path, content in con.execute(f"SELECT path, content FROM '{tables_dir}/archives.parquet'").fetchall():
        day = path[-15:-7]
        try:
            raw = gzip.decompress(content) if content else b""
            if not raw:
                continue
            members = []
            with tarfile.open(fileobj=io.BytesIO(raw), mode="r:") as tar:
                for m in tar.getmembers():
                    parts = m.name.split("/")
                    if m.isfile() and m.name.endswith(".csv") and ".." not in parts and not m.name.startswith("/") and day in parts[:-1]:
                        members.append((m.name, tar.extractfile(m).read().decode()))
        except (OSError, EOFError, tarfile.TarError):
            continue
        d = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
        for name, text in members:
            for line in text.split("\n"):
                line = line.rstrip("\r")
                if not line.strip():
                    continue
                f = line.split(",")
                if len(f) != 6:
                    continue
                if not all(x == "" or re.fullmatch(p, x) for x, p in zip(f[3:], [r"-?\d+", r"-?\d+(\.\d+)?", r"-?\d+"])):
                    continue
                nz = [x if x != "" else None for x in f]
                rows.append((d, name, nz[0], nz[1], nz[2],
                             None if nz[3] is None else int(nz[3]),
                             None if nz[4] is None else float(nz[4]),
                             None if nz[5] is None else int(nz[5]), d.year, d.month))
    return rows


def test_ingest_archives_matches_brute_force(spark, tables_dir, tmp_out):
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted((tuple(r) for r in ingest.ingest_archives(spark, tables_dir, out_dir=tmp_out).collect()), key=key)
    assert got == sorted(_brute_ingest(tables_dir), key=key)


def test_ingest_resumes_and_replaces(spark, odd_dir, tmp_out):
    archives = Tables(spark, odd_dir).archives
    first = ingest.run_ingest(spark, archives, tmp_out).readings.count()
    again = ingest.run_ingest(spark, archives, tmp_out)
    assert again.records.filter(F.col("kind") == "archive").count() == 0
    assert again.readings.count() == first
    relanded = archives.withColumn("modification_time", F.col("modification_time") + F.expr("INTERVAL 1 DAY"))
    third = ingest.run_ingest(spark, relanded, tmp_out)
    assert third.readings.count() == first
    quarantined = ingest.stored_table(spark, f"{tmp_out}/quarantine/unreadable_archives").select("path").distinct().count()
    assert quarantined >= 1


def test_archive_inventory_laws(spark, tables_dir):
    inv = {r["path"]: r for r in ingest.archive_inventory(spark, tables_dir).collect()}
    members = ingest.archive_members(spark, tables_dir)
    per = {r["path"]: (r["n"], r["r"], r["l"]) for r in members.groupBy("path").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("read"), 1)).alias("r"), F.sum("lines").alias("l")).collect()}
    brute = {}
    for row in _brute_ingest(tables_dir):
        brute[row[0]] = brute.get(row[0], 0) + 1
    for path, r in inv.items():
        if r["readable"]:
            assert (r["members"], r["read_members"]) == per[path][:2]
            assert r["accepted_lines"] + r["rejected_lines"] == per[path][2]
            assert r["accepted_lines"] == brute.get(r["archive_date"], 0)
        else:
            assert r["members"] is None and path not in per


def test_daily_csv_consolidation_loses_nothing(spark, tables_dir, tmp_out):
    got = ingest.daily_csv_consolidation(spark, tables_dir, out_dir=tmp_out)
    want = [(r[0], *r[2:8]) for r in _brute_ingest(tables_dir)]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)


def test_archive_coverage(spark, tables_dir):
    cov = ingest.archive_coverage(spark, tables_dir)
    assert cov.count() == 366
    totals = cov.agg(*[F.sum(c).alias(c) for c in ("archives", "rows")]).first()
    assert totals["archives"] == Tables(spark, tables_dir).archives.count()
    assert totals["rows"] == len(_brute_ingest(tables_dir))


def test_reconcile_archive_days(spark, odd_dir):
    df = ingest.reconcile_archive_days(spark, odd_dir)
    assert df.filter("matches != (archive_rows = table_rows AND archive_volume = table_volume)").count() == 0
    assert df.groupBy("date", "segment", "vehicle_type").count().filter("count > 1").count() == 0


def _land(tables_dir, landing):
    """Write each archive of the table as a file."""
    landing.mkdir()
    rows = duckdb.connect().execute(f"SELECT path, content FROM '{tables_dir}/archives.parquet'").fetchall()
    for path, content in rows:
        (landing / path.rsplit("/", 1)[-1]).write_bytes(content or b"")


def test_landed_archive_files_are_ingested_like_the_table(spark, tables_dir, tmp_path):
    _land(tables_dir, tmp_path / "landing")
    (tmp_path / "landing" / "M05A_20200101.tar.gz").write_bytes(b"")
    (tmp_path / "landing" / "notes.txt").write_bytes(b"no archive")
    run = ingest.ingest_landed_archives(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    table = ingest.ingest_archives(spark, tables_dir).filter("archive_date != DATE'2020-01-01'")
    rows = run.readings.filter("archive_date != DATE'2020-01-01'")
    assert rows.exceptAll(table).count() == 0 and table.exceptAll(rows).count() == 0
    refused = ingest.stored_table(spark, f"{tmp_path}/out/quarantine/unreadable_archives").collect()
    assert "empty" in {r["reason"] for r in refused if r["path"].endswith("M05A_20200101.tar.gz")}
    again = ingest.ingest_landed_archives(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert again.records.count() == 0 and again.readings.count() == run.readings.count()


def test_long_archives_are_read_in_pieces(tmp_path):
    from tollway.sources import archives

    line = b"2020/01/01 00:00,01F0005S,01F0061S,31,80.0,7\n"
    with tarfile.open(tmp_path / "M05A_20200101.tar.gz", "w:gz", compresslevel=1) as tar:
        info = tarfile.TarInfo("M05A/20200101/00/all.csv")
        info.size = len(line) * 500_000
        tar.addfile(info, io.BytesIO(line * 500_000))
    with open(tmp_path / "M05A_20200101.tar.gz", "rb") as packed:
        tracemalloc.start()
        n = sum(r["kind"] == "line" for r in archives._records(packed.name, packed))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert n == 500_000 and peak < 8 << 20 < info.size
