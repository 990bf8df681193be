"""Re-ingested archives replace all they left before; codes and links on hand-written input."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from tollway.operators.encoding import ordered_index
from tollway.plans import ingest
from tollway.sources.listings import cell_links, extract_links

DAY, OTHER = "20200307", "20200308"
LINE = "{time},01F0467N,01F0509N,31,{speed},2"


def archive(name: str, times: list[str], landed: int, cut: bool = False, speed: int = 80):
    """A made-up archive row: one member with a line for each time."""
    buffer, day = io.BytesIO(), name[-8:]
    text = "\n".join(LINE.format(time=t, speed=speed) for t in times).encode()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        info = tarfile.TarInfo(f"M05A/{day}/08/m05a_{day}_080000.csv")
        info.size = len(text)
        tar.addfile(info, io.BytesIO(text))
    content = gzip.compress(buffer.getvalue())
    content = content[: len(content) // 2] if cut else content
    return f"/landing/m05a/{name}.tar.gz", dt.datetime(2020, 4, landed), len(content), content


FULL = archive(f"zone=1/M05A_{DAY}", ["2020/03/07 08:00", "2020/03/08 00:05"], 1)
TWIN = archive(f"zone=2/M05A_{DAY}", ["2020/03/07 08:05"], 1, speed=60)


def frame(spark, *rows):
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_archive_landed_again_cut_short_leaves_no_rows(spark, tmp_out):
    assert ingest.run_ingest(spark, frame(spark, FULL, TWIN), tmp_out).readings.count() == 3
    again = archive(f"zone=1/M05A_{DAY}", ["2020/03/07 08:00"], 2, cut=True)
    assert ingest.run_ingest(spark, frame(spark, again), tmp_out).readings.count() == 1
    quarantine = lambda: ingest.stored_table(spark, f"{tmp_out}/quarantine/unreadable_archives").count()
    assert quarantine() == 1
    assert ingest.run_ingest(spark, frame(spark, FULL[:1] + (dt.datetime(2020, 4, 3),) + FULL[2:]), tmp_out).readings.count() == 3
    assert quarantine() == 0


def test_one_path_twice_in_a_batch_counts_once(spark, tmp_out):
    newer = archive(f"zone=1/M05A_{DAY}", ["2020/03/07 09:00"], 2)
    rows = ingest.run_ingest(spark, frame(spark, FULL, newer, FULL), tmp_out).readings.collect()
    assert [r["time"] for r in rows] == ["2020/03/07 09:00"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_codes_do_not_depend_on_exchange_reuse(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(300_000).select(F.lpad(F.col("id").cast("string"), 7, "0").alias("v"))
        coded = ordered_index(values.union(values.limit(1000)), "v", "code")
        assert coded.filter(F.col("v").cast("int") != F.col("code")).count() == 0
        assert coded.count() == 300_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


@pytest.mark.parametrize(
    ("cell", "links"),
    [
        ('<a data-href="wrong" href="right">x</a>', ["right"]),
        ("<a title=\"say href='no'\" HREF='yes&amp;1'>x</a>", ["yes&1"]),
        ("<div><div>x</div><a href=deep>x</a></div>", []),
        ("<span><a href=deep>x</a></span><a href=flat>x</a>", ["flat"]),
        ("<table><tr><td><a href=inner>x</a></td></tr></table><a href=after>x</a>", ["inner", "after"]),
        ("<!-- <a href=no>x</a> --><script>'<a href=no>'</script><br><a href=yes>x</a>", ["yes"]),
        ("<a name=x>no reference</a><a href>empty</a>", [""]),
        ("open<td><a href=next>x</a>", ["next"]),
    ],
)
def test_links_of_a_cell(cell, links):
    assert cell_links(f"<p><a href=outside>x</a><table><tr><td>{cell}</td></tr></table>") == links


def test_links_of_a_page_without_any(spark):
    pages = spark.createDataFrame([("http://a/b/", None), ("http://a/b/", "<tr><td><a href='../c'>")], "url string, html string")
    assert [tuple(r) for r in extract_links(pages).collect()] == [("http://a/b/", 1, "../c", "http://a/c")]
