"""Links in stored directory-listing pages.

A page is parsed once, in a vectorised pandas UDF that returns the links standing
directly in a table cell. Everything after that runs on Spark's built-in functions.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements without content, which never hold a link.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a new row or cell closes, up to the table they stand in.
_CLOSED_BY = {"tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "tbody": ("tbody", "thead", "tfoot"), "a": ("a",)}


class _CellLinks(HTMLParser):
    """Collects the ``href`` of each ``<a>`` whose parent is a ``<td>`` inside a ``<tr>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hrefs: list[str] = []

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...] = ("table",)) -> None:
        """Close the innermost open element of ``tags``, and all inside it, unless one of ``until`` is nearer."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] in tags:
                del self.open[i:]
                return
            if self.open[i] in until:
                return

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSED_BY:
            self._close(_CLOSED_BY[tag], ("table", "td", "th") if tag == "a" else ("table",))
        if tag == "a" and self.open[-1:] == ["td"] and "tr" in self.open:
            href = next((value or "" for name, value in attrs if name == "href"), None)
            if href is not None:
                self.hrefs.append(href)
        if tag not in _VOID:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        structural = tag in ("td", "th", "tr", "tbody", "thead", "tfoot")
        self._close((tag,), () if tag == "table" else ("table",) if structural else ("table", "td", "th"))


def cell_links(html: str | None) -> list[str]:
    """``href`` values of the links directly in table cells, in document order, entities decoded."""
    parser = _CellLinks()
    parser.feed(html or "")
    parser.close()
    return parser.hrefs


def _absolute(base: str | None, href: str) -> str | None:
    try:
        return urljoin(base or "", href)
    except ValueError:
        return None


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("href", "url")])))
def _links(base: pd.Series, html: pd.Series) -> pd.Series:
    return pd.Series([[{"href": h, "url": _absolute(b, h)} for h in cell_links(t)] for b, t in zip(base, html, strict=True)])


def extract_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per ``<a href>`` that is a direct child of a ``<td>`` inside a ``<tr>``.

    Columns: ``page_url``, ``position`` (1, 2, 3 in document order within the
    page), ``href`` (entities decoded) and ``url`` (absolute; null when ``href``
    is no valid reference).
    """
    found = pages.select(F.col(url_col).alias("page_url"), F.posexplode(_links(url_col, html_col)).alias("_pos", "_link"))
    return found.select("page_url", (F.col("_pos") + 1).cast("int").alias("position"), "_link.href", "_link.url")


def select_archives(links: DataFrame, year: int = 2020) -> DataFrame:
    """Daily archive links of ``year``: the URL contains ``tar.gz`` and its year sits 15 characters from the end."""
    url = F.col("url")
    return links.filter(url.contains("tar.gz") & (F.substring(url, -15, 4) == F.lit(str(year))))


def archive_date(name: F.Column | str) -> F.Column:
    """The eight characters before ``.tar.gz`` read as ``yyyyMMdd``; null when not a real date."""
    col = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(col, r"(.{8})\.tar\.gz", 1)
    return F.when(digits.rlike(r"^\d{8}$"), F.try_to_date(digits, "yyyyMMdd"))


MANIFEST_SCHEMA = "url string"


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Save the archive URLs as a one-column CSV with the header ``url``."""
    manifest.select("url").write.mode("overwrite").option("header", True).csv(path)


def read_manifest(spark, path: str) -> DataFrame:
    """Read a saved manifest back with its declared schema."""
    return spark.read.schema(MANIFEST_SCHEMA).option("header", True).csv(path)
