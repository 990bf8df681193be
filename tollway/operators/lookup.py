"""Joins of large tables to lookup tables.

A lookup side is broadcast only after its row count has been checked against a
bound; above the bound the join falls back to Spark's shuffle join (with
adaptive execution free to re-plan at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count stops reading once the bound is passed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting the lookup when its size allows.

    Repeated lookup keys multiply rows, as in any equi-join.
    """
    return df.join(bounded_broadcast(lookup, max_broadcast_rows), on, how)
