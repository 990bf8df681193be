"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(value: Column | str) -> Column:
    """Read an integer or text ``yyyyMMdd`` as a date; null unless it is eight digits naming a real date."""
    text = _col(value).cast("string")
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def weekday_of(date: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(date)) - 1


def resolve_day_type(listed: Column | str, weekday: Column | str) -> Column:
    """A calendar value wins; otherwise 1 on Saturday and Sunday and 0 on other days."""
    wd = _col(weekday)
    return F.coalesce(
        _col(listed).cast("int"), F.when(wd.isin(0, 6), F.lit(1)).otherwise(F.lit(0))
    )
