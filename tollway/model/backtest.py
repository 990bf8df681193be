"""How well each month's speed classes could have been forecast from the months before it.

The classifier is a table of how often each class occurred, from broad situations to narrow ones.
A narrow situation that was seldom seen leans on the broader one. Such tables add up over time, so
one pass gives the state of the classifier before every month, and no month is learned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollway.operators.training import FEATURES, LABEL

CLASSES = range(3)
#: Situations from broad to narrow. The last one tells apart all that the features tell apart.
SITUATIONS = (
    (),
    ("direction", "elevated", "climb", "hour", "day_type"),
    ("segment_code", "climb"),
    ("segment_code", "climb", "hour"),
    ("segment_code", "climb", "hour", "day_type"),
    ("segment_code", "climb", "hour", "day_type", "weekday"),
    FEATURES,
)
#: The broader situation counts as this many rows of the narrower one.
PRIOR_ROWS = 2.0


def class_counts(training: DataFrame) -> DataFrame:
    """Rows of each speed class (``n_0`` to ``n_2``) per ``period`` (``yyyymm``), segment and feature values."""
    period = (F.year("date") * 100 + F.month("date")).alias("period")
    counts = [F.count_if(F.col(LABEL) == c).alias(f"n_{c}") for c in CLASSES]
    return training.groupBy(period, "segment", *FEATURES).agg(*counts)


def with_earlier(rows: DataFrame, counts: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """``rows`` of ``counts`` with the array ``name``: the rows of each class with the same ``keys`` in earlier periods."""
    before = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    # One row per period and situation, so no window holds more rows than there are months.
    months = counts.groupBy("period", *keys).agg(*(F.sum(f"n_{c}").alias(f"n_{c}") for c in CLASSES))
    earlier = F.array(*(F.coalesce(F.sum(f"n_{c}").over(before), F.lit(0)) for c in CLASSES))
    months = months.select(F.col("period").alias("_period"), *(F.col(k).alias(f"_{k}") for k in keys), earlier.alias(name))
    same = F.col("period") == F.col("_period")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(months, same).select(*rows.columns, name)


def total(seen: str) -> Column:
    return sum((F.get(seen, F.lit(c)) for c in CLASSES), F.lit(0))


def blend(seen: str, broader: Column) -> Column:
    """The share of each class among the rows ``seen``, which lean on the ``broader`` shares where they are few."""
    return F.zip_with(seen, broader, lambda n, share: (n + PRIOR_ROWS * share) / (total(seen) + PRIOR_ROWS))


def most_frequent(shares: str) -> Column:
    """The class with the highest value, the lower one where several tie."""
    return (F.array_position(shares, F.array_max(shares)) - 1).cast("int")


def month_by_month(counts: DataFrame) -> DataFrame:
    """One row for each month of ``counts`` (see ``class_counts``) but the first: how its forecast fared.

    ``n_usual`` counts the rows of the class that was most frequent earlier at the same segment, hour
    and day type, or anywhere if that is new. ``counts`` is read several times, so store it first.
    """
    known = counts
    for i, keys in enumerate(SITUATIONS):
        known = with_earlier(known, counts, keys, f"seen_{i}")
    known = with_earlier(known, counts, ("segment", "hour", "day_type"), "seen_here")
    known = known.withColumn("shares", blend("seen_0", F.array(*(F.lit(1 / len(CLASSES)) for _ in CLASSES))))
    for i in range(1, len(SITUATIONS)):
        known = known.withColumn("shares", blend(f"seen_{i}", F.col("shares")))
    usual = F.when(F.array_max("seen_here") > 0, most_frequent("seen_here")).otherwise(most_frequent("seen_0"))
    rows = F.array(*(f"n_{c}" for c in CLASSES))
    all_rows = sum((F.col(f"n_{c}") for c in CLASSES), F.lit(0))
    return (
        known.groupBy("period")
        .agg(
            F.first(total("seen_0")).alias("n_train"),
            F.sum(all_rows).alias("n_rows"),
            F.sum(F.get(rows, most_frequent("shares"))).alias("n_correct"),
            F.sum(F.get(rows, usual)).alias("n_usual"),
        )
        .filter("n_train > 0")
        .select(
            F.floor(F.col("period") / 100).cast("int").alias("year"),
            (F.col("period") % 100).alias("month"),
            "n_train",
            "n_rows",
            "n_correct",
            (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
            "n_usual",
        )
    )
