"""Training rows for the speed classifier and their seeded split into sides and folds.

Split and fold membership is a fixed function of the row key (date, hour,
segment) and a seed: the first 32 bits of an MD5 digest of the seed and the
key. It depends on nothing else (not on partitioning, row order or reruns),
rows sharing a key always land together, and the same digest is available in
other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollway.functions import direction_code, is_elevated, road_of, speed_class
from tollway.operators.lookup import join_lookup

CAR = 31
LONG_HOLIDAY = 2
# A ramp segment the classifier is not trained on.
EXCLUDED_SEGMENTS = ("05F0438N-05FR143N",)
FEATURES = ("direction", "hour", "month", "weekday", "day_type", "segment_code", "climb", "elevated")
LABEL = "speed_class"
ROW_KEY = ("date", "hour", "segment")
SPLIT_SEED = 20
FOLD_SEED = 5
TEST_PERCENT = 10
N_FOLDS = 5

TRAINING_COLUMNS = (
    "date",
    "hour",
    "segment",
    "direction",
    "month",
    "weekday",
    "day_type",
    "segment_code",
    "climb",
    "elevated",
    "speed",
    "speed_class",
)


def climb_lookup(climbs: DataFrame) -> DataFrame:
    """``(segment, climb)`` rows of the climb list, segment text taken exactly as given."""
    return climbs.select("segment", F.col("climb").cast("int").alias("climb"))


def training_table(
    features: DataFrame,
    climbs: DataFrame,
    vehicle_type: int = CAR,
    exclude_day_types=(LONG_HOLIDAY,),
    exclude_segments=EXCLUDED_SEGMENTS,
) -> DataFrame:
    """Car hourly features without long holidays and excluded segments, with climb,
    elevated flag and class label.

    A segment listed twice in the climb list doubles its rows; an unlisted one
    gets climb 0. Segment codes are kept from the features, not renumbered.
    """
    rows = features.filter(
        (F.col("vehicle_type") == vehicle_type)
        & (F.col("day_type").isNull() | ~F.col("day_type").isin(list(exclude_day_types)))
        & (F.col("segment").isNull() | ~F.col("segment").isin(list(exclude_segments)))
    )
    joined = join_lookup(rows, climb_lookup(climbs), "segment", how="left")
    return joined.select(
        "date",
        "hour",
        "segment",
        "direction",
        "month",
        "weekday",
        "day_type",
        "segment_code",
        F.coalesce(F.col("climb"), F.lit(0)).cast("int").alias("climb"),
        is_elevated("segment").alias("elevated"),
        "speed",
        speed_class("speed").alias("speed_class"),
    )


def segment_attributes(dictionary: DataFrame, climbs: DataFrame) -> DataFrame:
    """Road segment dimension: road, direction, elevated flag, climb flag and code."""
    joined = join_lookup(dictionary, climb_lookup(climbs).distinct(), "segment", how="left")
    return joined.select(
        "segment",
        "segment_code",
        road_of("segment").alias("road"),
        direction_code(F.substring_index("segment", "-", 1)).alias("direction"),
        is_elevated("segment").alias("elevated"),
        F.coalesce(F.col("climb"), F.lit(0)).cast("int").alias("climb"),
    ).distinct()


def speed_class_balance(training: DataFrame) -> DataFrame:
    """Rows and share of each speed class per month."""
    counts = training.groupBy("month", "speed_class").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("month")))


def key_bucket(seed: int | str, buckets: int, key=ROW_KEY) -> F.Column:
    """``0 .. buckets-1`` from the first 32 bits of MD5 of the seed and the row key."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in key])
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(bits, F.lit(buckets)).cast("int")


def split_train_test(training: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Every training row with ``is_test``: a seeded, unstratified split by row key."""
    return training.withColumn("is_test", key_bucket(seed, 100) < test_percent)


def assign_folds(train_side: DataFrame, seed: int | str = f"fold-{FOLD_SEED}", k: int = N_FOLDS) -> DataFrame:
    """Training-side rows with ``fold`` 0..k-1 from a seed distinct from the split's."""
    return train_side.withColumn("fold", key_bucket(seed, k))


def feature_matrix(training: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Row reference, the features as an array of doubles in fixed order, and the label."""
    return training.select(
        "date",
        "hour",
        "segment",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def _key_bucket_sql(seed: str, buckets: int) -> str:
    text = f"concat_ws('|', '{seed}', CAST(date AS VARCHAR), CAST(hour AS VARCHAR), segment)"
    return f"CAST(('0x' || substr(md5({text}), 1, 8))::BIGINT % {buckets} AS INTEGER)"


def training_table_sql() -> str:
    from tollway.operators.features import YEARLY_FEATURES_SQL

    excluded = ", ".join(f"'{s}'" for s in EXCLUDED_SEGMENTS)
    return f"""
SELECT f.date, f.hour, f.segment, f.direction, f.month, f.weekday, f.day_type, f.segment_code,
       CAST(coalesce(c.climb, 0) AS INTEGER) AS climb,
       CASE WHEN substring(f.segment, 3, 1) = 'H' OR substring(f.segment, 12, 1) = 'H' THEN 1 ELSE 0 END
         AS elevated,
       f.speed,
       CASE WHEN f.speed < 50 THEN 0 WHEN f.speed <= 80 THEN 1 ELSE 2 END AS speed_class
FROM ({YEARLY_FEATURES_SQL}) f LEFT JOIN climbs c ON f.segment = c.segment
WHERE f.vehicle_type = 31 AND f.day_type <> 2 AND f.segment NOT IN ({excluded})
"""


TRAINING_TABLE_SQL = training_table_sql()

SPEED_CLASS_BALANCE_SQL = f"""
SELECT month, speed_class, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM ({TRAINING_TABLE_SQL}) t GROUP BY month, speed_class
"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT *, {_key_bucket_sql(str(SPLIT_SEED), 100)} < {TEST_PERCENT} AS is_test FROM ({TRAINING_TABLE_SQL}) t
"""

ASSIGN_CV_FOLDS_SQL = f"""
SELECT * EXCLUDE (is_test), {_key_bucket_sql(f'fold-{FOLD_SEED}', N_FOLDS)} AS fold
FROM ({SPLIT_TRAIN_TEST_SQL}) s WHERE NOT is_test
"""

FEATURE_MATRIX_SQL = f"""
SELECT date, hour, segment,
       [CAST(direction AS DOUBLE), CAST(hour AS DOUBLE), CAST(month AS DOUBLE), CAST(weekday AS DOUBLE),
        CAST(day_type AS DOUBLE), CAST(segment_code AS DOUBLE), CAST(climb AS DOUBLE),
        CAST(elevated AS DOUBLE)] AS features,
       CAST(speed_class AS DOUBLE) AS label
FROM ({TRAINING_TABLE_SQL}) t
"""


def _segment_attributes_sql() -> str:
    from tollway.operators.encoding import SEGMENT_CODES_SQL

    return f"""
SELECT DISTINCT d.segment, d.segment_code, substring(d.segment, 1, 2) AS road,
       CASE WHEN split_part(d.segment, '-', 1) LIKE '%S' THEN 0 ELSE 1 END AS direction,
       CASE WHEN substring(d.segment, 3, 1) = 'H' OR substring(d.segment, 12, 1) = 'H' THEN 1 ELSE 0 END
         AS elevated,
       CAST(coalesce(c.climb, 0) AS INTEGER) AS climb
FROM ({SEGMENT_CODES_SQL}) d LEFT JOIN climbs c ON d.segment = c.segment
"""


SEGMENT_ATTRIBUTES_SQL = _segment_attributes_sql()
