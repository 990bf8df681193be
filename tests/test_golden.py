"""Hand-written readings with known hourly features and training labels."""

from __future__ import annotations

import datetime as dt

from tollway.operators.cleaning import clean_readings
from tollway.operators.encoding import segment_dictionary
from tollway.operators.features import sort_features, yearly_features
from tollway.operators.rollup import hourly_rollup
from tollway.operators.training import training_table

# Made-up readings, one per rule: alias merge, plain mean, zero and null speed,
# other vehicle type, road and direction changes, elevated end, class bounds,
# a working Saturday, a long holiday, the excluded ramp and a climb.
READINGS = [
    ("2020/01/06 07:00", "01F0467S", "01F0509S", 31, 40.0, 10, 1),
    ("2020/01/06 07:05", "01F0467S", "01F0511S", 31, 60.0, 30, 1),
    ("2020/01/06 07:10", "01F0467S", "01F0511S", 31, 0.0, 7, 1),
    ("2020/01/06 07:15", "01F0467S", "01F0511S", 31, None, 3, 1),
    ("2020/01/06 07:00", "01F0467S", "01F0511S", 32, 85.0, 1, 1),
    ("2020/01/06 07:00", "01F0005S", "03F0006S", 31, 90.0, 5, 1),
    ("2020/01/06 07:00", "03F0006S", "03F0021N", 31, 90.0, 5, 1),
    ("2020/01/05 23:55", "01F0147S", "01H0163S", 31, 80.0, 4, 1),
    ("2020/02/15 08:00", "01F0509N", "01F0467N", 31, 49.0, 6, 2),
    ("2020/01/24 10:00", "01F0005S", "01F0017S", 31, 81.0, 9, 1),
    ("2020/01/06 07:00", "05F0438N", "05FR143N", 31, 70.0, 2, 1),
    ("2020/01/06 09:00", "05F0287S", "05F0309S", 31, 81.0, 8, 1),
]
SCHEMA = "time string, start_station string, end_station string, vehicle_type int, speed double, volume bigint, month int"

# date, hour, segment, direction, vehicle_type, volume, speed, weekday, segment_code, day_type
EXPECTED = [
    ("2020-01-05", 23, "01F0147S-01H0163S", 0, 31, 4, 80.0, 0, 1, 1),
    ("2020-01-06", 7, "01F0467S-01F0511S", 0, 31, 40, 50.0, 1, 2, 0),
    ("2020-01-06", 7, "01F0467S-01F0511S", 0, 32, 1, 85.0, 1, 2, 0),
    ("2020-01-06", 9, "05F0287S-05F0309S", 0, 31, 8, 81.0, 1, 4, 0),
    ("2020-01-06", 7, "05F0438N-05FR143N", 1, 31, 2, 70.0, 1, 5, 0),
    ("2020-01-24", 10, "01F0005S-01F0017S", 0, 31, 9, 81.0, 5, 0, 2),
    ("2020-02-15", 8, "01F0511N-01F0467N", 1, 31, 6, 49.0, 6, 3, 0),
]

# segment: (climb, elevated, speed_class) of the rows that are trained on
TRAINED = {
    "01F0147S-01H0163S": (0, 1, 1),
    "01F0467S-01F0511S": (0, 0, 1),
    "05F0287S-05F0309S": (1, 0, 2),
    "01F0511N-01F0467N": (0, 0, 0),
}


def _features(spark):
    readings = spark.createDataFrame(READINGS, SCHEMA)
    day_types = spark.createDataFrame([(0, 20200124, 2), (1, 20200215, 0)], "row_index bigint, date_start int, day_type int")
    hourly = hourly_rollup(clean_readings(readings))
    return sort_features(yearly_features(hourly, day_types, segment_dictionary(hourly)))


def test_golden_hourly_features(spark):
    rows = _features(spark).collect()
    got = [
        (r["date"].isoformat(), r["hour"], r["segment"], r["direction"], r["vehicle_type"], r["volume"],
         r["speed"], r["weekday"], r["segment_code"], r["day_type"])
        for r in rows
    ]
    assert sorted(got) == sorted(EXPECTED)
    assert all(r["year"] == 2020 and r["month"] == r["date"].month for r in rows)
    order = [(r["date"], r["segment_code"], r["hour"], r["vehicle_type"]) for r in rows]
    assert order == sorted(order)


def test_golden_training_rows(spark):
    climbs = spark.createDataFrame([("05F0287S-05F0309S", 1)], "segment string, climb int")
    rows = training_table(_features(spark), climbs).collect()
    got = {r["segment"]: (r["climb"], r["elevated"], r["speed_class"]) for r in rows}
    assert got == TRAINED
    assert len(rows) == len(TRAINED)
    assert all(r["date"] != dt.date(2020, 1, 24) for r in rows)
