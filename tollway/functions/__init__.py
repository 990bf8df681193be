"""Column expressions used across the library.

Every function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation and
Catalyst can push them down or fold them.
"""

from tollway.functions.calendar import (
    resolve_day_type,
    weekday_of,
    yyyymmdd_to_date,
)
from tollway.functions.stations import (
    STATION_ALIASES,
    direction_code,
    direction_letter,
    is_elevated,
    remap_station,
    road_of,
    segment_id,
    segment_status,
)
from tollway.functions.time import parse_reading_time
from tollway.functions.classes import speed_class

__all__ = [
    "STATION_ALIASES",
    "direction_code",
    "direction_letter",
    "is_elevated",
    "parse_reading_time",
    "remap_station",
    "resolve_day_type",
    "road_of",
    "segment_id",
    "segment_status",
    "speed_class",
    "weekday_of",
    "yyyymmdd_to_date",
]
