"""Parsing of the interval-start text of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year/month/day hour:minute with optional :second; month, day and hour may be
# written with one or two digits, the year with four, minutes and seconds with two.
READING_TIME_PATTERN = r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}(?::\d{2})?\z"


def parse_reading_time(time: Column | str) -> Column:
    """Parse a reading's time text into a ``TIMESTAMP_NTZ``; null when it is not valid.

    Surrounding blanks are ignored. The value must have the shape of
    ``READING_TIME_PATTERN``, name a real calendar date, an hour 0-23 and
    minutes and seconds 0-59; anything else (dashes, ``24:00``, ``NA``, an empty
    string) becomes null instead of raising, so one bad row never fails a job.

    One regular-expression test checks the shape and one cast does the rest. The
    type has no time zone, so the result does not depend on the session's.
    """
    text = F.trim(F.col(time) if isinstance(time, str) else time)
    return F.when(text.rlike(READING_TIME_PATTERN), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
