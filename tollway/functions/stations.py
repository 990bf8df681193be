"""Gantry and segment expressions.

A gantry ID has eight characters: road (two digits), kind (``F`` main line,
``H`` elevated), a four-character mileage code and a direction letter. A road
segment is written ``START-END``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Renumbered gantries: the old ID on the left is the same gantry as the new ID on the right.
STATION_ALIASES = {"01F0509S": "01F0511S", "01F0509N": "01F0511N"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remap_station(station: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace renumbered gantry IDs by their current ID (exact text match)."""
    aliases = STATION_ALIASES if aliases is None else aliases
    s = _col(station)
    out = s
    for old, new in aliases.items():
        out = F.when(s == F.lit(old), F.lit(new)).otherwise(out)
    return out


def segment_id(start: Column | str, end: Column | str) -> Column:
    """``START-END``; null when either station is null."""
    return F.concat(_col(start), F.lit("-"), _col(end))


def road_of(station_or_segment: Column | str) -> Column:
    """Road number: characters 1-2."""
    return F.substring(_col(station_or_segment), 1, 2)


def direction_letter(station: Column | str) -> Column:
    """Direction letter of a gantry: character 8."""
    return F.substring(_col(station), 8, 1)


def direction_code(start: Column | str) -> Column:
    """0 when the start gantry ends in ``S`` (southbound), otherwise 1."""
    return F.when(_col(start).endswith("S"), F.lit(0)).otherwise(F.lit(1))


def segment_status(start: Column | str, end: Column | str) -> Column:
    """``valid``, ``other_road`` or ``other_direction`` for a pair of (remapped) gantries."""
    s, e = _col(start), _col(end)
    return (
        F.when(road_of(s) != road_of(e), F.lit("other_road"))
        .when(direction_letter(s) != direction_letter(e), F.lit("other_direction"))
        .otherwise(F.lit("valid"))
    )


def is_elevated(segment: Column | str) -> Column:
    """1 when either gantry of ``START-END`` is on an elevated road (kind ``H``), else 0."""
    seg = _col(segment)
    return F.when(
        (F.substring(seg, 3, 1) == "H") | (F.substring(seg, 12, 1) == "H"), F.lit(1)
    ).otherwise(F.lit(0))
