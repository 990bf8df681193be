"""Speed classes the classifier predicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class bounds in km/h: below 50 is congested (0), 50 to 80 inclusive is slow (1), above is free flow (2).
CONGESTED_BELOW = 50.0
FREE_FLOW_ABOVE = 80.0


def speed_class(
    speed: Column | str, low: float = CONGESTED_BELOW, high: float = FREE_FLOW_ABOVE
) -> Column:
    """0 below ``low``; 1 from ``low`` to ``high`` inclusive; 2 otherwise (NaN included)."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return F.when(s < low, F.lit(0)).when(s <= high, F.lit(1)).otherwise(F.lit(2))
