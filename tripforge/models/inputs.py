"""Shared feature expressions that produce non-null, finite and bounded model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripforge.plans.silver import pickup_hour, route_date


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Null maps to ``low`` and NaN to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def log_miles() -> Column:
    """Return the natural log of the clipped trip distance."""
    return F.log(clip(F.col("trip_distance"), 0.05, 100.0))


def traffic_period() -> Column:
    """Return the pickup hour, offset by 24 on weekends because they have no rush hour."""
    return pickup_hour() + F.when(F.weekday(route_date()) >= 5, 24).otherwise(0)
