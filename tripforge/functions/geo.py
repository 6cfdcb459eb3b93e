"""Coordinates and distances. A point is a (longitude, latitude) pair of column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripforge.functions.amounts import finite_or_null

Point = tuple[str, str]

EARTH_RADIUS_MILES = 3958.8


def has_valid_coordinates(point: Point) -> Column:
    """Check that both coordinates are finite and nonzero. Meters send 0 without a GPS fix."""
    longitude, latitude = point
    return (finite_or_null(longitude) != 0) & (finite_or_null(latitude) != 0)


def great_circle_miles(start: Point, end: Point) -> Column:
    """Return the haversine distance in miles, or null if either point has invalid coordinates."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(name) for name in (*start, *end))
    lat_term = F.sin((lat_b - lat_a) / 2) ** 2
    lon_term = F.sin((lon_b - lon_a) / 2) ** 2
    haversine = F.least(lat_term + F.cos(lat_a) * F.cos(lat_b) * lon_term, F.lit(1.0))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(haversine))
    return F.when(has_valid_coordinates(start) & has_valid_coordinates(end), miles)
