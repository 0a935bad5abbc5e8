"""General-purpose numeric column expressions and aggregates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_MILES = 3958.8


def all_not_null(*col_names: str) -> Column:
    """Check whether all given columns are non-null. Unlike ``dropna``, treats NaN as a value."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def is_finite(value: Column) -> Column:
    """Check whether the value is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def percentage(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(value, total) * 100


def percentage_of_rows(condition: Column) -> Column:
    """Return the percentage of rows in a group that match ``condition``."""
    return percentage(count_if(condition), count("*"))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``; return 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of latitude and longitude in degrees."""
    lat_term = sin(radians(end["latitude"] - start["latitude"]) / 2)
    lon_term = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(lat_term * lat_term + cos_lat_product * lon_term * lon_term)
    return (
        2 * EARTH_RADIUS_MILES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )
