"""Shared column expressions that define the business rules for flight data."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trunc, when

from skyledger.functions.measures import is_finite

LONG_HAUL_MILES = 1000
CRUISE_SPEED_MPH = 500

# Start hour (inclusive) and end hour (exclusive) of each time-of-day bucket. Other hours are night.
DAY_PARTS = {"Morning": (6, 12), "Day": (12, 18), "Evening": (18, 24)}
NIGHT = "Night"

# Display labels for the time-of-day report.
BILINGUAL_LABELS = {
    "Morning": "Утро/Morning",
    "Day": "День/Day",
    "Evening": "Вечер/Evening",
    "Night": "Ночь/Night",
}

# Tail numbers that indicate an unknown aircraft.
PLACEHOLDER_TAIL_NUMBERS = ["", "UNKNOWN"]


def is_long_haul(threshold_miles: float = LONG_HAUL_MILES) -> Column:
    """Check whether the distance exceeds the threshold.

    False for null. True for NaN, which Spark orders above every other number.
    """
    return coalesce(col("distance") > threshold_miles, lit(False))


def day_part(
    labels: Mapping[str, str] | None = None, unknown: str | None = None
) -> Column:
    """Return the time-of-day bucket for the scheduled departure hour.

    ``labels`` overrides the bucket names. A null or out-of-range hour maps to ``unknown`` if
    provided, otherwise to night.
    """
    labels = labels or {}
    hour = col("departure_hour")
    night = labels.get(NIGHT, NIGHT)
    cases = [
        when((hour >= start) & (hour < end), labels.get(bucket, bucket))
        for bucket, (start, end) in DAY_PARTS.items()
    ]
    return coalesce(
        *cases, when((hour >= 0) & (hour < 24), night).otherwise(unknown or night)
    )


def mean_delay() -> Column:
    """Return the mean of a flight's departure and arrival delays, or null if either is null."""
    return (col("departure_delay").cast("double") + col("arrival_delay")) / 2


def flight_hours(miles: Column, speed_mph: float = CRUISE_SPEED_MPH) -> Column:
    """Estimate flight hours from distance, since the data has no flight durations."""
    return miles / speed_mph


def flight_month() -> Column:
    """Truncate the flight date to the first day of the month."""
    return trunc("flight_date", "month").alias("flight_month")


def is_delayed() -> Column:
    """Check whether the flight departed after its scheduled time."""
    return col("departure_delay") > 0


def is_cancelled() -> Column:
    """Check whether the ``cancelled`` flag is 1. Null and invalid values do not match."""
    return col("cancelled") == 1


def was_flown() -> Column:
    """Check whether the ``cancelled`` flag is 0. Null and invalid values do not match."""
    return col("cancelled") == 0


def has_valid_distance() -> Column:
    """Check whether the distance is finite and positive."""
    return (col("distance") > 0) & is_finite(col("distance"))


def has_known_aircraft() -> Column:
    """Check whether the tail number is neither null nor a placeholder."""
    return ~col("tail_number").isin(PLACEHOLDER_TAIL_NUMBERS)


def has_valid_route() -> Column:
    """Check whether the origin and destination are non-null and different."""
    return col("origin_airport") != col("destination_airport")


def is_valid_hour(col_name: str) -> Column:
    """Check whether the column holds an hour from 0 to 23."""
    return col(col_name).between(0, 23)


def has_valid_schedule() -> Column:
    """Check whether the flight date is non-null and both scheduled hours are valid."""
    has_date = col("flight_date").isNotNull()
    return has_date & is_valid_hour("departure_hour") & is_valid_hour("arrival_hour")


def lands_same_day() -> Column:
    """Check whether the flight arrives on its departure date.

    All hours share one time zone, so an arrival hour before the departure hour means the next day.
    """
    return col("arrival_hour") >= col("departure_hour")
