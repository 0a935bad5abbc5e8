"""Derived flight columns and their value counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.flight import LONG_HAUL_MILES, day_part, is_long_haul

# Columns needed to spot-check the derived values.
PREVIEW_COLUMNS = [
    "flight_date",
    "airline",
    "origin_airport",
    "destination_airport",
    "distance",
    "is_long_haul",
    "departure_hour",
    "day_part",
]


def enrich(flights: DataFrame, long_haul_miles: float = LONG_HAUL_MILES) -> DataFrame:
    """Add ``is_long_haul`` and ``day_part``; neither is ever null."""
    derived_columns = {
        "is_long_haul": is_long_haul(long_haul_miles),
        "day_part": day_part(),
    }
    return flights.withColumns(derived_columns)


def long_haul_counts(
    flights: DataFrame, long_haul_miles: float = LONG_HAUL_MILES
) -> DataFrame:
    """Count flights by ``is_long_haul``."""
    return enrich(flights, long_haul_miles).groupBy("is_long_haul").count()


def day_part_counts(flights: DataFrame) -> DataFrame:
    """Count flights by the day part of their scheduled departure, sorted alphabetically."""
    return enrich(flights).groupBy("day_part").count().orderBy("day_part")


def enrichment_counts(flights: DataFrame) -> DataFrame:
    """Count flights by each derived column in one pass; the ungrouped column is null in each row."""
    derived_columns = ["is_long_haul", "day_part"]
    pair_counts = enrich(flights).groupBy(*derived_columns).count()
    grouped = pair_counts.groupingSets(
        [[name] for name in derived_columns], *derived_columns
    )
    return grouped.agg(F.sum("count").alias("count"))
