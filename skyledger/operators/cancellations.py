"""Cancellation reports by origin airport. Only a flag of exactly 1 counts as cancelled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    row_number,
    unix_date,
)

from skyledger.functions.flight import is_cancelled
from skyledger.functions.measures import all_not_null, percentage_of_rows
from skyledger.operators.lookups import with_airport_name
from skyledger.schemas import CANCELLATION_REASONS


def airport_rates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the cancellation percentage per origin airport; null origins form their own group."""
    return with_airport_name(
        _aggregate_cancellations(flights, "origin_airport"), airports
    )


def top_airports(flights: DataFrame, airports: DataFrame, top: int = 20) -> DataFrame:
    """Return the top airports by cancellation percentage, breaking ties by code (nulls last)."""
    sort_order = [desc("cancellation_percentage"), asc_nulls_last("origin_airport")]
    return airport_rates(flights, airports).orderBy(*sort_order).limit(top)


def reasons_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count cancellations per airport, with a column per documented reason and ``by_unknown``."""
    reason_counts = {
        f"by_{reason}": count_if(col("cancellation_reason") == code)
        for code, reason in CANCELLATION_REASONS.items()
    }
    airport_counts = (
        flights.where(is_cancelled())
        .groupBy("origin_airport")
        .agg(
            F.count("*").alias("cancelled_flights"),
            *(count.alias(name) for name, count in reason_counts.items()),
            (F.count("*") - sum(reason_counts.values())).alias("by_unknown"),
        )
    )
    return with_airport_name(airport_counts, airports)


def find_disruption_streaks(
    flights: DataFrame, min_percent: int = 10, min_days: int = 2
) -> DataFrame:
    """Find consecutive days when an airport cancelled at least ``min_percent`` of departures."""
    daily_key = ["origin_airport", "flight_date"]
    disrupted_days = _aggregate_cancellations(
        flights.where(all_not_null(*daily_key)), *daily_key
    ).where(col("cancelled_flights") * 100 >= col("total_flights") * min_percent)
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    date_window = Window.partitionBy("origin_airport").orderBy("flight_date")
    return (
        disrupted_days.withColumn(
            "spell", unix_date("flight_date") - row_number().over(date_window)
        )
        .groupBy("origin_airport", "spell")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("total_flights").alias("total_flights"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
        )
        .where(col("day_count") >= min_days)
        .drop("spell")
    )


def _aggregate_cancellations(flights: DataFrame, *group_columns: str) -> DataFrame:
    return flights.groupBy(*group_columns).agg(
        F.count("*").alias("total_flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        percentage_of_rows(is_cancelled()).alias("cancellation_percentage"),
    )
