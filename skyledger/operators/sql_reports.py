"""Spark SQL reports that query the loaded flights through temporary views."""

from pyspark.sql import DataFrame

from skyledger.functions.flight import CRUISE_SPEED_MPH
from skyledger.operators.lookups import with_airline_name

_FLIGHT_TIME_SQL = """
    WITH miles AS (
        SELECT airline, count(*) AS total_flights, sum(distance) AS total_distance_miles
        FROM flights
        WHERE distance IS NOT NULL
        GROUP BY airline
    )
    SELECT *, round(total_distance_miles / :speed_mph, 2) AS total_flight_time_hours
    FROM miles
"""

# Both ratios use decimal arithmetic so that exact halves round away from zero.
_AIRLINE_STATS_SQL = """
    WITH totals AS (
        SELECT airline,
               count(*) AS count,
               cast(sum(departure_delay) AS DECIMAL(24, 4)) AS minutes,
               count(departure_delay) AS timed
        FROM flights
        GROUP BY airline
    )
    SELECT airline, count, double(round(try_divide(minutes, timed), 2)) AS avg_delay
    FROM totals
    ORDER BY count DESC, airline NULLS LAST
    LIMIT :top
"""

_CANCELLATION_STATS_SQL = """
    WITH totals AS (
        SELECT origin_airport,
               count(*) AS flights,
               cast(count_if(cancelled = 1) AS DECIMAL(16)) AS cancelled
        FROM flights
        GROUP BY origin_airport
    )
    SELECT origin_airport, flights, double(round(cancelled * 100 / flights, 2)) AS cancel_pct
    FROM totals
    ORDER BY cancel_pct DESC, origin_airport NULLS LAST
    LIMIT :top
"""


def run_sql(
    statement: str, views: dict[str, DataFrame], **parameters: object
) -> DataFrame:
    """Run SQL against ``views``, binding ``parameters`` to its ``:name`` markers.

    The temporary views remain registered in the session for later queries.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(views.values())).sparkSession
    return spark.sql(statement, args=parameters)


def flight_time(
    flights: DataFrame, airlines: DataFrame, speed_mph: float = CRUISE_SPEED_MPH
) -> DataFrame:
    """Return total flights, miles and estimated hours per airline, ordered by hours descending.

    Flights with a null distance are excluded.
    """
    totals = run_sql(_FLIGHT_TIME_SQL, {"flights": flights}, speed_mph=speed_mph)
    return with_airline_name(totals, airlines).orderBy(
        totals.total_flight_time_hours.desc(), totals.airline.asc_nulls_last()
    )


def airline_stats(flights: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top airlines by row count, with mean departure delay rounded to two decimals."""
    return run_sql(_AIRLINE_STATS_SQL, {"flights": flights}, top=top_n)


def cancellation_stats(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top origin airports by cancellation percentage, rounded to two decimals."""
    return run_sql(_CANCELLATION_STATS_SQL, {"flights": flights}, top=top_n)
