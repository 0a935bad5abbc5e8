"""Date pruning to limit processing to the dates affected by a change.

Flight tables are roughly sorted by date, so a date filter skips most of their row groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from skyledger.operators.skew import skew_aware_join
from skyledger.schemas import FLIGHT_KEY

MAX_IN_LIST_DATES = 4_000


def build_date_filter(df: DataFrame) -> Column:
    """Build a predicate matching every ``flight_date`` in ``df``, including null.

    The predicate never evaluates to null and uses an IN list so it can be pushed down to the
    Parquet scan. Above ``MAX_IN_LIST_DATES`` it matches all dates, so callers must treat it as an
    optimisation and never rely on it for correctness.
    """
    distinct_dates = (
        df.select("flight_date").distinct().selectExpr("string(flight_date)")
    )
    dates = [date for (date,) in distinct_dates.take(MAX_IN_LIST_DATES + 1)]
    if len(dates) > MAX_IN_LIST_DATES:
        return lit(True)
    in_list = ", ".join(f"DATE '{date}'" for date in dates if date is not None)
    condition = expr(f"flight_date IN ({in_list})") if in_list else lit(False)
    if None in dates:
        return isnull("flight_date") | condition
    return isnotnull("flight_date") & condition


def with_keys(flights: DataFrame, keyed: DataFrame) -> DataFrame:
    """Semi-join flights to ``keyed`` on the flight key; keys containing a null never match.

    Only dates present in ``keyed`` are read. ``keyed`` should be materialized so that Spark has the
    size statistics to decide whether to broadcast it.
    """
    pruned_flights = flights.where(build_date_filter(keyed))
    return skew_aware_join(
        pruned_flights, keyed.select(FLIGHT_KEY), FLIGHT_KEY, "left_semi"
    )


def without_keys(flights: DataFrame, keyed: DataFrame) -> DataFrame:
    """Anti-join flights to ``keyed`` on the flight key, without shuffling unaffected dates."""
    date_filter = build_date_filter(keyed)
    unmatched = skew_aware_join(
        flights.where(date_filter), keyed.select(FLIGHT_KEY), FLIGHT_KEY, "left_anti"
    )
    return flights.where(~date_filter).unionByName(unmatched)
