"""Forecasts of each airport's daily number of delayed departures.

A forecast is the airport's baseline level times a network-wide weekday factor. Daily counts are
dominated by weather and noise, so the level is an exponentially weighted mean with a long
half-life, and weekly seasonality is estimated across all airports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    zeroifnull,
)

from skyledger.functions.flight import is_delayed
from skyledger.functions.measures import all_not_null
from skyledger.storage.folders import materialize

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 180

_AIRPORT_DAY_KEY = ["origin_airport", "flight_date"]


def daily_delays(flights: DataFrame) -> DataFrame:
    """Count ``delayed_flights`` for each origin and date that has a non-null departure delay."""
    departed = flights.where(all_not_null(*_AIRPORT_DAY_KEY, "departure_delay"))
    return departed.groupBy(*_AIRPORT_DAY_KEY).agg(
        count_if(is_delayed()).alias("delayed_flights")
    )


def forecast(
    history: DataFrame, start_day: int, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a ``forecast`` per airport for ``horizon_days`` days from Unix day ``start_day``."""
    day = unix_date("flight_date")
    # Measure age from the end of the history, so a long gap after it does not decay weights to 0.
    age = history.agg(F.max(day)).scalar() - day
    history = history.withColumn("weight", F.pow(0.5, age / HALF_LIFE_DAYS))
    weighted_delays = F.sum(col("weight") * col("delayed_flights")).alias("delays")

    daily_totals = history.groupBy("flight_date").agg(
        F.max("weight").alias("weight"), weighted_delays
    )
    weekday_totals = (
        daily_totals.groupBy(F.weekday("flight_date")).sum("delays", "weight").collect()
    )
    total_delays = sum(delays for _, delays, _ in weekday_totals)
    total_weight = sum(weight for _, _, weight in weekday_totals)
    # A single day's expected share of the total weighted delays, indexed by weekday.
    day_share = [1 / total_weight if total_weight else 0.0] * 7
    for weekday, delays, weight in weekday_totals:
        if total_delays and weight:
            day_share[weekday] = delays / weight / total_delays

    forecast_days = explode(sequence(lit(start_day), lit(start_day + horizon_days - 1)))
    expected = col("delays") * lit(day_share)[F.weekday("flight_date")]
    return (
        history.groupBy("origin_airport")
        .agg(weighted_delays)
        .withColumn("day", forecast_days)
        .withColumn("flight_date", date_from_unix_date("day"))
        .select(*_AIRPORT_DAY_KEY, expected.alias("forecast"))
    )


def backtest(flights: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier data and join the actual counts."""
    daily = materialize(daily_delays(flights))
    day = unix_date("flight_date")
    start_day = (daily.agg(F.max(day)).first()[0] or 0) - horizon_days + 1
    forecasts = forecast(daily.where(day < start_day), start_day, horizon_days)
    joined = forecasts.join(daily.where(day >= start_day), _AIRPORT_DAY_KEY, "left")
    actual = zeroifnull("delayed_flights").alias("delayed_flights")
    return joined.select(*_AIRPORT_DAY_KEY, actual, "forecast")
