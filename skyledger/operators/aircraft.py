"""Aircraft utilization and delay propagation across each aircraft's daily legs.

A *leg* is a non-cancelled flight with a known aircraft, date, flight number and departure hour.
Rows are deduplicated on those four columns. An aircraft's legs on a given date are ordered by hour
and then by flight number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.flight import (
    CRUISE_SPEED_MPH,
    flight_hours,
    flight_month,
    has_known_aircraft,
    has_valid_distance,
    is_valid_hour,
    is_delayed,
    was_flown,
)
from skyledger.functions.measures import all_not_null
from skyledger.operators.sequences import with_previous_non_null
from skyledger.operators.skew import MAX_GROUP_ROWS, find_skewed_keys

_AIRCRAFT_DAY_KEY = ["tail_number", "flight_date"]
_LEG_ORDER = ["departure_hour", "flight_number"]


def monthly_flight_time(
    flights: DataFrame, speed_mph: float = CRUISE_SPEED_MPH
) -> DataFrame:
    """Aggregate flights, days flown, and estimated and cumulative hours per aircraft and month."""
    is_valid = (
        was_flown()
        & has_known_aircraft()
        & has_valid_distance()
        & all_not_null("flight_date")
    )
    # A bitmask with one bit per day of the month counts distinct days without a second aggregation.
    day_bit = expr("shiftleft(1L, day(flight_date))")
    monthly = (
        flights.where(is_valid)
        .groupBy("tail_number", flight_month())
        .agg(
            count("*").alias("flight_count"),
            bit_count(bit_or(day_bit)).cast("long").alias("days_flown"),
            flight_hours(F.sum("distance"), speed_mph).alias("flight_time_hours"),
        )
    )
    running_window = Window.partitionBy("tail_number").orderBy("flight_month")
    return monthly.withColumn(
        "hours_to_date", F.sum("flight_time_hours").over(running_window)
    )


def delay_propagation(
    flights: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Aggregate departure delays by hour and by the previous leg's arrival delay band."""
    # A struct is never null, so a leg with a null arrival delay is not skipped.
    arrival = struct("arrival_delay")
    leg_pairs = _build_legs(
        flights,
        ["departure_delay", "arrival_delay"],
        "inbound",
        arrival,
        max_group_rows,
    )
    inbound_delay = col("inbound.arrival_delay")
    band = (
        when(inbound_delay <= 0, "on_time")
        .when(inbound_delay < 15, "slight")
        .when(inbound_delay < 60, "late")
        .otherwise("very_late")
    )
    return (
        leg_pairs.where(all_not_null("inbound.arrival_delay", "departure_delay"))
        .groupBy("departure_hour", band.alias("inbound_band"))
        .agg(
            count("*").alias("pair_count"),
            count_if(is_delayed()).alias("delayed_departures"),
            avg("departure_delay").alias("avg_departure_delay"),
        )
    )


def delay_chains(flights: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the root leg of each knock-on delay chain, with the chain's length and total delay.

    A leg with a late-aircraft delay is attributed to the nearest earlier leg that day without one,
    or else to the day's first leg, which has no predecessor.
    """
    is_late = zeroifnull("late_aircraft_delay") > 0
    root = when(~is_late, struct(*_LEG_ORDER, lit(0).alias("late_aircraft_delay")))
    by_root = (
        _build_legs(flights, ["late_aircraft_delay"], "root", root, max_group_rows)
        .where(is_late)
        .groupBy(*_AIRCRAFT_DAY_KEY, "root")
    )
    # A chain that starts the day has no earlier root, so its first leg is the root, not a follower.
    starts_day = isnull("root").cast("int")
    root_leg = coalesce("root", F.min(struct(*_LEG_ORDER, "late_aircraft_delay")))
    chains = by_root.agg(
        *(root_leg[name].alias(name) for name in _LEG_ORDER),
        (count("*") - starts_day).alias("follower_count"),
        (F.sum("late_aircraft_delay") - root_leg["late_aircraft_delay"]).alias(
            "knock_on_minutes"
        ),
        F.max("departure_hour").alias("last_hour"),
    )
    return chains.where(col("follower_count") > 0).drop("root")


def _build_legs(
    flights: DataFrame,
    delay_cols: list[str],
    output_col: str,
    value: Column,
    max_group_rows: int,
) -> DataFrame:
    """Deduplicate flights into legs, keeping the maximum of each column in ``delay_cols``.

    ``output_col`` holds the last non-null ``value`` among the aircraft's earlier legs that day.
    """
    has_valid_schedule = all_not_null("flight_date", "flight_number") & is_valid_hour(
        "departure_hour"
    )
    valid_flights = flights.where(
        was_flown() & has_known_aircraft() & has_valid_schedule
    )
    skewed_keys = find_skewed_keys(valid_flights, _AIRCRAFT_DAY_KEY, max_group_rows)

    def deduplicate(df: DataFrame) -> DataFrame:
        max_delays = [F.max(name).alias(name) for name in delay_cols]
        return df.groupBy(*_AIRCRAFT_DAY_KEY, *_LEG_ORDER).agg(*max_delays)

    return with_previous_non_null(
        valid_flights,
        output_col,
        value,
        _AIRCRAFT_DAY_KEY,
        _LEG_ORDER,
        skewed_keys,
        deduplicate,
    )
