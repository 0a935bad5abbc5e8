"""Traffic reports by airline, route and airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.flight import (
    flight_hours,
    has_valid_schedule,
    has_valid_distance,
    is_cancelled,
    is_delayed,
    is_long_haul,
    lands_same_day,
    mean_delay,
    was_flown,
)
from skyledger.functions.measures import all_not_null, percentage, percentage_of_rows
from skyledger.operators.lookups import with_airline_name, with_listed
from skyledger.operators.reshape import labelled_struct_array
from skyledger.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_keys,
    partition_by_group,
)
from skyledger.schemas import ROUTE_KEY

_AIRLINE_DAY_KEY = ["airline", "flight_date"]
_HOUR_SLOT_KEY = ["airport", *_AIRLINE_DAY_KEY, "hour"]


def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Summarize cancellations, diversions, long-haul share, delays and flight time per airline."""
    valid_miles = F.sum(when(has_valid_distance(), col("distance")))
    scorecard = flights.groupBy("airline").agg(
        count("*").alias("total_flights"),
        percentage_of_rows(is_cancelled()).alias("cancellation_percentage"),
        percentage_of_rows(col("diverted") == 1).alias("diversion_percentage"),
        percentage_of_rows(is_long_haul()).alias("long_haul_percentage"),
        avg(mean_delay()).alias("avg_delay"),
        percentage(count_if(is_delayed()), count("departure_delay")).alias(
            "delay_percentage"
        ),
        flight_hours(valid_miles).alias("flight_time_hours"),
    )
    return with_airline_name(scorecard, airlines)


def route_performance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize flights, airlines, cancellations and delay per directed route, with city names."""
    routes = (
        flights.where(all_not_null(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("total_flights"),
            count_distinct("airline").alias("airline_count"),
            percentage_of_rows(is_cancelled()).alias("cancellation_percentage"),
            avg(mean_delay()).alias("avg_delay"),
        )
    )
    return (
        routes.transform(with_listed, "origin_airport", airports, "city", "origin_city")
        .transform(
            with_listed, "destination_airport", airports, "city", "destination_city"
        )
        .select(
            *ROUTE_KEY,
            "origin_city",
            "destination_city",
            *routes.drop(*ROUTE_KEY).columns,
        )
    )


def peak_hours(flights: DataFrame) -> DataFrame:
    """Find each airport's peak hour by scheduled departures and arrivals (earliest on a tie)."""
    date = col("flight_date")
    movement_fields = {
        "departure": {
            "airport": col("origin_airport"),
            "peak_date": date,
            "peak_hour": col("departure_hour"),
        },
        "arrival": {
            "airport": col("destination_airport"),
            "peak_date": when(lands_same_day(), date).otherwise(date_add(date, 1)),
            "peak_hour": col("arrival_hour"),
        },
    }
    hourly_counts = (
        flights.where(has_valid_schedule())
        .select(inline(labelled_struct_array("movement", movement_fields)))
        .where(all_not_null("airport"))
        .groupBy("airport", "peak_date", "peak_hour")
        .agg(
            count_if(col("movement") == "departure").alias("departures"),
            count_if(col("movement") == "arrival").alias("arrivals"),
        )
    )
    movements = col("departures") + col("arrivals")
    peak_cols = ["peak_date", "peak_hour", "departures", "arrivals"]
    peaks = hourly_counts.groupBy("airport").agg(
        F.min(struct(-movements, *peak_cols)).alias("peak"),
        F.sum(movements).alias("total_movements"),
    )
    return peaks.select(
        "airport", *(f"peak.{name}" for name in peak_cols), "total_movements"
    )


def connections(
    flights: DataFrame,
    max_gap_hours: int = 3,
    transfer_minutes: int = 30,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Count scheduled connections and those broken by delays, per airport and airline.

    A connection is an arrival and a departure with the same airline and date, scheduled 1 to
    ``max_gap_hours`` hours apart, excluding departures back to the inbound flight's origin. It is
    broken if the actual layover is shorter than ``transfer_minutes``.

    Pairs are counted without a self-join. Within each scheduled departure hour, a running total
    ordered by actual time gives the number of departures each arrival missed.

    Connections never span airlines or dates, so flights are partitioned by both, with a bounded
    number of rows per partition. Skewed groups with more than ``max_group_rows`` flights are also
    partitioned by airport and hour.
    """
    has_required_fields = all_not_null(
        "airline", *ROUTE_KEY, "departure_delay", "arrival_delay"
    )
    flown = flights.where(was_flown() & has_valid_schedule() & has_required_fields)
    # Size partitions from all flights, valid or not, to avoid scanning the other columns.
    keyed = flights.where(all_not_null(*_AIRLINE_DAY_KEY))
    skewed_keys = find_skewed_keys(keyed, _AIRLINE_DAY_KEY, max_group_rows)
    rows_per_flight = 1 + min(max_gap_hours, 23)

    non_skewed = (
        flown
        if skewed_keys is None
        else flown.join(skewed_keys, _AIRLINE_DAY_KEY, "left_anti")
    )
    by_day = partition_by_group(
        non_skewed, _AIRLINE_DAY_KEY, flights.count() * rows_per_flight
    )
    movements = _build_movements(by_day, transfer_minutes).withColumn("count", lit(1))
    arrivals = _count_missed_connections(
        _explode_connection_hours(movements, max_gap_hours)
    )
    if skewed_keys is not None:
        skewed = _build_movements(
            flown.join(skewed_keys, _AIRLINE_DAY_KEY, "left_semi"), transfer_minutes
        )
        exploded = _explode_connection_hours(
            skewed.groupBy(*skewed.columns).count(), max_gap_hours
        )
        (skewed_count,) = skewed_keys.agg(ceil(F.sum("estimate"))).first()
        by_slot = partition_by_group(
            exploded, _HOUR_SLOT_KEY, skewed_count * rows_per_flight
        )
        arrivals = arrivals.unionByName(_count_missed_connections(by_slot))
    return arrivals.groupBy("airport", "airline").agg(
        F.sum(col("count") * col("offered")).alias("connections"),
        F.sum(col("count") * col("missed")).alias("broken_connections"),
    )


def _build_movements(flights: DataFrame, transfer_minutes: int) -> DataFrame:
    """Emit a departure row per flight, plus an arrival row if it is due before 23:00 that day."""
    movement_fields = {
        "arrival": _movement_columns(
            "destination_airport", "origin_airport", "arrival", transfer_minutes
        ),
        "departure": _movement_columns(
            "origin_airport", "destination_airport", "departure", 0
        ),
    }
    return (
        flights.select("*", inline(labelled_struct_array("movement", movement_fields)))
        .withColumn("is_arrival", col("movement") == "arrival")
        .where(~col("is_arrival") | (lands_same_day() & (col("hour") < 23)))
        .select(*_HOUR_SLOT_KEY, "far_end", "minute", "is_arrival")
    )


def _movement_columns(
    airport_col: str, other_airport_col: str, event: str, offset_minutes: int
) -> dict[str, Column]:
    hour = col(f"{event}_hour")
    minute = col(f"{event}_delay") + 60 * hour.cast("long") + offset_minutes
    return {
        "airport": col(airport_col),
        "far_end": col(other_airport_col),
        "hour": hour,
        "minute": minute,
    }


def _explode_connection_hours(movements: DataFrame, max_gap_hours: int) -> DataFrame:
    """Explode each arrival into one row per departure hour it can connect to."""
    hour = col("hour")
    connection_hours = sequence(hour + 1, least(hour + max_gap_hours, lit(23)))
    slot_hours = when(col("is_arrival"), connection_hours).otherwise(array(hour))
    return movements.withColumn("hour", explode(slot_hours))


def _count_missed_connections(movements: DataFrame) -> DataFrame:
    """Return arrivals that have connections, with ``offered`` and ``missed`` counts per hour."""
    is_arrival = col("is_arrival")

    def count_onward_departures(frame_end: int) -> Column:
        # Arrivals sort first on ties, so a layover of exactly the transfer time is not missed.
        window = Window.orderBy("minute", is_arrival.desc())
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        departures = F.sum(when(is_arrival, 0).otherwise(col("count")))
        return_departures = departures.over(
            window.partitionBy("far_end", *_HOUR_SLOT_KEY)
        )
        return departures.over(window.partitionBy(*_HOUR_SLOT_KEY)) - return_departures

    return movements.withColumns(
        {
            "offered": count_onward_departures(frame_end=Window.unboundedFollowing),
            "missed": count_onward_departures(frame_end=Window.currentRow),
        }
    ).where(is_arrival & (col("offered") > 0))
