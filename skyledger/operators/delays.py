"""Delay reports.

The "average delay" of a group is the mean of (departure delay + arrival delay) / 2 over flights
with both values, which excludes most cancelled and diverted flights. Early flights contribute a
negative delay. All window functions run over pre-aggregated rows, not individual flights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    grouping_id,
    inline,
    lag,
    rank,
    row_number,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.flight import (
    BILINGUAL_LABELS,
    day_part,
    flight_month,
    is_delayed,
    mean_delay,
)
from skyledger.functions.measures import (
    all_not_null,
    percentage,
    percentage_of_rows,
    sum_if,
)
from skyledger.operators.lookups import with_airline_name
from skyledger.operators.reshape import labelled_struct_array
from skyledger.operators.skew import partition_by_group
from skyledger.schemas import DELAY_CAUSES, ROUTE_KEY


def average_delay(flights: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``flight_count`` and ``avg_delay`` per group for flights that have both delays."""
    return (
        flights.where(all_not_null("departure_delay", "arrival_delay"))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("flight_count"), avg(mean_delay()).alias("avg_delay"))
    )


def top_airlines(flights: DataFrame, airlines: DataFrame, top: int = 5) -> DataFrame:
    """Return the airlines with the highest average delay, breaking ties by code (nulls last)."""
    delays = average_delay(flights, "airline").select(
        "airline", "avg_delay", "flight_count"
    )
    report = with_airline_name(delays, airlines)
    return report.orderBy(desc("avg_delay"), asc_nulls_last("airline")).limit(top)


def by_time_of_day(
    flights: DataFrame, order_by: str = "avg_departure_delay"
) -> DataFrame:
    """Aggregate departure delays by bilingual day part label, sorted by ``order_by`` descending."""
    labelled = flights.withColumn("time_of_day", day_part(BILINGUAL_LABELS))
    return _aggregate_departure_delays(labelled, "time_of_day").orderBy(
        desc(order_by), "time_of_day"
    )


def rank_day_parts(flights: DataFrame) -> DataFrame:
    """Rank day parts by delayed flight count, delay percentage and mean departure delay."""
    measures = {
        "count_rank": "delayed_flights",
        "percentage_rank": "delay_percentage",
        "mean_rank": "avg_departure_delay",
    }
    # Unpartitioned windows are safe here because there are at most four rows.
    ranks = [
        rank().over(Window.orderBy(desc(measure))).alias(name)
        for name, measure in measures.items()
    ]
    delays = _aggregate_departure_delays(
        flights.withColumn("day_part", day_part()), "day_part"
    )
    return delays.select("day_part", "delayed_flights", "delay_percentage", *ranks)


def subtotals(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays over a cube of airline, weekday and day part.

    ``level`` is the grouping ID, which distinguishes subtotals from nulls in the data. It has one
    bit set per rolled-up dimension: 4 for airline, 2 for weekday and 1 for day part.
    """
    dimensions = ["airline", "day_of_week", "day_part"]
    # Pre-aggregate to the finest grain because the cube expands each input row into eight.
    pre_aggregated = (
        flights.where(all_not_null("departure_delay"))
        .withColumn("day_part", day_part())
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("flights"),
            count_if(is_delayed()).alias("delayed"),
            F.sum("departure_delay").alias("minutes"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("flights").alias("flight_count"),
        F.sum("delayed").alias("delayed_flights"),
        (F.sum("minutes") / F.sum("flights")).alias("avg_departure_delay"),
    )
    return cube.select("level", *cube.drop("level").columns)


def cause_breakdown(flights: DataFrame) -> DataFrame:
    """Sum each airline's delay minutes by cause. A flight may count under several causes."""
    measures = {}
    for cause in DELAY_CAUSES:
        minutes = col(f"{cause}_delay")
        measures[cause] = {
            "affected_flights": count_if(minutes > 0),
            "delay_minutes": sum_if(minutes > 0, minutes),
        }
    airline_totals = flights.groupBy("airline").agg(
        labelled_struct_array("cause", measures).alias("causes"),
        sum(measure["delay_minutes"] for measure in measures.values()).alias(
            "all_minutes"
        ),
    )
    return (
        airline_totals.select("airline", inline("causes"), "all_minutes")
        .withColumn("share_percentage", percentage("delay_minutes", "all_minutes"))
        .drop("all_minutes")
    )


def daily_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's daily average delay and its trailing seven-calendar-day average."""
    daily_totals = (
        flights.where(
            all_not_null("airline", "flight_date", "departure_delay", "arrival_delay")
        )
        .groupBy("airline", "flight_date")
        .agg(F.count("*").alias("flight_count"), F.sum(mean_delay()).alias("minutes"))
    )
    week_window = (
        Window.partitionBy("airline")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    week_flight_count = F.sum("flight_count").over(week_window)
    return daily_totals.select(
        "airline",
        "flight_date",
        "flight_count",
        (col("minutes") / col("flight_count")).alias("avg_delay"),
        week_flight_count.alias("week_flight_count"),
        (F.sum("minutes").over(week_window) / week_flight_count).alias(
            "week_avg_delay"
        ),
    )


def monthly_ranking(flights: DataFrame) -> DataFrame:
    """Rank airlines by average delay per month, including the previous calendar month's rank."""
    flights_with_month = flights.where(all_not_null("airline", "flight_date")).select(
        "*", flight_month()
    )
    rank_window = Window.partitionBy("flight_month").orderBy(desc("avg_delay"))
    airline_window = Window.partitionBy("airline").orderBy("flight_month")
    has_previous_month = lag("flight_month").over(airline_window) == add_months(
        "flight_month", -1
    )
    return (
        average_delay(flights_with_month, "flight_month", "airline")
        .withColumn("delay_rank", rank().over(rank_window))
        .withColumn(
            "previous_rank",
            when(has_previous_month, lag("delay_rank").over(airline_window)),
        )
    )


def worst_routes(flights: DataFrame, top: int = 5, min_flights: int = 10) -> DataFrame:
    """Return each airline's top routes by average delay, requiring ``min_flights`` per route."""
    routes = average_delay(
        flights.where(all_not_null("airline", *ROUTE_KEY)), "airline", *ROUTE_KEY
    )
    rank_window = Window.partitionBy("airline").orderBy(desc("avg_delay"), *ROUTE_KEY)
    return (
        routes.where(col("flight_count") >= min_flights)
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top)
        .select("airline", "position", *ROUTE_KEY, "flight_count", "avg_delay")
    )


def airport_percentiles(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of departure delay per origin airport.

    Uses a per-minute histogram, so a hub costs no more to sort than a small airport.
    """
    departed = flights.where(all_not_null("departure_delay"))
    histogram = departed.groupBy("origin_airport", "departure_delay").count()
    airport_window = Window.partitionBy("origin_airport")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(airport_window.orderBy("departure_delay")),
            "flight_count": F.sum("count").over(airport_window),
        }
    )
    percentiles = []
    for percent in percents:
        meets_threshold = col("reached") * 100 >= col("flight_count") * percent
        percentiles.append(
            F.min(when(meets_threshold, col("departure_delay"))).alias(f"p{percent}")
        )
    return cumulative.groupBy("origin_airport", "flight_count").agg(
        *percentiles, F.max("departure_delay").alias("max_delay")
    )


def compare_with_peers(flights: DataFrame) -> DataFrame:
    """Compare each airline's departure delays with other airlines' for the same airport and date.

    This controls for weather and congestion, which affect all airlines at an airport equally.
    Flights with no peers are excluded.
    """
    peer_key = ["origin_airport", "flight_date"]
    histogram_key = [*peer_key, "airline", "departure_delay"]
    histogram = (
        flights.where(all_not_null(*histogram_key)).groupBy(*histogram_key).count()
    )
    # Repartition first and derive ``minutes`` afterwards; the window's own shuffle would include it.
    histogram = partition_by_group(histogram, peer_key, flights.count())
    count = col("count")
    minutes = col("count") * col("departure_delay")
    # Peer totals are the group totals minus the airline's own, which avoids a self-join.
    group_window = Window.partitionBy(*peer_key).orderBy("airline")
    airline_window = group_window.rangeBetween(Window.currentRow, Window.currentRow)
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_delay = try_divide(
        F.sum(minutes).over(group_window) - F.sum(minutes).over(airline_window),
        F.sum(count).over(group_window) - F.sum(count).over(airline_window),
    )
    return (
        histogram.withColumn("peer_delay", peer_delay)
        .where(all_not_null("peer_delay"))
        .groupBy("airline")
        .agg(
            F.sum(count).alias("compared_flights"),
            (F.sum(minutes) / F.sum(count)).alias("avg_departure_delay"),
            (F.sum(count * col("peer_delay")) / F.sum(count)).alias("avg_peer_delay"),
            sum_if(col("departure_delay") > col("peer_delay"), count).alias(
                "worse_flights"
            ),
        )
    )


def _aggregate_departure_delays(flights: DataFrame, group_column: str) -> DataFrame:
    return (
        flights.where(all_not_null("departure_delay"))
        .groupBy(group_column)
        .agg(
            avg("departure_delay").alias("avg_departure_delay"),
            F.count("*").alias("flight_count"),
            count_if(is_delayed()).alias("delayed_flights"),
            percentage_of_rows(is_delayed()).alias("delay_percentage"),
        )
    )
