"""Jobs that report on delays, cancellations and traffic."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cancellations, delays, enrichment, traffic
from skyledger.operators.inspection import log_rows
from skyledger.sources.tables import read_table, read_tables


def top_airlines_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airlines with the highest average delay.

    A flight's delay is the mean of its departure and arrival delays, so flights missing either are
    excluded. There is no minimum sample size; check ``flight_count`` when interpreting the result.
    """
    return delays.top_airlines(*read_tables(spark, data_dir, "flights", "airlines"))


def top_airports_by_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty airports with the highest departure cancellation rate.

    There is no minimum sample size, so small airports tend to rank highest.
    """
    return cancellations.top_airports(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def airport_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of cancelled departures for each airport.

    Flights with a null origin form their own group, so the totals sum to the input row count.
    """
    return cancellations.airport_rates(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def delays_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay and the share of delayed flights by time of day.

    Delays accumulate over the day. Results are sorted by mean delay, descending.
    """
    return delays.by_time_of_day(read_table(spark, data_dir, "flights"))


def most_often_delayed_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank day parts by delay frequency and duration.

    Delay count, delay rate and mean delay may each rank a different day part first.
    """
    return delays.rank_day_parts(read_table(spark, data_dir, "flights"))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the long-haul flag and day part to each flight, and log a 20-row preview.

    Neither column is ever null, and no row is dropped.
    """
    enriched = enrichment.enrich(read_table(spark, data_dir, "flights"))
    log_rows("Enriched flights", enriched.select(*enrichment.PREVIEW_COLUMNS), 20)
    return enriched


def long_haul_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by long-haul flag.

    A flight with a null distance is not long-haul, so the counts sum to the input row count.
    """
    return enrichment.long_haul_counts(read_table(spark, data_dir, "flights"))


def day_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled departures by day part.

    A null or invalid hour is treated as night, so the counts sum to the input row count.
    """
    return enrichment.day_part_counts(read_table(spark, data_dir, "flights"))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays, cancellations, diversions and flight time for each airline.

    An airline can look punctual by cancelling late flights, so the metrics are reported together.
    """
    return traffic.airline_scorecard(
        *read_tables(spark, data_dir, "flights", "airlines")
    )


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by the five recorded causes.

    This separates delays within an airline's control from weather and air traffic control delays.
    """
    return delays.cause_breakdown(read_table(spark, data_dir, "flights"))


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by airline, weekday and day part, with all subtotals.

    The result supports any drill-down. ``level`` is a bitmask of the rolled-up dimensions:
    4 for airline, 2 for weekday and 1 for day part.
    """
    return delays.subtotals(read_table(spark, data_dir, "flights"))


def airline_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily average delay and its seven-day rolling average.

    The rolling average smooths out daily spikes and weights all flights in the window equally.
    """
    return delays.daily_trend(read_table(spark, data_dir, "flights"))


def monthly_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by average delay per month, and include the previous month's rank.

    Rank 1 is the most delayed. Ties share a rank.
    """
    return delays.monthly_ranking(read_table(spark, data_dir, "flights"))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five routes with the highest average delay.

    Routes with fewer than ten flights are excluded, since one outlier would dominate the average.
    """
    return delays.worst_routes(read_table(spark, data_dir, "flights"))


def airline_delay_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delays with peers departing from the same airport on the same day.

    This controls for airport-level effects such as weather and congestion.
    """
    return delays.compare_with_peers(read_table(spark, data_dir, "flights"))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, competition, cancellation and delay metrics for each route.

    Routes are directional. Competition is the number of distinct airlines on the route.
    """
    return traffic.route_performance(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def cancellation_reasons_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's cancellations by reason.

    A missing or undocumented reason is treated as unknown, so the counts sum to the total.
    """
    return cancellations.reasons_by_airport(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an airport cancelled at least 10% of departures.

    A streak of two or more days suggests a storm or a strike rather than random variation.
    """
    return cancellations.find_disruption_streaks(read_table(spark, data_dir, "flights"))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of departure delay for each airport.

    The mean hides rare, very long delays. Percentiles are observed values, not interpolated.
    """
    return delays.airport_percentiles(read_table(spark, data_dir, "flights"))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest hour of scheduled departures and arrivals.

    Peak load determines the capacity an airport needs. Cancelled flights are included.
    """
    return traffic.peak_hours(read_table(spark, data_dir, "flights"))
