"""Streaming jobs. Rerunning a job with the same ``output_dir`` resumes where it stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from skyledger.sources.tables import read_table, stream_table
from skyledger.storage.database import DatabaseConfig, open_target
from skyledger.storage.folders import resolve_output_folder
from skyledger.storage.quarantine import quarantine_path
from skyledger.storage.target import FLIGHT_REPORTS
from skyledger.streaming import arrivals, bursts, figures, loads
from skyledger.streaming.runner import StreamSettings

DEFAULT_STREAM_SETTINGS = StreamSettings()


def stream_ingest_flight_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain a typed copy of the latest delivery per file name, and count rows and files per day.

    Senders correct a file by redelivering it, so rows from the earlier delivery are dropped.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/current_deliveries"
    flights = loads.ingest_deliveries(
        stream_table(spark, data_dir, "flight_files"), path, settings
    )
    return flights.groupBy("flight_date").agg(
        count("*").alias("row_count"), count_distinct("file_name").alias("file_count")
    )


def stream_enrich_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Enrich reports of finished flights and append them to the target table exactly once.

    A flight is finished when it has arrived or is cancelled. Reports that exceed the length limits
    are quarantined.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return loads.load_finished_flights(
        stream_table(spark, data_dir, "flight_updates"),
        open_target(spark, output_dir, database, FLIGHT_REPORTS),
        f"{output_dir}/report_load",
        quarantine_path(output_dir, "over_long_reports"),
        settings,
    )


def stream_airline_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain a running average delay per airline as arrivals are reported.

    Each message is counted once, regardless of lateness. Corrections are not applied.
    """
    return figures.track_airline_delay(
        stream_table(spark, data_dir, "flight_updates"),
        read_table(spark, data_dir, "airlines"),
        f"{resolve_output_folder(spark, output_dir)}/airline_delay",
        settings,
    )


def stream_airport_cancellations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Track each airport's cancellation rate in six-hour windows, excluding late reports.

    Reports sent more than an hour after their event time are late and are counted separately.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return figures.track_airport_cancellations(
        stream_table(spark, data_dir, "flight_updates"),
        f"{output_dir}/airport_cancellations",
        f"{output_dir}/late_messages",
        settings,
    )


def stream_current_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain the latest known state of each reported flight.

    Stale, out-of-order messages neither overwrite newer state nor restore a withdrawn flight.
    """
    messages = stream_table(spark, data_dir, "flight_updates")
    path = f"{resolve_output_folder(spark, output_dir)}/current_flights"
    return figures.track_current_flights(messages, path, settings)


def stream_delay_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Sessionize each airport's delayed departures into bursts, with a maximum gap of two hours.

    A burst indicates an airport-level disruption. A late report may merge two bursts.
    """
    messages = stream_table(spark, data_dir, "flight_updates")
    path = f"{resolve_output_folder(spark, output_dir)}/delay_bursts"
    return bursts.track_delay_bursts(messages, path, settings)


def stream_match_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Match each reported departure to its arrival to measure actual flight time.

    Departures with no matching arrival within 24 hours are retained with nulls.
    """
    messages = stream_table(spark, data_dir, "flight_updates")
    path = f"{resolve_output_folder(spark, output_dir)}/paired_flights"
    return arrivals.track_arrivals(messages, path, settings)
