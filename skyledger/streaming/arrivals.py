"""Match each reported departure to its arrival.

A stream-stream outer join requires a watermark, which would drop late reports and delay output for
unmatched departures. Instead, deduplicated reports are stored in a journal partitioned by flight
date, and each micro-batch recomputes the matches for the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct, unix_micros, when
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from skyledger.functions.measures import all_not_null
from skyledger.operators.sequences import with_previous_non_null
from skyledger.operators.skew import MAX_GROUP_ROWS, find_skewed_keys
from skyledger.schemas import FLIGHT_KEY, build_schema
from skyledger.storage.plain import PlainTable, get_work_folder
from skyledger.streaming.runner import StreamSettings, run_deduplicated_stream

MAX_FLIGHT_DURATION_MICROS = timedelta(hours=24) // timedelta(microseconds=1)
_MICROS_PER_MINUTE = 60_000_000

_FLIGHT_PAIR_SCHEMA = build_schema(
    departure_id=LongType(),
    airline=StringType(),
    departed_at=TimestampType(),
    arrival_id=LongType(),
    flight_minutes=DoubleType(),
    flight_date=DateType(),
)


def with_arrival(reports: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the distinct departures in ``reports`` with ``arrival_id`` and ``flight_minutes``.

    Each departure matches the earliest arrival with the same flight key in the next 24 hours, with
    ties broken by the lowest id. Matching uses a single reverse-chronological pass per key, which
    avoids a many-to-many join on keys with many departures and arrivals.
    """
    is_departure = col("kind") == "departed"
    has_key = all_not_null(*FLIGHT_KEY)
    event_micros = unix_micros("event_at")
    skewed_keys = find_skewed_keys(reports.where(has_key), FLIGHT_KEY, max_group_rows)
    # An ascending sort on these is reverse chronological, with arrivals before departures on ties.
    sort_keys = {
        "time_back": -event_micros,
        "is_departure": is_departure,
        "id_back": bitwise_not("update_id"),
    }
    arrival = when(~is_departure, struct("update_id", event_micros.alias("at")))

    def deduplicate_and_add_sort_keys(df: DataFrame) -> DataFrame:
        return df.distinct().withColumns(sort_keys)

    keyed_df = reports.where(has_key)
    keyed_df = with_previous_non_null(
        keyed_df,
        "next",
        arrival,
        FLIGHT_KEY,
        list(sort_keys),
        skewed_keys,
        deduplicate_and_add_sort_keys,
    )
    null_key_df = reports.where(~has_key).distinct()

    duration_micros = col("next.at") - event_micros
    within_max_duration = duration_micros <= MAX_FLIGHT_DURATION_MICROS
    departures = keyed_df.unionByName(null_key_df, allowMissingColumns=True).where(
        is_departure
    )
    return departures.select(
        *reports.columns,
        when(within_max_duration, col("next.update_id")).alias("arrival_id"),
        when(within_max_duration, duration_micros / _MICROS_PER_MINUTE).alias(
            "flight_minutes"
        ),
    )


def track_arrivals(
    messages: DataFrame, path: str, settings: StreamSettings
) -> DataFrame:
    """Maintain a table at ``path`` of all departures and their matching arrivals, if any."""
    spark = messages.sparkSession
    reports = messages.where(col("kind").isin("departed", "arrived"))
    reports = reports.select(*FLIGHT_KEY, "update_id", "kind", "event_at", "sent_at")
    table = PlainTable(spark, path, _FLIGHT_PAIR_SCHEMA, "flight_date")
    journal_schema = reports.drop("sent_at").schema
    journal = PlainTable(
        spark, f"{get_work_folder(path)}/journal", journal_schema, "flight_date"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partitions = journal.partitions_of(batch_df)
        journal.replace(
            batch_df.drop("sent_at").unionByName(journal.read(partitions)),
            label,
            partitions,
        )
        paired_df = with_arrival(journal.read(partitions), MAX_GROUP_ROWS)
        paired_df = paired_df.withColumnsRenamed(
            {"update_id": "departure_id", "event_at": "departed_at"}
        )
        table.replace(paired_df, label, partitions)

    run_deduplicated_stream(reports, path, settings, process_batch)
    return table.read().drop("flight_date")
