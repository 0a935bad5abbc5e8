"""Running aggregates over the status feed. Each job maintains a table and returns its final state.

Each micro-batch is aggregated and merged into the stored metrics for the affected dates. Spark's
partial aggregation before the shuffle prevents skew from hub airports or large airlines. There is
no watermark, so late messages are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window

from skyledger.functions.flight import mean_delay
from skyledger.functions.measures import all_not_null, percentage
from skyledger.operators.lookups import with_airline_name
from skyledger.operators.updates import latest_message_struct
from skyledger.schemas import FLIGHT_KEY
from skyledger.storage.plain import PlainTable, get_work_folder
from skyledger.streaming.runner import StreamSettings, run_deduplicated_stream, utc_day

_DELAY_COLUMNS = ["departure_delay", "arrival_delay"]


def track_airline_delay(
    messages: DataFrame, airlines: DataFrame, path: str, settings: StreamSettings
) -> DataFrame:
    """Track each airline's average delay over all reported arrivals, enriched with its name."""
    arrivals = messages.where(
        (col("kind") == "arrived") & all_not_null(*_DELAY_COLUMNS)
    )
    arrivals = arrivals.select("update_id", "sent_at", "airline", *_DELAY_COLUMNS)
    partial_columns = [
        "airline",
        lit(1).alias("flight_count"),
        mean_delay().alias("total_delay"),
    ]

    def aggregate(partials_df: DataFrame) -> DataFrame:
        metrics_df = partials_df.groupBy("airline").agg(
            (F.sum("total_delay") / F.sum("flight_count")).alias("avg_delay"),
            F.sum("flight_count").alias("flight_count"),
            F.sum("total_delay").alias("total_delay"),
        )
        return with_airline_name(metrics_df, airlines)

    table = PlainTable(
        messages.sparkSession, path, aggregate(arrivals.select(*partial_columns)).schema
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.replace(
            aggregate(
                _union_with_stored(batch_df.select(*partial_columns), table.read())
            ),
            label,
        )

    run_deduplicated_stream(arrivals, path, settings, process_batch)
    return table.read().drop("total_delay")


def track_airport_cancellations(
    messages: DataFrame, path: str, late_path: str, settings: StreamSettings
) -> DataFrame:
    """Track the cancellation rate per airport in six-hour tumbling event-time windows (UTC).

    A message sent more than an hour after its event is late. Late messages are counted separately
    and stored in full in the table at ``late_path``.
    """
    reports = messages.where(col("kind").isin("departed", "cancelled"))
    is_late = col("sent_at") > col("event_at") + expr("INTERVAL 1 HOUR")
    partial_columns = [
        "origin_airport",
        window("event_at", "6 hours")["start"].alias("period_start"),
        utc_day("event_at").alias("day"),
        (~is_late).cast("long").alias("total_flights"),
        (~is_late & (col("kind") == "cancelled"))
        .cast("long")
        .alias("cancelled_flights"),
        is_late.cast("long").alias("late_messages"),
    ]

    def aggregate(partials_df: DataFrame) -> DataFrame:
        total_flights = F.sum("total_flights")
        cancelled_flights = F.sum("cancelled_flights")
        return partials_df.groupBy("origin_airport", "period_start", "day").agg(
            total_flights.alias("total_flights"),
            cancelled_flights.alias("cancelled_flights"),
            percentage(cancelled_flights, total_flights).alias(
                "cancellation_percentage"
            ),
            F.sum("late_messages").alias("late_messages"),
        )

    table = PlainTable(
        messages.sparkSession,
        path,
        aggregate(reports.select(*partial_columns)).schema,
        "day",
    )
    late_table = PlainTable(messages.sparkSession, late_path, reports.schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partials_df = batch_df.select(*partial_columns)
        partitions = table.partitions_of(partials_df)
        table.replace(
            aggregate(_union_with_stored(partials_df, table.read(partitions))),
            label,
            partitions,
        )
        late_table.append(batch_df.where(is_late), label)

    run_deduplicated_stream(reports, path, settings, process_batch)
    return table.read().drop("day")


def track_current_flights(
    messages: DataFrame, path: str, settings: StreamSettings
) -> DataFrame:
    """Track the latest status of every reported flight, excluding withdrawn flights.

    A withdrawn flight is removed from the output but kept in the state table as a tombstone, so
    older messages cannot restore it.
    """
    keyed_df = messages.where(all_not_null(*FLIGHT_KEY)).withColumnRenamed(
        "kind", "status"
    )
    status_columns = ["status", "update_id", "event_at", *_DELAY_COLUMNS]
    keyed_df = keyed_df.select(
        *FLIGHT_KEY, *status_columns, "sent_at", lit(1).alias("message_count")
    )

    def get_latest_status(reports: DataFrame) -> DataFrame:
        flights = reports.groupBy(*FLIGHT_KEY).agg(
            latest_message_struct("status", *_DELAY_COLUMNS).alias("winner"),
            F.sum("message_count").alias("message_count"),
        )
        return flights.select(
            *FLIGHT_KEY, *(f"winner.{name}" for name in status_columns), "message_count"
        )

    spark = messages.sparkSession
    schema = get_latest_status(keyed_df).schema
    output_table = PlainTable(spark, path, schema, "flight_date")
    state_table = PlainTable(
        spark, f"{get_work_folder(path)}/winners", schema, "flight_date"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partitions = output_table.partitions_of(batch_df)
        reports = _union_with_stored(
            batch_df.drop("sent_at"), state_table.read(partitions)
        )
        state_table.replace(get_latest_status(reports), label, partitions)
        current_flights = state_table.read(partitions).where(
            col("status") != "withdrawn"
        )
        output_table.replace(current_flights, label, partitions, gather=False)

    run_deduplicated_stream(keyed_df, path, settings, process_batch)
    return output_table.read()


def _union_with_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return batch_df.union(stored_df.select(*batch_df.columns))
