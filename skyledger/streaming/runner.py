"""Shared streaming utilities for query execution, deduplication and idempotent batch writes.

After a restart, Spark replays the last unfinished micro-batch from its checkpoint with the same
batch id. Each write is labelled with that id and tables commit each label only once, so a job can
stop at any point without losing or duplicating data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros
from pyspark.sql.types import DateType, LongType

from skyledger.schemas import build_schema
from skyledger.storage.folders import materialize, short_lived_scratch
from skyledger.storage.plain import PlainTable, get_work_folder

_MICROS_PER_DAY = 86_400_000_000
_SEEN_IDS_SCHEMA = build_schema(update_id=LongType(), sent_on=DateType())

# Receives a micro-batch and the label that serves as the idempotency key for its writes.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamSettings:
    """Trigger settings for a streaming job.

    With an ``interval``, such as "1 minute", the job runs until stopped. Without one, it processes
    all available data and returns.
    """

    interval: str | None = None


def utc_day(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    epoch_days = floor(unix_micros(timestamp_column) / _MICROS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def run_stream(
    stream: DataFrame, path: str, settings: StreamSettings, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch, checkpointing to the work folder for ``path``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            handler(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{get_work_folder(path)}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    messages: DataFrame, path: str, settings: StreamSettings, handler: BatchHandler
) -> None:
    """Pass each message to ``handler`` exactly once, even if it is duplicated or arrives late.

    Deduplication runs within each batch, where Spark drops duplicates before the shuffle; the
    streaming operator would send all duplicates of a hot key to one task. Seen ids are partitioned
    by send date, which duplicates share, so each batch reads only the partitions for its own dates.
    """
    seen_ids_table = PlainTable(
        messages.sparkSession,
        f"{get_work_folder(path)}/seen",
        _SEEN_IDS_SCHEMA,
        "sent_on",
    )

    def process_new_messages(batch_df: DataFrame, label: str) -> None:
        if seen_ids_table.has_written(label):
            return
        new_messages = materialize(
            batch_df.distinct().withColumn("sent_on", utc_day("sent_at"))
        )
        if seen_ids_table.exists():
            seen_ids = seen_ids_table.read(seen_ids_table.partitions_of(new_messages))
            new_messages = materialize(
                new_messages.join(seen_ids, "update_id", "left_anti")
            )
        handler(new_messages.select(*messages.columns), label)
        seen_ids_table.append(new_messages, label)

    run_stream(messages, path, settings, process_new_messages)
