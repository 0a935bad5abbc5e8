"""Sessionize delayed departures into bursts: runs of reports at one airport with no long gaps.

Spark's session windows emit changes only after the watermark closes them, and then drop late
reports. Here a late report can still merge two bursts, so bursts are stored in a table and each
micro-batch is merged into it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from skyledger.functions.flight import is_delayed
from skyledger.functions.measures import all_not_null
from skyledger.storage.plain import PlainTable
from skyledger.streaming.runner import StreamSettings, run_deduplicated_stream, utc_day

MAX_BURST_GAP = timedelta(hours=2)


def merge_bursts(bursts: DataFrame, max_gap: timedelta = MAX_BURST_GAP) -> DataFrame:
    """Merge bursts at the same airport that overlap or are at most ``max_gap`` apart.

    Bursts starting in the same ``max_gap``-wide time bucket always merge. They are pre-aggregated,
    so the window processes only a few rows per airport and day regardless of report volume.
    """
    gap_micros = _to_micros(max_gap)
    time_bucket = floor(unix_micros("first_at") / gap_micros)
    airport_window = Window.partitionBy("origin_airport").orderBy("first_at")
    previous_end = F.max("last_at").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = unix_micros("first_at") - unix_micros(previous_end) > gap_micros
    bucketed_df = _aggregate_bursts(bursts, time_bucket).withColumn(
        "after_pause", is_new_burst
    )
    return _aggregate_bursts(bucketed_df, count_if("after_pause").over(airport_window))


def track_delay_bursts(
    messages: DataFrame, path: str, settings: StreamSettings
) -> DataFrame:
    """Maintain a table at ``path`` of all delay bursts, including open ones.

    The table is partitioned by burst end date. Each batch rewrites the partitions it could affect.
    """
    is_relevant = (
        (col("kind") == "departed") & is_delayed() & all_not_null("origin_airport")
    )
    single_report_bursts = messages.where(is_relevant).select(
        "update_id",
        "sent_at",
        "origin_airport",
        col("event_at").alias("first_at"),
        col("event_at").alias("last_at"),
        lit(1).cast("long").alias("delayed_flights"),
        col("departure_delay").cast("long").alias("delay_minutes"),
    )
    last_day = utc_day("last_at").alias("last_day")
    schema = (
        single_report_bursts.drop("update_id", "sent_at").select("*", last_day).schema
    )
    table = PlainTable(messages.sparkSession, path, schema, "last_day")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        cutoff = timestamp_micros(
            F.min(unix_micros("first_at")) - _to_micros(MAX_BURST_GAP)
        )
        (cutoff_day,) = (
            batch_df.select(cutoff.alias("reach"))
            .select(unix_date(utc_day("reach")))
            .first()
        )
        recent_bursts = table.read().where(
            col("last_day") >= date_from_unix_date(lit(cutoff_day))
        )
        merged_bursts = merge_bursts(
            batch_df.unionByName(recent_bursts, allowMissingColumns=True)
        )
        table.replace(
            merged_bursts.select("*", last_day),
            label,
            table.partitions_of(recent_bursts),
        )

    run_deduplicated_stream(single_report_bursts, path, settings, process_batch)
    return table.read().drop("last_day")


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _aggregate_bursts(bursts: DataFrame, group_key: Column) -> DataFrame:
    return (
        bursts.withColumn("part", group_key)
        .groupBy("origin_airport", "part")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("delayed_flights").alias("delayed_flights"),
            F.sum("delay_minutes").alias("delay_minutes"),
        )
        .drop("part")
    )
