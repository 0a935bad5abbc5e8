"""Apply the status feed to the flights and their daily summary.

Messages are deduplicated per flight key by latest ``event_at``, with ties broken by the highest
``update_id``. The result is unaffected by message order or duplicates, so every step here is
idempotent.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from skyledger.functions.flight import is_cancelled, is_delayed
from skyledger.functions.measures import all_not_null
from skyledger.operators.days import build_date_filter, without_keys
from skyledger.operators.skew import skew_aware_join
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, TABLE_SCHEMAS
from skyledger.storage.folders import materialize, short_lived_scratch
from skyledger.storage.plain import PlainTable, get_work_folder

_PRECEDENCE_COLUMNS = ["event_at", "update_id"]


def is_delete() -> Column:
    """Return whether the message deletes its flight."""
    return col("kind") == "withdrawn"


def latest_message_struct(*columns: str) -> Column:
    """Aggregate to a struct of the latest message's ``event_at``, ``update_id`` and ``columns``."""
    return F.max(struct(*_PRECEDENCE_COLUMNS, *columns))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each flight key without nulls, including deletes."""
    latest = latest_message_struct(
        *messages.drop(*FLIGHT_KEY, *_PRECEDENCE_COLUMNS).columns
    )
    grouped = messages.where(all_not_null(*FLIGHT_KEY)).groupBy(*FLIGHT_KEY)
    return grouped.agg(latest.alias("winner")).select(*FLIGHT_KEY, "winner.*")


def merge_updates(flights: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply each flight key's latest message as an upsert or delete, replacing all of its rows.

    ``update_id`` identifies the applied message and is null for rows with no matching message.
    """
    latest = materialize(
        get_latest_messages(
            messages.select(*_PRECEDENCE_COLUMNS, "kind", *FLIGHT_COLUMNS)
        )
    )
    upserts = latest.where(~is_delete()).select(*FLIGHT_COLUMNS, "update_id")
    return without_keys(flights, latest).unionByName(upserts, allowMissingColumns=True)


def split_by_sent_time(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into ``num_batches`` equal ``sent_at`` intervals, in chronological order."""
    sent_micros = unix_micros("sent_at")
    first, last = messages.agg(F.min(sent_micros), F.max(sent_micros)).first()
    if first is None:
        return []
    bounds = [
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    ]
    timestamps = [timestamp_micros(lit(bound)) for bound in bounds]
    return [
        messages.where((col("sent_at") >= start) & (col("sent_at") < end))
        for start, end in pairwise(timestamps)
    ]


def summarize_days(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts, cancellations and departure delays by date and origin."""
    return flights.groupBy("flight_date", "origin_airport").agg(
        count("*").alias("total_flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        count_if(is_delayed()).alias("delayed_flights"),
        avg("departure_delay").alias("avg_departure_delay"),
    )


class DailySummary:
    """A materialized ``summarize_days`` result, updated incrementally from the feed.

    The source flights are never rewritten. Each flight's latest message is stored in a table
    partitioned by date, so a late-arriving message cannot overwrite a newer one from a prior batch.
    """

    _COLUMNS = (*FLIGHT_KEY, "cancelled", "departure_delay")

    def __init__(self, flights: DataFrame, path: str):
        spark = flights.sparkSession
        summary = summarize_days(flights)
        self._flights = flights.select(*self._COLUMNS)
        self._summary = PlainTable(spark, path, summary.schema)
        self._kept = [*_PRECEDENCE_COLUMNS, "kind", *self._COLUMNS]
        schema = StructType(
            [TABLE_SCHEMAS["flight_updates"][name] for name in self._kept]
        )
        self._winners = PlainTable(
            spark, f"{get_work_folder(path)}/winners", schema, "flight_date"
        )
        if not self._summary.exists():
            self._summary.replace(summary)

    @short_lived_scratch()
    def apply(self, messages: DataFrame) -> None:
        """Recompute the dates with new updates in ``messages``; write nothing if there are none."""
        incoming = materialize(get_latest_messages(messages.select(*self._kept)))
        existing = self._winners.read(self._winners.partitions_of(incoming))
        key_conditions = [incoming[name] == existing[name] for name in FLIGHT_KEY]
        versions = [
            struct(*(df[name] for name in _PRECEDENCE_COLUMNS))
            for df in (incoming, existing)
        ]
        changes = incoming.join(
            existing, [*key_conditions, versions[0] <= versions[1]], "left_anti"
        )
        if not (changed_partitions := self._winners.partitions_of(changes)):
            return

        latest = materialize(
            get_latest_messages(
                self._winners.read(changed_partitions).unionByName(changes)
            )
        )
        flights = self._flights.where(build_date_filter(latest))
        unchanged = skew_aware_join(
            flights, latest.select(FLIGHT_KEY), FLIGHT_KEY, "left_anti"
        )
        upserts = latest.where(~is_delete()).select(*self._COLUMNS)
        dates = latest.select("flight_date").distinct()
        recomputed = summarize_days(unchanged.unionByName(upserts)).join(
            dates, "flight_date", "semi"
        )
        # Write message state last, so a retry after a failure between writes sees the same changes.
        self._summary.replace(
            self.read().join(dates, "flight_date", "anti").unionByName(recomputed)
        )
        self._winners.replace(latest, partitions=changed_partitions)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._summary.read()
