"""Jobs that load, repair, export and query the target table, and that apply the status feed.

A data directory may contain ``stored_flights``, an extract of previously loaded rows. Jobs that
need a populated target seed it with those rows if it does not exist yet. An existing target is
used as is.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.measures import all_not_null
from skyledger.operators import loading, sql_reports, updates
from skyledger.operators.inspection import preview
from skyledger.operators.reshape import merge_counts_by_key
from skyledger.schemas import FLIGHT_KEY
from skyledger.session import run_in_parallel
from skyledger.sources.tables import has_parquet, read_table, read_tables
from skyledger.storage.database import DatabaseConfig, open_target
from skyledger.storage.folders import resolve_output_folder, short_lived_scratch
from skyledger.storage.plain import publish
from skyledger.storage.quarantine import write_quarantine
from skyledger.storage.target import Target

log = logging.getLogger(__name__)

LOAD_OVERVIEW_SQL = """
    SELECT trunc(date, 'month') AS flight_month,
           count(*) AS total_rows,
           count_if(is_long_haul) AS long_haul_rows,
           count(carriers.iata_code) AS rows_with_listed_airline,
           count(origins.iata_code) AS rows_with_listed_origin
    FROM flights
    LEFT JOIN (SELECT DISTINCT iata_code FROM airlines) carriers
        ON airline = carriers.iata_code
    LEFT JOIN (SELECT DISTINCT iata_code FROM airports) origins
        ON origin_airport = origins.iata_code
    GROUP BY flight_month
"""


def load_flights_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    seed: int = 0,
    runs: int = 2,
) -> DataFrame:
    """Load 10,000 enriched flights into the target and read them back.

    Rows are sampled at random from the flights that fit the target schema. By default the load runs
    twice to simulate a retry and show that it creates no duplicates.
    """
    flights = read_table(spark, data_dir, "flights")
    target = open_target(spark, resolve_output_folder(spark, output_dir), database)
    loading.load_sample(flights, target, seed=seed, runs=runs)
    return loading.read_loaded_rows(target)


def replace_target_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Overwrite the target with all flights that fit its schema, and quarantine the rest.

    Existing data stays intact until the new data is complete, so a failed or repeated load is safe.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    flights = read_table(spark, data_dir, "flights")
    target = _open_seeded_target(spark, data_dir, output_dir, database)
    # Write the quarantine first, so that a failed job leaves the target unchanged.
    write_quarantine(
        loading.find_rejected_rows(flights), output_dir, "over_long_flights"
    )
    target.replace(loading.to_target_rows(flights))
    return loading.read_loaded_rows(target)


def append_new_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    runs: int = 2,
) -> DataFrame:
    """Append the flights not yet in the target and return daily audit counts covering every row.

    By default the load runs twice to simulate a retry; ``final_rows`` is counted after the last run.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    flights = read_table(spark, data_dir, "flights")
    target = _open_seeded_target(spark, data_dir, output_dir, database)
    rejected = flights.where(~loading.is_appendable())
    audit_counts, _ = run_in_parallel(
        spark,
        lambda: loading.append_new(flights, target),
        lambda: write_quarantine(rejected, output_dir, "rejected_flights"),
    )
    for _ in range(runs - 1):
        with short_lived_scratch():
            loading.append_new(flights, target)
    final_counts = loading.count_rows_per_day(
        loading.to_stored_flights(target.read()), "final_rows"
    )
    return merge_counts_by_key("flight_date", audit_counts, final_counts)


def repair_double_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Deduplicate the target after retried loads, keeping the smallest id in each group.

    Rows are duplicates if they match on all flight columns. The repair is idempotent.
    """
    return loading.deduplicate_target(
        _open_seeded_target(spark, data_dir, output_dir, database)
    )


def export_stored_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Export the full target to Parquet in parallel, and return its ids and flight columns.

    This offloads large analyses from the database. The exported and target row counts are logged.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    target_df = _open_seeded_target(spark, data_dir, output_dir, database).read()
    exported = publish(target_df, f"{output_dir}/exported_flights")
    log.info("Exported %d of %d stored rows", exported.count(), target_df.count())
    return loading.to_stored_flights(exported)


def reconcile_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Reconcile the target with the flights by date to find missing, duplicate and stale rows.

    A stale row counts as both missing and surplus. Dates with mismatches need to be reloaded.
    """
    target_df = loading.to_stored_flights(
        _open_seeded_target(spark, data_dir, output_dir, database).read()
    )
    return loading.reconcile(read_table(spark, data_dir, "flights"), target_df)


def airline_flight_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Aggregate the target's flights, miles and estimated flight hours by airline.

    The data has no flight times, so hours assume 500 mph. Results are sorted by hours, descending.
    """
    target_df = _open_seeded_target(spark, data_dir, output_dir, database).read()
    return sql_reports.flight_time(target_df, read_table(spark, data_dir, "airlines"))


def stored_airline_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Return the target's top five airlines by row count, with their mean departure delay.

    Rows that were loaded twice are counted twice, so this also serves as a check on the load.
    """
    return sql_reports.airline_stats(
        _open_seeded_target(spark, data_dir, output_dir, database).read()
    )


def stored_airport_cancel_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Return the target's top ten origins by percentage of cancelled flights.

    The percentage is rounded to two decimals before the origins are ranked.
    """
    target_df = _open_seeded_target(spark, data_dir, output_dir, database).read()
    return sql_reports.cancellation_stats(target_df)


def first_stored_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
) -> DataFrame:
    """Preview the first ten target rows by id to spot-check a load."""
    target_df = _open_seeded_target(spark, data_dir, output_dir, database).read()
    return preview(target_df, 10, ordered=True)


def adhoc_flight_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    sql: str = LOAD_OVERVIEW_SQL,
) -> DataFrame:
    """Run ad hoc SQL against the flights (target table), airlines and airports views.

    The default query summarizes the loaded rows by month.
    """
    views = {
        name: read_table(spark, data_dir, name) for name in ("airlines", "airports")
    }
    views["flights"] = _open_seeded_target(spark, data_dir, output_dir, database).read()
    return sql_reports.run_sql(sql, views)


@short_lived_scratch()
def merge_flight_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes; quarantine messages with an incomplete key.

    The latest message for a flight replaces all its rows, regardless of feed order. A failed merge
    leaves the existing table intact.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    flights, messages = read_tables(spark, data_dir, "flights", "flight_updates")
    write_quarantine(
        messages.where(~all_not_null(*FLIGHT_KEY)), output_dir, "keyless_messages"
    )
    return publish(
        updates.merge_updates(flights, messages), f"{output_dir}/merged_flights"
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the stored daily airport summary from the feed, batch by batch.

    Only the dates affected by a batch are recomputed, and replaying a batch is a no-op.
    """
    flights, messages = read_tables(spark, data_dir, "flights", "flight_updates")
    summary = updates.DailySummary(
        flights, f"{resolve_output_folder(spark, output_dir)}/daily_summary"
    )
    for batch in updates.split_by_sent_time(messages, batches):
        summary.apply(batch)
    return summary.read()


def _open_seeded_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    database: DatabaseConfig | None,
) -> Target:
    seed_df = None
    if has_parquet(spark, data_dir, "stored_flights"):
        seed_df = loading.from_stored_flights(
            read_table(spark, data_dir, "stored_flights")
        )
    elif output_dir is None and database is None:
        raise FileNotFoundError(
            f"No target is named, and {data_dir} holds no stored_flights"
        )
    return open_target(
        spark, resolve_output_folder(spark, output_dir), database, initial=seed_df
    )
