"""End-to-end pipeline: read, verify, run three reports, enrich, load a sample, report flight time.

Each stage persists its result under ``<output_dir>/runs/<run_id>``. Rerunning with the same
``run_id`` skips completed stages; omitting it starts a new run. The load atomically overwrites the
target, so neither case can duplicate rows.
"""

import logging
import uuid
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from skyledger.operators import cancellations, delays, loading, quality, sql_reports
from skyledger.operators.enrichment import PREVIEW_COLUMNS, enrich, enrichment_counts
from skyledger.operators.inspection import as_text, log_rows, log_schema
from skyledger.plans.exports import ingest_export
from skyledger.session import run_in_parallel
from skyledger.sources import deliveries
from skyledger.sources.parquet_copy import read_deliveries_cached
from skyledger.sources.tables import has_parquet, read_table, read_tables
from skyledger.storage.database import DatabaseConfig, open_target
from skyledger.storage.folders import resolve_output_folder
from skyledger.storage.stages import StageStore
from skyledger.storage.target import Target

log = logging.getLogger(__name__)


def run_whole_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the pipeline on the delivered CSV files and return a summary of its reports.

    This is the standard entry point. The stages persist the full reports; the summary has one row
    per ranked airline, airport and day part, plus one for the number of rows loaded.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    files, airlines, airports = read_tables(
        spark, data_dir, "flight_files", "airlines", "airports"
    )
    results = run_stages(
        lambda: read_deliveries_cached(files, f"{output_dir}/flights_copy").flights,
        airlines,
        airports,
        open_target(spark, output_dir, database),
        _open_stage_store(spark, output_dir, run_id),
    )
    return summarize_results(results)


def run_whole_job_on_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseConfig | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the whole job on an export: flights*.csv, airlines.csv and airports.csv.

    For flights that come as a few large files rather than as many deliveries. The files may also
    lie in the tables ``flight_export`` and ``lookup_files``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    airlines, airports = _read_export_lookups(spark, data_dir)
    results = run_stages(
        lambda: ingest_export(spark, data_dir, output_dir),
        airlines,
        airports,
        open_target(spark, output_dir, database),
        _open_stage_store(spark, output_dir, run_id),
    )
    return summarize_results(results)


def run_stages(
    read_flights: Callable[[], DataFrame],
    airlines: DataFrame,
    airports: DataFrame,
    target: Target,
    stage_store: StageStore,
) -> dict[str, DataFrame]:
    """Run any incomplete stages and return the persisted result of every stage.

    ``read_flights`` returns the typed flights from Parquet. Stages that only read the flights run
    in parallel. Enriched rows are not persisted: the two columns are cheaper to derive than write.
    """
    read_flights = cache(read_flights)
    results = {
        "read": stage_store.run("read", lambda: quality.row_count(read_flights()))
    }
    flights = read_flights()

    def verify() -> DataFrame:
        log_schema("Flight columns", flights)
        log_rows("First flights", flights, 5)
        return quality.verify(flights)

    def count_enriched() -> DataFrame:
        log_rows("Enriched flights", enrich(flights).select(*PREVIEW_COLUMNS))
        return enrichment_counts(flights)

    def load() -> DataFrame:
        loading.load_sample(flights, target)
        return quality.row_count(target.read())

    results |= stage_store.run_all(
        verify=verify,
        top_airlines=lambda: delays.top_airlines(flights, airlines),
        top_airports=lambda: cancellations.top_airports(flights, airports),
        time_of_day=lambda: delays.by_time_of_day(flights),
        enrich=count_enriched,
    )
    results["load"] = stage_store.run("load", load)
    results["flight_time"] = stage_store.run(
        "flight_time", lambda: sql_reports.flight_time(target.read(), airlines)
    )
    tables = run_in_parallel(
        flights.sparkSession, *(partial(as_text, r) for r in results.values())
    )
    for name, table in zip(results, tables):
        log.info("Result of %s:\n%s", name, table)
    return results


def summarize_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the three reports and the loaded row count into one long-format DataFrame."""
    null_col = lit(None)
    airport_cols = [
        "origin_airport",
        "airport_name",
        "cancellation_percentage",
        "total_flights",
    ]
    time_of_day_cols = ["time_of_day", null_col, "avg_departure_delay", "flight_count"]
    summaries = [
        results["top_airlines"].select(lit("airline_delay"), "*"),
        results["top_airports"].select(lit("airport_cancellation"), *airport_cols),
        results["time_of_day"].select(lit("time_of_day"), *time_of_day_cols),
        results["load"].select(
            lit("load"), lit("flights"), null_col, null_col, "row_count"
        ),
    ]
    return reduce(DataFrame.union, summaries).toDF(
        "report", "label", "name", "value", "flight_count"
    )


def summarize_stages(
    results: dict[str, DataFrame], stage_store: StageStore
) -> DataFrame:
    """Return the number of rows produced or processed and the attempt count for each stage."""
    row_count_exprs = {
        "read": F.sum("row_count"),
        "verify": F.sum("non_empty_rows"),
        "enrich": F.sum(when(isnull("day_part"), col("count"))),
        "load": F.sum("row_count"),
    }
    summaries = [
        result.agg(
            lit(name).alias("stage"),
            zeroifnull(row_count_exprs.get(name, count("*"))).alias("row_count"),
            lit(stage_store.attempts(name)).alias("attempts"),
        )
        for name, result in results.items()
    ]
    return reduce(DataFrame.union, summaries)


def _read_export_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    if not has_parquet(spark, data_dir, "lookup_files"):
        return read_tables(spark, data_dir, "airlines", "airports")
    files = read_table(spark, data_dir, "lookup_files")
    return [
        deliveries.read_airlines(files.where(files.file_name == "airlines.csv")),
        deliveries.read_airports(files.where(files.file_name == "airports.csv")),
    ]


def _open_stage_store(
    spark: SparkSession, output_dir: str, run_id: str | None
) -> StageStore:
    run_id = run_id or uuid.uuid4().hex
    log.info("Run %s writes to %s", run_id, output_dir)
    return StageStore(spark, f"{output_dir}/runs/{run_id}")
