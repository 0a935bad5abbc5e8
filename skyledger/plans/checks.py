"""Data quality jobs that check flights against documented rules, each other and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import loading, lookups, quality
from skyledger.operators.inspection import log_rows, log_schema
from skyledger.sources.tables import read_table, read_tables
from skyledger.storage.folders import resolve_output_folder, short_lived_scratch
from skyledger.storage.plain import publish


def verify_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows, empty rows and nulls in the key columns; log the schema and five rows.

    This is an initial sanity check after a read. It reports problems without failing the job.
    """
    flights = read_table(spark, data_dir, "flights")
    log_schema("Flight columns", flights)
    log_rows("First flights", flights, 5)
    return quality.verify(flights)


def count_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flight rows without reading any columns.

    Reconcile this with the provider's row count before running other checks.
    """
    return quality.row_count(read_table(spark, data_dir, "flights"))


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flight rows in which every column is null.

    These rows come from CSV lines containing only commas. NaN and empty strings are not null.
    """
    return quality.drop_empty_rows(read_table(spark, data_dir, "flights"))


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in every flight column.

    The counts are exact. A sudden change in either indicates a broken export.
    """
    return quality.profile_columns(read_table(spark, data_dir, "flights"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flags, hours, weekdays and reasons outside their documented range.

    Reports treat hour 24 as night and flag 2 as not cancelled; this shows how often that happens.
    """
    return quality.domain_violations(read_table(spark, data_dir, "flights"))


def field_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate each cross-field consistency rule.

    A rule that most rows violate indicates a field whose meaning differs from its documentation.
    """
    return quality.consistency_violations(read_table(spark, data_dir, "flights"))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys and distinguish exact duplicates from conflicting versions.

    Exact duplicates can be dropped; conflicting versions need to be resolved.
    """
    return quality.find_duplicate_keys(read_table(spark, data_dir, "flights"))


def target_schema_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights with strings that exceed the target's column lengths, before loading.

    A single such row fails an entire database load. ``too_long`` names the offending columns.
    """
    return loading.find_rejected_rows(read_table(spark, data_dir, "flights"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airline and airport codes used by flights but missing from the lookup tables.

    These codes have no name in the reports. Their dates help distinguish new airports from typos.
    """
    return lookups.find_orphan_codes(
        *read_tables(spark, data_dir, "flights", "airlines", "airports")
    )


@short_lived_scratch()
def resolve_airport_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve numeric or misspelled codes to airports in the lookup table.

    Reports would otherwise split one airport into several. All flights are written with the
    resolved codes alongside the originals.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    flights, airports = read_tables(spark, data_dir, "flights", "airports")
    resolved = lookups.resolve_airport_codes(flights, airports)
    resolved = publish(resolved, f"{output_dir}/resolved_codes")
    publish(
        lookups.with_resolved_airports(flights, resolved),
        f"{output_dir}/resolved_flights",
    )
    return resolved


def duplicate_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes in the lookup tables and count the flights that use each.

    A plain join would fan out those flights. Reports keep the smallest name for each code.
    """
    return lookups.find_duplicate_codes(
        *read_tables(spark, data_dir, "flights", "airlines", "airports")
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's reported distances with the distance between its airports.

    A deviation above 10% suggests kilometres if it affects a few flights, or incorrect coordinates
    if it affects the whole route.
    """
    return lookups.check_distances(*read_tables(spark, data_dir, "flights", "airports"))
