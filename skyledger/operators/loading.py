"""Conform flights to the target schema, load them, and reconcile and deduplicate the target."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    when,
)

from skyledger.functions.flight import day_part
from skyledger.functions.measures import all_not_null
from skyledger.operators.days import build_date_filter, with_keys
from skyledger.operators.enrichment import enrich
from skyledger.operators.reshape import merge_counts_by_key
from skyledger.operators.sampling import fast_sample_rows
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_TYPES
from skyledger.storage.folders import materialize, short_lived_scratch
from skyledger.storage.target import (
    FLIGHTS_LAYOUT,
    MEASURE_COLUMNS,
    TARGET_COLUMN_NAMES,
    MAX_TEXT_LENGTHS,
    TableLayout,
    Target,
)

SAMPLE_ROWS = 10_000


def within_length_limits() -> Column:
    """Check that all of a flight's string values are within the target's length limits."""
    return ~reduce(or_, _length_violations().values())


def is_appendable() -> Column:
    """Check that a flight has no null key columns and is within the target's length limits."""
    return all_not_null(*FLIGHT_KEY) & within_length_limits()


def find_rejected_rows(flights: DataFrame) -> DataFrame:
    """Return rows that exceed the length limits, listing the offending columns in ``too_long``."""
    violations = [
        when(is_too_long, name) for name, is_too_long in _length_violations().items()
    ]
    return flights.where(~within_length_limits()).withColumn(
        "too_long", concat_ws(",", *violations)
    )


def to_target_rows(
    flights: DataFrame, layout: TableLayout = FLIGHTS_LAYOUT
) -> DataFrame:
    """Enrich the flights within the length limits, then rename and cast columns for loading."""
    enriched = enrich(flights.where(within_length_limits())).withColumnsRenamed(
        TARGET_COLUMN_NAMES
    )
    return _cast_to_load_types(enriched, layout)


def read_loaded_rows(target: Target) -> DataFrame:
    """Read the target's rows without their IDs, cast to the types used at load time."""
    return _cast_to_load_types(target.read(), target.layout)


def from_stored_flights(stored_flights: DataFrame) -> DataFrame:
    """Convert a target extract of IDs and flight columns to the full target schema."""
    enriched = enrich(stored_flights).withColumnsRenamed(TARGET_COLUMN_NAMES)
    return enriched.select(
        [col(field.name).cast(field.dataType) for field in FLIGHTS_LAYOUT.schema]
    )


def to_stored_flights(target_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert target rows to the flight schema, keeping ``id`` and ``extra_columns``."""
    columns = [
        col(TARGET_COLUMN_NAMES[name]).try_cast(data_type).alias(name)
        for name, data_type in FLIGHT_TYPES.items()
    ]
    return target_rows.select("id", *columns, *extra_columns)


@short_lived_scratch()
def load_sample(
    flights: DataFrame,
    target: Target,
    size: int = SAMPLE_ROWS,
    seed: int = 0,
    runs: int = 1,
) -> None:
    """Overwrite the target with a sample of ``size`` flights that are within the length limits.

    Overwriting keeps reruns from duplicating rows. The sample is drawn once from the whole table,
    before enrichment, and reused for all ``runs``.
    """
    sample = fast_sample_rows(
        flights.where(within_length_limits()), size, seed, expected_rows=flights.count()
    )
    rows = to_target_rows(sample)
    for _ in range(runs):
        target.replace(rows)


def append_new(flights: DataFrame, target: Target) -> DataFrame:
    """Append flights whose key is not yet in the target, making the load idempotent.

    Returns daily counts of previously stored, rejected, skipped and appended rows. Keys are
    compared only for overlapping dates, and full rows are read only for dates with new flights.
    """
    stored_flights = to_stored_flights(target.read())
    is_valid = is_appendable()
    valid_flights = flights.where(is_valid)
    source_counts = flights.groupBy("flight_date").agg(
        count_if(~is_valid).alias("rejected_rows"),
        count_if(is_valid).alias("valid_rows"),
    )
    daily_counts = materialize(
        merge_counts_by_key(
            "flight_date",
            count_rows_per_day(stored_flights, "stored_rows"),
            source_counts,
        )
    )

    is_shared_date = build_date_filter(
        daily_counts.where("stored_rows > 0 AND valid_rows > 0")
    )
    is_new_date = ~is_shared_date & build_date_filter(
        daily_counts.where("stored_rows = 0 AND valid_rows > 0")
    )
    new_keys = materialize(
        _find_new_keys(
            valid_flights.where(is_shared_date), stored_flights.where(is_shared_date)
        )
    )
    target.append(
        to_target_rows(
            valid_flights.where(is_new_date).unionByName(
                with_keys(valid_flights, new_keys)
            )
        )
    )

    appended_count = when(is_shared_date, col("new_rows")).otherwise(col("valid_rows"))
    return merge_counts_by_key(
        "flight_date", daily_counts, new_keys.select("flight_date", "new_rows")
    ).select(
        "flight_date",
        "stored_rows",
        "rejected_rows",
        (col("valid_rows") - appended_count).alias("skipped_rows"),
        appended_count.alias("appended_rows"),
    )


def count_rows_per_day(flights: DataFrame, count_column: str) -> DataFrame:
    """Count rows per ``flight_date``, naming the result ``count_column``."""
    return flights.groupBy("flight_date").agg(count("*").alias(count_column))


def deduplicate_target(target: Target) -> DataFrame:
    """Deduplicate the target on all flight columns, keeping the row with the lowest ID.

    Returns the remaining rows, each with its number of deleted duplicates in ``removed_copies``.
    """
    target_rows = target.read()
    deduplicated = target_rows.groupBy(*TARGET_COLUMN_NAMES.values()).agg(
        F.min("id").alias("id"),
        # Keep the stored values: grouping turns -0.0 into 0.0, and ``is_long_haul`` was computed
        # before the distance was rounded.
        min_by("distance", "id").alias("first_distance"),
        min_by("is_long_haul", "id").alias("is_long_haul"),
        (count("*") - 1).alias("removed_copies"),
    )
    deduplicated = deduplicated.withColumns(
        {"distance": col("first_distance"), "day_part": day_part()}
    )
    retained_rows = target.keep_only(
        deduplicated.select(*target_rows.columns, "removed_copies")
    )
    return to_stored_flights(retained_rows, "removed_copies")


def reconcile(flights: DataFrame, stored_flights: DataFrame) -> DataFrame:
    """Count matched, missing and surplus rows per day between source and target.

    Rows are matched one-to-one on all flight columns. Distances are compared as 32-bit floats, the
    type used at load time. A stale row counts as both missing and surplus.
    """
    source_counts = count_rows_per_day(flights, "source_rows")
    target_counts = count_rows_per_day(stored_flights, "target_rows")
    daily_counts = materialize(
        merge_counts_by_key("flight_date", source_counts, target_counts)
    )
    # Shuffle full rows only for dates present on both sides; other dates only need counts.
    is_shared_date = build_date_filter(
        daily_counts.where("source_rows > 0 AND target_rows > 0")
    )

    def prepare_for_comparison(df: DataFrame) -> DataFrame:
        return df.where(is_shared_date).withColumn(
            "distance", col("distance").cast("float")
        )

    match_counts = _count_in_source_and_target(
        prepare_for_comparison(flights),
        prepare_for_comparison(stored_flights),
        FLIGHT_COLUMNS,
    ).select("flight_date", least("in_source", "in_target").alias("matched_rows"))
    return merge_counts_by_key("flight_date", daily_counts, match_counts).withColumns(
        {
            "missing_rows": col("source_rows") - col("matched_rows"),
            "surplus_rows": col("target_rows") - col("matched_rows"),
        }
    )


def _find_new_keys(flights: DataFrame, stored_flights: DataFrame) -> DataFrame:
    counts = _count_in_source_and_target(flights, stored_flights, FLIGHT_KEY)
    return counts.where("in_target = 0").select(
        *FLIGHT_KEY, col("in_source").alias("new_rows")
    )


def _count_in_source_and_target(
    source: DataFrame, target: DataFrame, columns: list[str]
) -> DataFrame:
    """Count source and target rows by ``columns``. Unlike a join, avoids shuffling duplicates."""
    combined = source.select(*columns, lit(True).alias("is_source")).union(
        target.select(*columns, lit(False))
    )
    return combined.groupBy(*columns).agg(
        count_if("is_source").alias("in_source"),
        count_if(~col("is_source")).alias("in_target"),
    )


def _length_violations() -> dict[str, Column]:
    return {
        name: isnotnull(name) & (length(name) > limit)
        for name, limit in MAX_TEXT_LENGTHS.items()
        if name in FLIGHT_COLUMNS
    }


def _cast_to_load_types(df: DataFrame, layout: TableLayout) -> DataFrame:
    load_types = layout.types | dict.fromkeys(MEASURE_COLUMNS, "float")
    return df.select(
        [col(name).try_cast(data_type) for name, data_type in load_types.items()]
    )
