"""Data quality checks for typed flights. They report problems without failing the job."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    weekday,
    when,
    zeroifnull,
)

from skyledger.functions.flight import (
    is_cancelled,
    is_valid_hour,
    has_valid_route,
    was_flown,
)
from skyledger.functions.measures import all_not_null, percentage, sum_if
from skyledger.operators.days import with_keys
from skyledger.operators.reshape import (
    fill_missing_column_counts,
    labelled_struct_array,
)
from skyledger.schemas import (
    CANCELLATION_REASONS,
    DELAY_CAUSES,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
)
from skyledger.storage.folders import materialize


def is_empty_row() -> Column:
    """Check whether all flight columns are null. NaN and empty strings do not count as null."""
    return reduce(and_, (col(name).isNull() for name in FLIGHT_COLUMNS))


def drop_empty_rows(flights: DataFrame) -> DataFrame:
    """Drop rows in which all flight columns are null."""
    return flights.where(~is_empty_row())


def row_count(rows: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return rows.agg(count("*").alias("row_count"))


def verify(flights: DataFrame) -> DataFrame:
    """Return a single-row summary of total, non-empty and empty rows and nulls in key columns."""
    return flights.agg(
        count("*").alias("total_rows"),
        (count("*") - count_if(is_empty_row())).alias("non_empty_rows"),
        count_if(is_empty_row()).alias("empty_rows"),
        count_if(isnull("flight_date")).alias("null_date"),
        count_if(isnull("airline")).alias("null_airline"),
        count_if(isnull("origin_airport")).alias("null_origin_airport"),
        count_if(isnull("destination_airport")).alias("null_destination_airport"),
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute null counts and exact distinct counts for every column.

    Columns of the same type are unpivoted together and counted by column and value. Each column is
    still read once, and the grouping key is much narrower than with a ``count_distinct`` per column.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in rows.dtypes:
        columns_by_type[dtype].append(name)
    value_counts = (
        rows.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select("column_name", isnull("value").alias("is_null"), "count")
        for columns in columns_by_type.values()
    )
    profile = (
        reduce(DataFrame.union, value_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(col("is_null"), "count").alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    return fill_missing_column_counts(profile, rows.columns).select(
        "column_name",
        "row_count",
        "null_count",
        percentage("null_count", "row_count").alias("null_percentage"),
        "distinct_count",
    )


def count_violations(
    rows: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count the checked rows and violations for each rule.

    A rule evaluates to true if the row passes, false if it fails and null if it does not apply.
    """
    counts = {
        name: {"checked_rows": count(condition), "violations": count_if(~condition)}
        for name, condition in rules.items()
    }
    return rows.agg(labelled_struct_array(label_col, counts).alias("rules")).select(
        inline("rules")
    )


def domain_violations(flights: DataFrame) -> DataFrame:
    """Count the values outside the documented domain of each coded column."""
    rules = {
        "cancellation_reason": col("cancellation_reason").isin(*CANCELLATION_REASONS),
        "diverted": col("diverted").isin(0, 1),
        "cancelled": col("cancelled").isin(0, 1),
        "departure_hour": is_valid_hour("departure_hour"),
        "arrival_hour": is_valid_hour("arrival_hour"),
        "day_of_week": col("day_of_week").between(1, 7),
    }
    return count_violations(flights, rules, "column_name")


def consistency_violations(flights: DataFrame) -> DataFrame:
    """Count violations of each cross-field rule implied by the documented field definitions."""
    cause_delays = [col(f"{cause}_delay").cast("double") for cause in DELAY_CAUSES]
    sum_matches = sum(zeroifnull(delay) for delay in cause_delays) == col(
        "arrival_delay"
    )
    rules = {
        "weekday": col("day_of_week") == weekday("flight_date") + 1,
        "reason_given": when(is_cancelled(), all_not_null("cancellation_reason")),
        "reason_absent": when(was_flown(), isnull("cancellation_reason")),
        "no_arrival": when(is_cancelled(), isnull("arrival_delay")),
        "cause_sum": when(coalesce(*cause_delays).isNotNull(), sum_matches),
        "two_airports": has_valid_route(),
    }
    return count_violations(flights, rules, "rule")


def find_duplicate_keys(flights: DataFrame) -> DataFrame:
    """Find duplicate flight keys. A ``version_count`` of 1 means the rows are exact duplicates.

    Most keys are unique, so keys are counted first and full rows are compared only for duplicates.
    """
    keyed = flights.where(all_not_null(*FLIGHT_KEY)).select(*FLIGHT_COLUMNS)
    duplicates = materialize(
        keyed.groupBy(*FLIGHT_KEY).count().where("count > 1").drop("count")
    )
    versions = with_keys(keyed, duplicates).groupBy(*FLIGHT_COLUMNS).count()
    return versions.groupBy(*FLIGHT_KEY).agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
