"""Cast string columns to their target types and report cast failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, isnotnull, struct, when

from skyledger.functions.measures import sum_if
from skyledger.functions.parsing import is_date, is_decimal, parse_date, parse_number
from skyledger.operators.reshape import fill_missing_column_counts
from skyledger.schemas import NUMERIC_COLUMNS


def cast_flights(text: DataFrame, number_type: str = "double") -> DataFrame:
    """Cast the date and numeric columns that are present, leaving other columns unchanged.

    An invalid date or decimal becomes null without affecting the rest of its row.
    """
    casts = {name: parse_number(col(name), number_type) for name in NUMERIC_COLUMNS}
    casts["flight_date"] = parse_date(col("flight_date"))
    return text.withColumns(
        {name: casts[name] for name in text.columns if name in casts}
    )


def cast_airports(text: DataFrame) -> DataFrame:
    """Cast airport coordinates to numbers without validating their range."""
    return text.withColumns(
        {name: parse_number(col(name)) for name in ("latitude", "longitude")}
    )


def has_cast_failure() -> Column:
    """Check whether a raw flight has a non-null date or number that would be cast to null."""
    is_invalid_date = isnotnull("flight_date") & ~is_date(col("flight_date"))
    numeric_values = array(*NUMERIC_COLUMNS)
    return is_invalid_date | exists(
        numeric_values, lambda value: value.isNotNull() & ~is_decimal(value)
    )


def summarize_cast_failures(text: DataFrame) -> DataFrame:
    """Report value count, failure count and top invalid value per date or numeric column."""
    column_names = ["flight_date", *NUMERIC_COLUMNS]
    value = col("value")
    is_date_column = col("column_name") == "flight_date"
    is_valid = when(is_date_column, is_date(value)).otherwise(is_decimal(value))
    # Group all valid values under null so that only distinct invalid values are shuffled.
    counts = (
        text.unpivot([], column_names, "column_name", "value")
        .where(value.isNotNull())
        .groupBy("column_name", when(~is_valid, value).alias("lost"))
        .count()
    )
    is_failure = col("lost").isNotNull()
    top_failure = F.min(when(is_failure, struct(-col("count"), "lost", "count")))
    report = counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        sum_if(is_failure, "count").alias("lost_count"),
        top_failure["lost"].alias("top_lost_value"),
        top_failure["count"].alias("top_lost_count"),
    )
    return fill_missing_column_counts(report, column_names)
