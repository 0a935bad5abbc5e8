"""Validation of delivered CSV files: encoding, header, column types and corrupt records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from skyledger.functions.measures import sum_if
from skyledger.functions.parsing import is_date, is_decimal, is_integer
from skyledger.operators.casting import cast_flights, has_cast_failure
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER
from skyledger.sources.csv_text import header_index, split_fields, split_records
from skyledger.sources.deliveries import open_files, read_lines, read_records

_DEFAULT_HEADER_NAMES = list(FLIGHT_HEADER.values())


def encodings(deliveries: DataFrame) -> DataFrame:
    """Report each file's encoding, with known-column and record counts as a sanity check."""
    files = open_files(deliveries)
    if "text" in files.columns:
        line_count = size(split_records(col("text"))).cast("long")
        files = files.withColumn("record_count", greatest(line_count - 1, lit(0)))
    else:
        lines_by_file = read_lines(deliveries).groupBy("file_id")
        files = files.join(
            lines_by_file.agg(count("record").alias("record_count")), "file_id"
        )
    known_count = size(
        array_intersect("upper_header", lit(_DEFAULT_HEADER_NAMES))
    ).alias("known_columns")
    return files.select("file_id", "encoding", "has_bom", known_count, "record_count")


def header_problems(deliveries: DataFrame) -> DataFrame:
    """Report each file's 'missing', 'moved' and 'unknown' columns against the expected header."""

    def check_expected_column(name: Column, expected_index: Column) -> Column:
        actual_index = header_index(name)
        problem = when(actual_index < 0, "missing").when(
            actual_index != expected_index, "moved"
        )
        return struct(name.alias("column_name"), problem.alias("problem"))

    def check_actual_column(name: Column, index: Column) -> Column:
        problem = when(
            ~col("upper_header")[index].isin(_DEFAULT_HEADER_NAMES), "unknown"
        )
        return struct(name.alias("column_name"), problem.alias("problem"))

    findings = array_union(
        transform(lit(_DEFAULT_HEADER_NAMES), check_expected_column),
        transform("header", check_actual_column),
    )
    files = open_files(deliveries)
    return files.select("file_id", inline(findings)).where(col("problem").isNotNull())


def column_types(deliveries: DataFrame, encoding: str | None = None) -> DataFrame:
    """Infer column types per file, trying integer, double, date and string in that order."""
    integer_code, double_code, date_code, string_code = range(4)

    def infer_type_code(value: Column) -> Column:
        return (
            when(value.isNull(), None)
            .when(is_integer(value), integer_code)
            .when(is_date(value), date_code)
            .when(is_decimal(value), double_code)
            .otherwise(string_code)
        )

    # Most records in a file share the same sequence of field types, so pre-aggregate by that
    # sequence before exploding.
    type_counts = (
        read_lines(deliveries, col("header"), encoding=encoding)
        .withColumn("kinds", transform(split_fields(col("record")), infer_type_code))
        .groupBy("file_id", "header", "kinds")
        .count()
        .select("*", posexplode_outer("header").alias("index", "column_name"))
        .where(isnotnull("index"))
        .withColumn("kind", get("kinds", col("index")))
    )
    min_code, max_code = F.min("kind"), F.max("kind")
    inferred_type = (
        when(max_code == integer_code, "integer")
        .when(max_code == double_code, "double")
        .when((min_code == date_code) & (max_code == date_code), "date")
        .otherwise("string")
    )
    return type_counts.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        sum_if(isnotnull("kind"), "count").alias("value_count"),
    )


def check_records(deliveries: DataFrame) -> DataFrame:
    """Parse records into typed flights, setting ``reason`` and ``corrupt_record`` on corrupt ones.

    A record is corrupt if its field count differs from the header's or it contains an unparseable
    date or number. ``corrupt_record`` holds the raw record text.
    """
    records = read_records(deliveries, FLIGHT_HEADER)
    reason = (
        when(col("surplus_fields") < 0, "too_few_fields")
        .when(col("surplus_fields") > 0, "too_many_fields")
        .when(has_cast_failure(), "bad_value")
    )
    checked_records = records.withColumn("reason", reason).select(
        "file_id",
        *FLIGHT_COLUMNS,
        "reason",
        when(col("reason").isNotNull(), col("record")).alias("corrupt_record"),
    )
    return cast_flights(checked_records)
