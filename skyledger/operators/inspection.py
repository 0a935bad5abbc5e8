"""Helpers for inspecting and logging a DataFrame's schema and first rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StructType

log = logging.getLogger(__name__)


def preview(rows: DataFrame, count: int = 5, ordered: bool = False) -> DataFrame:
    """Return the first ``count`` rows; ``ordered`` makes this deterministic but costs a full scan."""
    return (rows.orderBy(*rows.columns) if ordered else rows).limit(count)


def compare_schema(rows: DataFrame, expected: StructType) -> DataFrame:
    """Report each column's ``found_type``, ``expected_type`` and ``problem``, if any.

    Names are matched case-insensitively. ``problem`` is 'missing', 'unknown' or 'wrong_type'; all
    numeric types are treated as compatible.
    """
    actual_types = {field.name.upper(): field.dataType for field in rows.schema}
    expected_types = {field.name.upper(): field.dataType for field in expected}

    def check_column(name: str) -> str | None:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "unknown"
        both_numeric = isinstance(actual_types[name], NumericType) and isinstance(
            expected_types[name], NumericType
        )
        return (
            None
            if both_numeric or actual_types[name] == expected_types[name]
            else "wrong_type"
        )

    def format_type(data_type: DataType | None) -> str | None:
        return data_type and data_type.simpleString()

    return rows.sparkSession.createDataFrame(
        [
            (
                n,
                format_type(actual_types.get(n)),
                format_type(expected_types.get(n)),
                check_column(n),
            )
            for n in expected_types | actual_types
        ],
        "column_name string, found_type string, expected_type string, problem string",
    )


def as_text(rows: DataFrame, count: int = 20) -> str:
    """Format the first ``count`` rows as a text table with a header."""
    string_rows = preview(rows, count).select(
        [col(name).cast("string") for name in rows.columns]
    )
    lines = [rows.columns, *string_rows.fillna("null").collect()]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def log_schema(title: str, rows: DataFrame) -> None:
    """Log the names and types of the columns."""
    log.info(
        "%s: %s",
        title,
        ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes),
    )


def log_rows(title: str, rows: DataFrame, count: int = 20) -> None:
    """Log the first rows as a table."""
    log.info("%s:\n%s", title, as_text(rows, count))
