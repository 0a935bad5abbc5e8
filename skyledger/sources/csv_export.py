"""Lossless readers for CSV exports that resolve columns by header name.

An export is either the CSV files at a path or glob, or a ``.parquet`` table of file chunks. Each
file may have its own encoding, header and line endings, and may contain multiline quoted fields.
Files of any size are split across tasks. UTF-8 and UTF-16LE are detected automatically; other
encodings must be specified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from skyledger.operators.casting import cast_flights, has_cast_failure
from skyledger.operators.file_checks import column_types
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER, TABLE_SCHEMAS
from skyledger.sources import deliveries
from skyledger.sources.csv_text import ascii_upper

_NARROWEST_COMMON_TYPE = {
    ("integer",): LongType(),
    ("double",): DoubleType(),
    ("double", "integer"): DoubleType(),
    ("date",): DateType(),
}


def open_export(spark: SparkSession, path: str) -> DataFrame:
    """Load the export as a DataFrame that the ``deliveries`` readers accept."""
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["flight_export"]).parquet(path)
    return deliveries.read_delivery_folder(spark.read, path)


def infer_schema(
    spark: SparkSession, path: str, encoding: str | None = None
) -> StructType:
    """Infer a merged schema across all files, using the narrowest type that fits each column."""
    per_file_types = column_types(open_export(spark, path), encoding)
    columns = per_file_types.groupBy(ascii_upper(col("column_name"))).agg(
        F.min(struct("file_id", "position", "column_name")).alias("first"),
        expr(
            "sort_array(collect_set(inferred_type) FILTER (WHERE value_count > 0)) AS seen"
        ),
    )
    rows = columns.orderBy("first").select("first.column_name", "seen").collect()
    return StructType(
        [
            StructField(name, _NARROWEST_COMMON_TYPE.get(tuple(types), StringType()))
            for name, types in rows
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read any export using its header names, as strings or with types from ``infer_schema``."""
    schema = infer_schema(spark, path, encoding)
    fields = {f"field_{index}": field for index, field in enumerate(schema)}
    header_names = {column: field.name for column, field in fields.items()}
    records = deliveries.read_records(open_export(spark, path), header_names, encoding)
    return records.select(
        [
            col(column)
            .cast(field.dataType if infer_types else "string")
            .alias(field.name)
            for column, field in fields.items()
        ]
    )


def read_flights(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read all records as typed flights, with numeric columns cast to double.

    ``corrupt_record`` holds the raw text of records with a field count mismatch or a failed cast.
    """
    raw_df = deliveries.read_records(open_export(spark, path), FLIGHT_HEADER, encoding)
    corrupt_record = when(
        (col("surplus_fields") != 0) | has_cast_failure(), col("record")
    )
    return cast_flights(
        raw_df.select(*FLIGHT_COLUMNS, corrupt_record.alias("corrupt_record"))
    )
