"""Jobs that validate source files and raw text and ingest them into typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from skyledger.operators import casting, file_checks, publishing
from skyledger.operators.inspection import log_schema
from skyledger.sources import deliveries
from skyledger.sources.tables import read_table
from skyledger.storage.folders import resolve_output_folder
from skyledger.storage.plain import PlainTable, publish
from skyledger.storage.quarantine import write_quarantine, quarantine_path

log = logging.getLogger(__name__)


def ingest_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all source files into a Parquet copy, regardless of encoding and column order.

    Ragged and duplicate records are kept so that row counts can be reconciled with the files.
    A rerun overwrites the copy.
    """
    flights = deliveries.read_flights(read_table(spark, data_dir, "flight_files"))
    parquet_copy = publish(
        flights, f"{resolve_output_folder(spark, output_dir)}/flights_copy"
    )
    log.info("The Parquet copy holds %d rows", parquet_copy.count())
    return parquet_copy


def quarantine_corrupt_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records as typed rows; quarantine and return corrupt records as raw text.

    A record is corrupt if its field count differs from the header's or it has an unparseable date
    or number. The raw text lets the provider find and fix it. Files are parsed and written once;
    valid records go to the ``is_corrupt=false`` partition of ``checked_records``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    records = file_checks.check_records(read_table(spark, data_dir, "flight_files"))
    records = records.withColumn("is_corrupt", isnotnull("reason"))
    table = PlainTable(
        spark, f"{output_dir}/checked_records", records.schema, "is_corrupt"
    )
    table.replace(records, gather=False)
    corrupt = (
        table.read().where("is_corrupt").select("file_id", "reason", "corrupt_record")
    )
    return write_quarantine(corrupt, output_dir, "corrupt_records")


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source file's encoding and report its known columns and records once decoded.

    Reading UTF-16 as UTF-8 silently gives garbage, so the encoding is detected from leading bytes.
    """
    return file_checks.encodings(read_table(spark, data_dir, "flight_files"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, reordered and unknown columns in each source file's header.

    Ingestion matches columns by name, so a misspelled name silently produces an all-null column.
    """
    return file_checks.header_problems(read_table(spark, data_dir, "flight_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from its values to detect schema drift.

    The type is the first of integer, double, date and string that fits all of a column's values.
    """
    return file_checks.column_types(read_table(spark, data_dir, "flight_files"))


def read_airlines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airline lookup file.

    Codes and names are preserved verbatim, so a code such as 007 still matches the flights.
    """
    airlines = deliveries.read_airlines(
        _read_lookup_file(spark, data_dir, "airlines.csv")
    )
    return airlines.withColumnRenamed("airline", "airline_name")


def read_airports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport lookup file, with typed coordinates.

    A coordinate that is not a valid decimal becomes null, and the airport row is kept.
    """
    airports = deliveries.read_airports(
        _read_lookup_file(spark, data_dir, "airports.csv")
    )
    return airports.withColumnRenamed("airport", "airport_name")


def cast_flight_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text export's columns to date and 32-bit float; unparseable values become null.

    An invalid value neither fails the job nor drops its row. String columns are unchanged.
    """
    flights = casting.cast_flights(read_table(spark, data_dir, "flights_text"), "float")
    log_schema("Typed columns", flights)
    return flights


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column of the text export that become null when cast.

    The most frequent failing value usually shows the cause, such as a decimal comma or placeholder.
    """
    return casting.summarize_cast_failures(read_table(spark, data_dir, "flights_text"))


def clean_and_publish_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the text export's valid rows partitioned by month and account for all rejected rows.

    A row is quarantined as 'empty', 'bad_date', 'missing_code' or 'repeat', and is otherwise
    'published'. A rerun overwrites only the monthly partitions present in its input.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return publishing.publish_by_month(
        read_table(spark, data_dir, "flights_text"),
        f"{output_dir}/published_flights",
        quarantine_path(output_dir, "unpublished_flights"),
    )


def _read_lookup_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_files").where(col("file_name") == name)
