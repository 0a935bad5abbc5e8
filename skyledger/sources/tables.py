"""Read input tables from a data folder.

Each table is a Parquet file or folder named ``<table>.parquet``. If it is missing, reads fall back
to the folder's CSV files: ``flights*.csv``, ``airlines.csv`` and ``airports.csv``. Only the status
feed and the target table extract have no CSV fallback.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when
from pyspark.sql.types import IntegralType

from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER, FLIGHT_TYPES, TABLE_SCHEMAS
from skyledger.sources import deliveries
from skyledger.sources.parquet_copy import read_export_cached
from skyledger.storage.folders import Location

FLIGHT_FILES_GLOB = "flights*.csv"
BYTES_PER_BATCH = 256 * 2**30


def has_parquet(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as Parquet in ``data_dir``."""
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def export_path(spark: SparkSession, data_dir: str) -> str:
    """Return the flight export path: the chunked Parquet table if present, else the CSV glob."""
    is_chunked = has_parquet(spark, data_dir, "flight_export")
    return f"{data_dir}/{'flight_export.parquet' if is_chunked else FLIGHT_FILES_GLOB}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job.

    CSV flights are parsed once and cached as Parquet in the shared folder, with delays kept as
    doubles. File tables reference each CSV file by ``file_uri`` without loading its content.
    """
    if has_parquet(spark, data_dir, name):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    return _read_from_csv(spark, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, at least one file each.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    if has_parquet(spark, data_dir, name):
        # The file source requires a folder or a glob; a glob also lets the path be a single file.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )
    if name == "flight_files":
        return deliveries.read_delivery_folder(reader, data_dir, FLIGHT_FILES_GLOB)
    raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")


def _read_from_csv(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    def list_files(pattern: str) -> DataFrame:
        return deliveries.read_delivery_folder(spark.read, f"{data_dir}/{pattern}")

    match name:
        case "flights":
            parquet_copy = read_export_cached(spark, f"{data_dir}/{FLIGHT_FILES_GLOB}")
            return parquet_copy.flights.select(
                *map(_cast_to_declared_type, FLIGHT_COLUMNS)
            )
        case "flights_text":
            return deliveries.read_records(
                list_files(FLIGHT_FILES_GLOB), FLIGHT_HEADER
            )[FLIGHT_COLUMNS]
        case "airlines":
            return deliveries.read_airlines(list_files("airlines.csv"))
        case "airports":
            return deliveries.read_airports(list_files("airports.csv"))
        case "flight_files":
            return deliveries.read_delivery_folder(
                spark.read, data_dir, FLIGHT_FILES_GLOB
            )
        case "flight_export":
            return list_files(FLIGHT_FILES_GLOB)
        case "lookup_files":
            return list_files("air{lines,ports}.csv")
    raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")


def _cast_to_declared_type(name: str) -> Column:
    """Cast a column to its declared integral type, leaving delays and other types unchanged.

    Hours are floored (9.5 becomes 9); fractional flags and counts become null.
    """
    value, data_type = col(name), FLIGHT_TYPES[name]
    if name.endswith("_delay") or not isinstance(data_type, IntegralType):
        return value
    int_value = (
        floor(value) if name.endswith("_hour") else when(value == floor(value), value)
    )
    return int_value.try_cast(data_type).alias(name)
