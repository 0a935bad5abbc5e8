"""Jobs that read a flight export: plain ``flights*.csv`` files or a table of their chunks."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.inspection import compare_schema
from skyledger.schemas import FLIGHT_HEADER, FLIGHT_TYPES, build_schema
from skyledger.sources.csv_export import infer_schema
from skyledger.sources.parquet_copy import read_export_cached
from skyledger.sources.tables import export_path
from skyledger.storage.folders import resolve_output_folder


def ingest_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a CSV export from its typed Parquet cache, building the cache if missing or stale.

    Parsing CSV costs more than any report, so it is only repeated when the files change.
    """
    cache_path = f"{resolve_output_folder(spark, output_dir)}/export_copy"
    return read_export_cached(spark, export_path(spark, data_dir), cache_path).flights


def check_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a CSV export's schema from all its values and compare it with the documented schema.

    A numeric column inferred as string contains values that will be lost when cast.
    """
    inferred = spark.createDataFrame(
        [], infer_schema(spark, export_path(spark, data_dir))
    )
    expected_types = {
        FLIGHT_HEADER[name]: dtype for name, dtype in FLIGHT_TYPES.items()
    }
    return compare_schema(inferred, build_schema(**expected_types))
