"""Streaming ingestion of incoming files into a typed table and finished flights into the target."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5
from pyspark.sql.types import StringType

from skyledger.operators.loading import (
    read_loaded_rows,
    find_rejected_rows,
    to_target_rows,
)
from skyledger.schemas import PARSED_FLIGHT_TYPES, TABLE_SCHEMAS, build_schema
from skyledger.sources.deliveries import get_latest_deliveries, read_flights
from skyledger.storage.folders import materialize
from skyledger.storage.plain import PlainTable, get_work_folder
from skyledger.storage.target import Target
from skyledger.streaming.runner import (
    StreamSettings,
    run_deduplicated_stream,
    run_stream,
)

_COPY_SCHEMA = build_schema(
    file_name=StringType(), **PARSED_FLIGHT_TYPES, name_digest=StringType()
)


def ingest_deliveries(
    deliveries: DataFrame, path: str, settings: StreamSettings
) -> DataFrame:
    """Sync the table at ``path`` with the typed records of the latest delivery per file name.

    A manifest tracks the latest delivery per name, so a stale delivery that arrives out of order is
    never parsed. Each name has its own partition, which a new delivery overwrites. Returns the
    table's rows, including their ``file_name``.
    """
    spark = deliveries.sparkSession
    metadata_columns = ["file_name", "delivered_at", "file_id"]
    table = PlainTable(spark, path, _COPY_SCHEMA, "name_digest")
    manifest = PlainTable(
        spark, f"{get_work_folder(path)}/register", deliveries[metadata_columns].schema
    )
    name_digest = md5("file_name").alias("name_digest")
    # Stream only each delivery's metadata and location so its contents are read just once.
    is_parquet_source = "csv_bytes" in deliveries.columns
    file_uri = col("_metadata.file_path" if is_parquet_source else "file_uri").alias(
        "file_uri"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(batch_df)
        manifest.replace(
            get_latest_deliveries(incoming_df[metadata_columns].union(manifest.read())),
            label,
        )
        latest_df = materialize(
            incoming_df.join(manifest.read(), "file_id", "left_semi")
        )
        flights = read_flights(
            _load_delivery_contents(latest_df) if is_parquet_source else latest_df,
            "file_name",
        )
        partitions = table.partitions_of(latest_df.select(name_digest))
        table.replace(flights.select("*", name_digest), label, partitions)

    run_stream(
        deliveries.select(*metadata_columns, file_uri), path, settings, process_batch
    )
    return table.read().drop("name_digest")


def load_finished_flights(
    messages: DataFrame,
    target: Target,
    path: str,
    quarantine_path: str,
    settings: StreamSettings,
) -> DataFrame:
    """Enrich arrival and cancellation reports and append them to ``target`` exactly once.

    Reports that exceed the text length limits go to the table at ``quarantine_path``. ``path``
    determines where the stream's checkpoint and state are stored. Returns the target's rows.
    """
    finished_flights = messages.where(col("kind").isin("arrived", "cancelled"))
    quarantine = PlainTable(
        messages.sparkSession,
        quarantine_path,
        find_rejected_rows(finished_flights).schema,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        target.append(to_target_rows(batch_df, target.layout), label)
        quarantine.append(find_rejected_rows(batch_df), label)

    run_deduplicated_stream(finished_flights, path, settings, process_batch)
    return read_loaded_rows(target)


def _load_delivery_contents(deliveries: DataFrame) -> DataFrame:
    """Read the given deliveries from their source Parquet files."""
    parquet_paths = [
        unquote(uri) for (uri,) in deliveries.select("file_uri").distinct().collect()
    ]
    stored_df = deliveries.sparkSession.read.schema(
        TABLE_SCHEMAS["flight_files"]
    ).parquet(*parquet_paths)
    return stored_df.join(deliveries, "file_id", "left_semi")
