"""A typed Parquet cache of CSV flight data, built on first use and rebuilt when the source changes.

A complete copy contains an empty success marker whose name encodes the source fingerprint and the
size of the copy in bytes.
"""

import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from skyledger.sources import csv_export, deliveries
from skyledger.storage.folders import Location, get_shared_root
from skyledger.storage.plain import publish

log = logging.getLogger(__name__)


class ParquetCopy(NamedTuple):
    """Flights read from the Parquet copy, and whether the copy had to be rebuilt from CSV."""

    flights: DataFrame
    rebuilt: bool


def read_deliveries_cached(files_df: DataFrame, copy_path: str) -> ParquetCopy:
    """Read delivered files through the Parquet cache.

    A new delivery invalidates the cache even if its content is identical.
    """
    return _read_or_rebuild(
        copy_path, files_df, lambda: deliveries.read_flights(files_df)
    )


def read_export_cached(
    spark: SparkSession, path: str, copy_path: str | None = None
) -> ParquetCopy:
    """Read a CSV export through a cache keyed on file names, sizes and modification times.

    If ``copy_path`` is omitted, the copy is stored in the shared folder for all jobs to reuse.
    """
    files_df = deliveries.read_delivery_folder(spark.read, path)
    return _read_or_rebuild(
        copy_path, files_df, lambda: csv_export.read_flights(spark, path)
    )


def _read_or_rebuild(
    copy_path: str | None, files_df: DataFrame, parse: Callable[[], DataFrame]
) -> ParquetCopy:
    spark = files_df.sparkSession
    fingerprint = _compute_fingerprint(files_df)
    copy_path = copy_path or _resolve_shared_copy_path(spark, fingerprint)
    if _get_success_marker(spark, copy_path, fingerprint).exists():
        log.info("The Parquet copy at %s is current", copy_path)
        return ParquetCopy(spark.read.parquet(copy_path), rebuilt=False)
    log.info("Building the Parquet copy at %s", copy_path)
    flights_df = publish(parse(), copy_path)
    _get_success_marker(spark, copy_path, fingerprint).create_marker()
    return ParquetCopy(flights_df, rebuilt=True)


def _resolve_shared_copy_path(spark: SparkSession, fingerprint: str) -> str:
    """Return the path of a complete copy, or a unique new one so concurrent jobs do not collide."""
    folder = f"{get_shared_root(spark).rstrip('/')}/skyledger/copies/{fingerprint}"
    paths = (f"{folder}/{name}" for name in sorted(Location(spark, folder).names()))
    complete_paths = (
        path for path in paths if _get_success_marker(spark, path, fingerprint).exists()
    )
    return next(complete_paths, f"{folder}/{uuid.uuid4().hex}")


def _get_success_marker(
    spark: SparkSession, copy_path: str, fingerprint: str
) -> Location:
    folder = Location(spark, copy_path)
    return folder / f"_copy-of-{fingerprint}-in-{folder.size()}-bytes"


def _compute_fingerprint(files_df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the files' metadata."""
    checksum = F.sum(
        xxhash64("file_id", "file_name", "delivered_at").cast("decimal(38)")
    )
    file_count, hash_sum = files_df.agg(count("*"), checksum).first()
    return f"{file_count}-files-{int(hash_sum or 0) % 2**64:016x}"
