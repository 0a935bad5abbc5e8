"""Parse CSV files into records, resolving columns against each file's own header.

The input is a DataFrame of files in one of three forms: full content in ``csv_bytes``; chunked
content with an additional ``piece_id``; or a reference to the file in storage in ``file_uri``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    ltrim,
    regexp_substr,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from skyledger.operators.casting import cast_airports, cast_flights
from skyledger.schemas import AIRLINE_HEADER, AIRPORT_HEADER, FLIGHT_HEADER
from skyledger.sources import csv_files, csv_pieces, csv_text

RECORDS_PER_BLOCK = 2_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_CONTENT_COLUMNS = ["csv_bytes", "piece_id", "file_uri"]


def read_delivery_folder(
    reader: DataFrameReader | DataStreamReader, path: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list the files in a landing folder without opening them.

    ``delivered_at`` is the file's modification time. A stream reads each path only once, so a
    redelivered file with the same name must go in a new subfolder.
    """
    files_df = reader.load(
        path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files_df.select(
        xxhash64("path", "modificationTime", "length").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        col("_metadata.file_path").alias("file_uri"),
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery time and ID per file name, breaking ties by highest ID."""
    latest = F.max(struct("delivered_at", "file_id")).alias("latest")
    return deliveries.groupBy("file_name").agg(latest).select("file_name", "latest.*")


def open_files(deliveries: DataFrame, encoding: str | None = None) -> DataFrame:
    """Add ``encoding``, ``has_bom`` and the ``header`` and ``upper_header`` array columns.

    Expects unchunked files. The ``encoding`` argument applies only to files referenced by
    ``file_uri``. Inline bytes are replaced by a decoded ``text`` column.
    """
    if "file_uri" in deliveries.columns:
        return csv_text.with_header(csv_files.open_files(deliveries, encoding))
    content = col("csv_bytes")
    files_df = deliveries.withColumn("encoding", csv_text.detect_encoding(content))
    files_df = files_df.withColumn("has_bom", csv_text.has_byte_order_mark(content))
    files_df = csv_text.decode(files_df, [csv_text.UTF8, csv_text.UTF16])
    files_df = files_df.withColumn("text", ltrim("text", lit(csv_text.BYTE_ORDER_MARK)))
    header_line = regexp_substr("text", lit(csv_text.RECORD_PATTERN))
    return csv_text.with_header(files_df.withColumn("header_line", header_line))


def read_lines(
    deliveries: DataFrame, *header_exprs: Column, encoding: str | None = None
) -> DataFrame:
    """Return each raw ``record`` with its file metadata and the per-file ``header_exprs``.

    Blank lines are skipped. Rows with a null record are placeholders that keep header-only files
    in the result. Large files are distributed across the cluster before field parsing, which is
    far more expensive than finding line boundaries.
    """
    file_columns = [*deliveries.drop(*_CONTENT_COLUMNS).columns, *header_exprs]
    # With a plain explode, Spark infers a filter on the array and splits each file two more times.
    record = explode_outer("records")
    if "file_uri" in deliveries.columns:
        files_df = open_files(deliveries, encoding)
        single_records_df, blocks_df = csv_files.read_contents(files_df)
        lines_df = single_records_df.union(blocks_df.select("file_uri", record))
        metadata_df = broadcast(files_df.select("file_uri", *file_columns))
        return lines_df.join(metadata_df, "file_uri").drop("file_uri")
    if "piece_id" in deliveries.columns:
        blocks_df = csv_text.with_header(csv_pieces.read_blocks(deliveries, encoding))
    else:
        blocks_df = _split_into_blocks(open_files(deliveries))
    return (
        blocks_df.select(*file_columns, "records")
        .withColumn("record", record)
        .drop("records")
    )


def read_records(
    deliveries: DataFrame, header_names: Mapping[str, str], encoding: str | None = None
) -> DataFrame:
    """Return one row per record, with a string column for each entry in ``header_names``.

    Header matching is case-insensitive. Missing columns and missing or empty fields are null. Each
    row also includes its file metadata, the raw ``record``, and ``surplus_fields``: the record's
    field count minus the header's.
    """
    expected_names = lit(list(header_names.values())).cast("array<string>")
    indices = transform(
        expected_names, lambda name: csv_text.header_index(csv_text.ascii_upper(name))
    )
    header_exprs = [indices.alias("places"), size("header").alias("width")]
    records_df = read_lines(deliveries, *header_exprs, encoding=encoding).where(
        isnotnull("record")
    )
    return records_df.withColumn(
        "fields", csv_text.split_fields(col("record"))
    ).selectExpr(
        *deliveries.drop(*_CONTENT_COLUMNS).columns,
        *(
            f"get(fields, get(places, {i})) AS {column}"
            for i, column in enumerate(header_names)
        ),
        "record",
        "size(fields) - width AS surplus_fields",
    )


def read_flights(deliveries: DataFrame, source: str = "file_id") -> DataFrame:
    """Read typed flight records, with numbers as doubles and the file's ``source`` column first."""
    return cast_flights(
        read_records(deliveries, FLIGHT_HEADER).select(source, *FLIGHT_HEADER)
    )


def read_airlines(deliveries: DataFrame) -> DataFrame:
    """Read airline records from delivered files, keeping numeric-looking codes as strings."""
    return read_records(deliveries, AIRLINE_HEADER).select(*AIRLINE_HEADER)


def read_airports(deliveries: DataFrame) -> DataFrame:
    """Read airport records from delivered files, casting coordinates to numbers."""
    return cast_airports(
        read_records(deliveries, AIRPORT_HEADER).select(*AIRPORT_HEADER)
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    files_df = files_df.withColumn("lines", csv_text.split_records(col("text")))
    starts = sequence(lit(2), greatest(size("lines"), lit(2)), lit(RECORDS_PER_BLOCK))
    blocks = transform(starts, lambda start: F.slice("lines", start, RECORDS_PER_BLOCK))
    blocks_df = files_df.withColumn("records", explode_outer(blocks))
    return blocks_df.drop("text", "lines").hint("rebalance")
