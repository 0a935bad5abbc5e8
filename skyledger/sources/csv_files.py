"""Read CSV files of any size from storage, each with its own encoding, line endings and header.

Spark's text reader splits each file across tasks at line feeds. A single scan finds *unsplittable*
files, whose lines do not map one-to-one to records, usually because of multiline quoted fields.
Their records are reassembled by ``csv_pieces``. All other files are read without a shuffle.
"""

import codecs
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    endswith,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from skyledger.sources import csv_pieces, csv_text
from skyledger.sources.csv_text import BYTE_ORDER_MARK, UTF8, UTF16
from skyledger.storage.folders import Location

LINES_PER_PIECE = 2_048

_INITIAL_READ_BYTES = 2**12
_MAX_CONCURRENT_READS = 16


class _FileHeader(NamedTuple):
    encoding: str
    has_bom: bool
    header_line: str | None


def open_files(listing: DataFrame, encoding: str | None = None) -> DataFrame:
    """Add ``encoding``, ``has_bom`` and ``header_line`` for each ``file_uri`` in the listing.

    Only headers are read. Like Spark's own file index, the result is held in memory.
    """
    spark = listing.sparkSession
    files = listing.toArrow()
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        headers = list(
            pool.map(
                partial(_read_header, spark, encoding), files["file_uri"].to_pylist()
            )
        )
    for name, dtype in zip(_FileHeader._fields, (pa.string(), pa.bool_(), pa.string())):
        values = [getattr(header, name) for header in headers]
        files = files.append_column(name, pa.array(values, dtype))
    return spark.createDataFrame(files)


def read_contents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read the records of opened files into two DataFrames keyed by ``file_uri``.

    The first has one ``record`` per row; the second has a ``records`` array per row. Every file
    appears in the second, possibly with an empty array.
    """
    record_dfs = [files.limit(0).selectExpr("file_uri", "string(NULL) AS record")]
    block_dfs = [
        files.selectExpr("file_uri", "cast(array() AS array<string>) AS records")
    ]
    file_rows = (
        files.select("encoding", "file_uri").where(isnotnull("header_line")).collect()
    )
    for encoding in sorted({file.encoding for file in file_rows}):
        uris = {file.file_uri for file in file_rows if file.encoding == encoding}
        unsplittable = _find_unsplittable_files(
            _read_lines(files, uris, encoding), encoding
        )
        if uris - unsplittable:
            lines = _read_lines(files, uris - unsplittable, encoding).where(
                "record <> '' AND NOT is_header"
            )
            record_dfs.append(lines.select("file_uri", "record"))
        if unsplittable:
            chunks = _lines_to_chunks(
                _read_raw_lines(files.sparkSession, unsplittable, encoding), encoding
            )
            block_dfs.append(
                csv_pieces.read_blocks(chunks, encoding).select("file_id", "records")
            )
    return reduce(DataFrame.union, record_dfs), reduce(DataFrame.union, block_dfs)


def _read_header(spark: SparkSession, encoding: str | None, uri: str) -> _FileHeader:
    """Read progressively larger prefixes of a file until its first record is complete."""
    file = Location(spark, unquote(uri))
    read_size = _INITIAL_READ_BYTES
    while True:
        prefix = file.first_bytes(read_size)
        resolved_encoding = _resolve_encoding(prefix, encoding)
        raw_text = prefix.decode(resolved_encoding, "replace")
        text = raw_text.lstrip(BYTE_ORDER_MARK)
        if len(prefix) < read_size or re.match(
            csv_text.FIRST_RECORD_PATTERN, text.lstrip("\r\n")
        ):
            header_match = re.search(csv_text.RECORD_PATTERN, text)
            return _FileHeader(
                resolved_encoding, raw_text != text, header_match and header_match[0]
            )
        read_size *= 4


def _resolve_encoding(prefix: bytes, encoding: str | None) -> str:
    if encoding is None:
        return (
            UTF16
            if prefix.startswith(codecs.BOM_UTF16_LE) or prefix[1:2] == b"\x00"
            else UTF8
        )
    if codecs.lookup(encoding).name == "utf-16":
        return UTF16 if prefix.startswith(codecs.BOM_UTF16_LE) else "UTF-16BE"
    return encoding.upper()


def _read_raw_lines(spark: SparkSession, uris: set[str], encoding: str) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)
    ]
    lines = spark.read.option("encoding", encoding).text(escaped_paths, lineSep="\n")
    return lines.select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("csv_bytes"),
    )


def _read_lines(files: DataFrame, uris: set[str], encoding: str) -> DataFrame:
    """Read each line as a ``record`` (line ending removed), with its ``size`` and ``is_header``."""
    lines = _read_raw_lines(files.sparkSession, uris, encoding).withColumns(
        {
            "size": length("csv_bytes"),
            "csv_bytes": _strip_suffix(col("csv_bytes"), "\r".encode(encoding)),
            "encoding": lit(encoding),
        }
    )
    # Spark's text reader strips the BOM only for UTF-8.
    bom = when(col("has_bom") & lit(encoding != UTF8), BYTE_ORDER_MARK).otherwise("")
    headers = files.select("file_uri", concat(bom, "header_line").alias("first_line"))
    lines = csv_text.decode(lines, [encoding]).join(broadcast(headers), "file_uri")
    return lines.selectExpr(
        "file_uri", "size", "text AS record", "text = first_line AS is_header"
    )


def _strip_suffix(content: Column, suffix: bytes) -> Column:
    stripped = substring(content, lit(1), length(content) - len(suffix))
    return when(endswith(content, lit(suffix)), stripped).otherwise(content)


def _find_unsplittable_files(lines: DataFrame, encoding: str) -> set[str]:
    """Find files split inside quotes or a multibyte character, or without exactly one header."""
    record = col("record")
    has_unclosed_quote = record.contains('"') & record.rlike(
        csv_text.UNCLOSED_QUOTE_PATTERN
    )
    has_partial_char = col("size") % len("\n".encode(encoding)) > 0
    is_unsplittable = bool_or(has_unclosed_quote | has_partial_char) | (
        count_if("is_header") != 1
    )
    files = (
        lines.groupBy("file_uri")
        .agg(is_unsplittable.alias("is_tangled"))
        .where("is_tangled")
    )
    return {file.file_uri for file in files.collect()}


def _lines_to_chunks(lines: DataFrame, encoding: str) -> DataFrame:
    """Concatenate consecutive lines into chunks. Each task reads lines in order, even on retry."""
    numbered = lines.withColumn("line", monotonically_increasing_id())
    chunk_index = expr(f"line div {LINES_PER_PIECE}").alias("run")
    newline_hex = "\n".encode(encoding).hex()
    content = expr(
        f"listagg(concat(csv_bytes, X'{newline_hex}')) WITHIN GROUP (ORDER BY line)"
    )
    chunks = numbered.groupBy("file_uri", "split", chunk_index).agg(
        content.alias("csv_bytes")
    )
    return chunks.selectExpr(
        "file_uri AS file_id", "struct(split, run) AS piece_id", "csv_bytes"
    )
