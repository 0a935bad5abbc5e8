"""Parse CSV files chunked at arbitrary byte offsets, even inside a character or a quoted field.

Files are never reassembled in full. Each chunk's prefix, through its first newline, is moved to the
preceding chunk, producing line-aligned blocks that can be decoded. Blocks that start inside quotes
are aligned to record boundaries in the same way. Per-file windows only process chunk metadata.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    decode,
    expr,
    first,
    inline,
    isnotnull,
    lag,
    last,
    length,
    lit,
    ltrim,
    min_by,
    nth_value,
    regexp_substr,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from skyledger.sources import csv_text
from skyledger.storage.folders import materialize

_CHUNK_KEY = ["file_id", "piece_id"]


def read_blocks(chunks: DataFrame, encoding: str | None = None) -> DataFrame:
    """Parse chunks (``file_id``, ``piece_id``, ``csv_bytes``) into record blocks of similar size.

    Each output row has a ``file_id``, the file's ``header_line`` and a ``records`` array. Chunks
    are ordered by ``piece_id`` within a file. If ``encoding`` is omitted, it is detected from each
    file's leading bytes.
    """
    blocks = materialize(
        _align_to_lines(chunks.where(length("csv_bytes") > 0), encoding)
    )
    boundaries = materialize(_find_record_starts(blocks))
    if not boundaries.where("cut IS DISTINCT FROM 0").isEmpty():
        blocks = _merge_chunk_prefixes(blocks.join(boundaries, _CHUNK_KEY), "text")

    first_record = regexp_substr("text", lit(csv_text.RECORD_PATTERN))
    header_candidates = blocks.select(*_CHUNK_KEY, first_record.alias("line")).where(
        isnotnull("line")
    )
    headers = header_candidates.groupBy("file_id").agg(
        F.min("piece_id").alias("header_piece"),
        min_by("line", "piece_id").alias("header_line"),
    )
    blocks = blocks.join(materialize(headers), "file_id").hint("rebalance")
    blocks = blocks.withColumn("lines", csv_text.split_records(col("text")))
    records = expr("if(piece_id = header_piece, slice(lines, 2, size(lines)), lines)")
    return blocks.select("file_id", "header_line", records.alias("records"))


def _align_to_lines(chunks: DataFrame, encoding: str | None) -> DataFrame:
    """Realign and decode chunks into ``text`` blocks that end at a newline or EOF."""
    encodings = [encoding] if encoding else [csv_text.UTF8, csv_text.UTF16]
    # A chunk's encoding and character alignment are unknown in isolation, so try all combinations.
    candidates = [
        (name, skip_bytes)
        for name in encodings
        for skip_bytes in range(len("\n".encode(name)))
    ]
    metadata = chunks.select(
        *_CHUNK_KEY,
        length("csv_bytes").alias("size"),
        substring("csv_bytes", 1, 2).alias("start"),
        array(*(_first_line_length(*candidate) for candidate in candidates)).alias(
            "line_ends"
        ),
    )
    file_prefix = concat(
        first("start").over(_all_chunks_window()),
        coalesce(nth_value("start", 2).over(_all_chunks_window()), lit(b"")),
    )
    metadata = metadata.withColumns(
        {
            "offset": zeroifnull(F.sum("size").over(_preceding_chunks_window())),
            "encoding": (
                lit(encoding) if encoding else csv_text.detect_encoding(file_prefix)
            ),
        }
    )
    boundary = when(col("offset") == 0, 0)
    for index, (name, skip_bytes) in enumerate(candidates):
        is_match = (col("encoding") == name) & (
            col("offset") % len("\n".encode(name)) == skip_bytes
        )
        boundary = boundary.when(is_match, col("line_ends")[index])
    boundaries = _with_target_chunk(metadata.withColumn("cut", boundary)).drop(
        "size", "start", "line_ends"
    )

    block_aggs = [F.min("encoding").alias("encoding"), F.min("offset").alias("offset")]
    blocks = _merge_chunk_prefixes(
        chunks.join(materialize(boundaries), _CHUNK_KEY), "csv_bytes", *block_aggs
    )
    text_without_bom = ltrim("text", lit(csv_text.BYTE_ORDER_MARK))
    text = when(col("offset") == 0, text_without_bom).otherwise(col("text"))
    return csv_text.decode(blocks, encodings).select(*_CHUNK_KEY, text.alias("text"))


def _first_line_length(encoding: str, skip_bytes: int) -> Column:
    """Return the byte length through the first newline, or null if there is none.

    Assumes the first character boundary is at offset ``skip_bytes``.
    """
    newline = "\n".encode(encoding)
    escaped_newline = "".join(f"\\x{byte:02x}" for byte in newline)
    pattern = rf"(?s)\A.{{{skip_bytes}}}(?:.{{{len(newline)}}})*?{escaped_newline}"
    first_line = regexp_substr(decode("csv_bytes", "ISO-8859-1"), lit(pattern))
    return when(contains("csv_bytes", lit(newline)), length(first_line))


def _find_record_starts(blocks: DataFrame) -> DataFrame:
    """Compute ``cut``, the offset of the first record to start in each block, or null if none."""
    text = col("text")
    quote_prefixed = concat(lit('"'), text)
    metadata = blocks.select(
        *_CHUNK_KEY,
        text.contains('"').alias("has_quote"),
        text.rlike(csv_text.UNCLOSED_QUOTE_PATTERN).cast("int").alias("from_outside"),
        quote_prefixed.rlike(csv_text.UNCLOSED_QUOTE_PATTERN)
        .cast("int")
        .alias("from_inside"),
        (
            length(regexp_substr(quote_prefixed, lit(csv_text.FIRST_RECORD_PATTERN)))
            - 1
        ).alias("rest"),
    )
    # Each block preserves the incoming quote state, toggles it, or resets it to a fixed value.
    toggle_count = expr("count_if(from_outside > from_inside)").over(_file_window())
    metadata = metadata.withColumn("flips", toggle_count)
    last_reset = last(
        expr("if(from_outside = from_inside, from_inside + flips, NULL)"), True
    )
    quote_state = zeroifnull(last_reset.over(_preceding_chunks_window())) + lag(
        "flips", 1, 0
    ).over(_file_window())
    # A quote that is never closed is treated as a literal character.
    last_quote_chunk = F.max(when(col("has_quote"), col("piece_id"))).over(
        _all_chunks_window()
    )
    starts_in_quotes = (quote_state % 2 == 1) & (col("piece_id") <= last_quote_chunk)
    boundary = when(starts_in_quotes, col("rest")).otherwise(0)
    return _with_target_chunk(metadata.select(*_CHUNK_KEY, boundary.alias("cut")))


def _with_target_chunk(boundaries: DataFrame) -> DataFrame:
    candidate_id = when(isnotnull("cut"), col("piece_id"))
    return boundaries.withColumn(
        "receiver",
        last(candidate_id, ignorenulls=True).over(_preceding_chunks_window()),
    )


def _merge_chunk_prefixes(
    chunks: DataFrame, content_col: str, *extra_aggs: Column
) -> DataFrame:
    """Move each chunk's prefix up to ``cut`` (the whole chunk if null) to its ``receiver``."""
    prefix = substring(content_col, lit(1), coalesce("cut", length(content_col)))
    suffix = substring(content_col, col("cut") + 1, length(content_col))
    segment_structs = [
        struct(col(block_col).alias("block"), segment.alias("half"))
        for block_col, segment in (("receiver", prefix), ("piece_id", suffix))
    ]
    segments = chunks.select("*", inline(array(*segment_structs)))
    sorted_segments = sort_array(collect_list(struct("piece_id", "half")))["half"]
    initial_value = lit("").cast(chunks.schema[content_col].dataType)
    merged = aggregate(
        sorted_segments, initial_value, lambda acc, segment: concat(acc, segment)
    )
    blocks = segments.dropna(subset=["block", "half"]).groupBy("file_id", "block")
    return blocks.agg(merged.alias(content_col), *extra_aggs).withColumnRenamed(
        "block", "piece_id"
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("piece_id")


def _preceding_chunks_window() -> WindowSpec:
    return _file_window().rowsBetween(Window.unboundedPreceding, -1)


def _all_chunks_window() -> WindowSpec:
    return _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
