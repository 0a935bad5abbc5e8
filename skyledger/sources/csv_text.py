"""Column expressions that decode CSV and split it into records and fields.

Spark's CSV reader assumes a single encoding, line ending and column order per read, but here these
vary by file. All CSV sources use these shared expressions instead.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    ifnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from skyledger.session import default_settings

UTF8, UTF16 = "UTF-8", "UTF-16LE"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers let Java match records of any length without backtracking or recursion.
# A quote opens a quoted section only at the start of a field or immediately after another quoted
# section, so a stray quote does not consume subsequent lines.
_QUOTED_PATTERN = r'(?<![^,\n"])"[^"]*+"'
_STRAY_QUOTE_PATTERN = r'(?<=[^,\n"])"'
RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN}|"|\r(?!\n))++'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|{_QUOTED_PATTERN}|{_STRAY_QUOTE_PATTERN})*+"'
FIRST_RECORD_PATTERN = rf'\A(?:[^"\n]++|{_QUOTED_PATTERN}|{_STRAY_QUOTE_PATTERN})*+\n'

# The capture group holds the text between a field's quotes, or the whole field if it is unquoted.
_FIELD_AND_COMMA_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'


def detect_encoding(prefix: Column) -> Column:
    """Detect UTF-16LE from a leading BOM or two-byte ASCII character; default to UTF-8."""
    return when(
        _matches_at(prefix, b"\xff\xfe") | _matches_at(prefix, b"\x00", 2), UTF16
    ).otherwise(UTF8)


def has_byte_order_mark(prefix: Column) -> Column:
    """Return whether the bytes start with a UTF-16LE or UTF-8 BOM."""
    return _matches_at(prefix, b"\xff\xfe") | _matches_at(prefix, b"\xef\xbb\xbf")


def decode(df: DataFrame, encodings: list[str]) -> DataFrame:
    """Replace ``csv_bytes`` with decoded ``text``; each row's encoding must be in ``encodings``.

    Undecodable bytes are replaced with U+FFFD, so one corrupt file does not fail the job.
    """
    text = make_valid_utf8(col("csv_bytes").cast("string"))
    for name in sorted(set(encodings) - {UTF8}):
        text = when(col("encoding") == name, F.decode("csv_bytes", name)).otherwise(
            text
        )
    # Spark reads this setting when it resolves ``decode`` during analysis, not at execution time.
    with default_settings(
        df.sparkSession, {"spark.sql.legacy.codingErrorAction": "true"}
    ):
        return df.withColumn("text", text).drop("csv_bytes")


def split_records(text: Column) -> Column:
    """Split text into raw records, dropping line endings and blank lines.

    The record regex is only needed when the text contains quotes.
    """
    unquoted = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    quoted = regexp_extract_all(text, lit(RECORD_PATTERN), 0)
    return when(text.contains('"'), quoted).otherwise(unquoted)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, converting empty fields to null."""
    quoted = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    fields = when(record.contains('"'), quoted).otherwise(split(record, ","))
    return transform(fields, _unescape_field)


def with_header(df: DataFrame) -> DataFrame:
    """Parse ``header_line`` into ``header`` and ``upper_header`` arrays, empty if it is null."""
    names = transform(
        split_fields(col("header_line")), lambda name: ifnull(name, lit(""))
    )
    df = df.withColumn("header", coalesce(names, array()))
    return df.withColumn("upper_header", transform("header", ascii_upper))


def header_index(name: Column) -> Column:
    """Return the first zero-based index of uppercase ``name`` in the header, or -1 if absent."""
    return array_position("upper_header", name).cast("int") - 1


def ascii_upper(name: Column) -> Column:
    """Uppercase ASCII letters for case-insensitive matching of header names."""
    return translate(name, string.ascii_lowercase, string.ascii_uppercase)


def _matches_at(content: Column, expected: bytes, position: int = 1) -> Column:
    return substring(content, position, len(expected)) == lit(expected)


def _unescape_field(field: Column) -> Column:
    return when(field != "", replace(field, lit('""'), lit('"')))
