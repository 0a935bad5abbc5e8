"""Strict parsing of dates and numbers from strings. Malformed values become null.

Spark's built-in casts are too lenient for raw input. They accept ``NaN``, ``1d`` or ``0x1p3`` as
numbers and ``2023-1`` as a date, so every cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_integer(text: Column) -> Column:
    """Match an integer of any size: ASCII digits with an optional sign."""
    return text.rlike(_INTEGER)


def is_decimal(text: Column) -> Column:
    """Match ASCII digits with an optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL)


def is_date(text: Column) -> Column:
    """Check whether the string is a valid date in strict yyyy-MM-dd format. False for null."""
    return parse_date(text).isNotNull()


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Cast a decimal string to ``data_type``, or return null if it is malformed."""
    return when(is_decimal(text), text).cast(data_type)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text).try_cast("date")
