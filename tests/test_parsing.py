"""Test that number and date parsing strictly follows the grammar. All inputs are synthetic."""

import re
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import col

from skyledger.functions.parsing import is_integer, parse_date, parse_number
from tests import plain_csv
from tests.made_up import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import assert_same_rows

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
INTEGER_PATTERN = re.compile("[+-]?[0-9]+")


def test_number_parsing_matches_grammar_for_all_short_strings(spark):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("7.-+eE ", repeat=length)
    ]
    inputs += [*EDGE_CASE_NUMBERS, "1e999", " -1.5E-3 ", "1f", "1_0"]
    text_col = col("text")
    df = spark.createDataFrame(pa.table({"text": inputs}))
    expected = [
        (
            s,
            float(s) if DECIMAL_PATTERN.fullmatch(s) else None,
            bool(INTEGER_PATTERN.fullmatch(s)),
        )
        for s in inputs
    ]
    assert_same_rows(
        df.select(text_col, parse_number(text_col), is_integer(text_col)), expected
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_parts = product((1900, 2000, 2023), range(14), range(33))
    inputs = [
        *EDGE_CASE_DATES,
        *(f"{year}-{month:02}-{day:02}" for year, month, day in date_parts),
    ]
    df = spark.createDataFrame(pa.table({"text": inputs}))
    expected = [(text, plain_csv.to_date(text)) for text in inputs]
    assert_same_rows(df.select("text", parse_date(col("text"))), expected)
