"""Tests that parsing of delivered CSV files matches Python's ``csv`` module. All data is synthetic."""

import csv
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import file_checks
from skyledger.plans import ingestion
from skyledger.schemas import AIRLINE_HEADER, AIRPORT_HEADER, FLIGHT_HEADER
from skyledger.sources import deliveries
from tests import plain_csv, support
from tests.made_up import make_delivery, make_df
from tests.support import assert_same_rows, read_rows, to_tuples

STANDARD_HEADER_NAMES = list(FLIGHT_HEADER.values())


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def files(data_dir):
    return {
        row["file_id"]: row["csv_bytes"] for row in read_rows(data_dir, "flight_files")
    }


def test_ingests_all_records(spark, data_dir, files):
    expected = [
        (file_id, *flight.values())
        for file_id, content in files.items()
        for flight in plain_csv.parse_flights(content)
    ]
    assert_same_rows(ingestion.ingest_flight_files(spark, data_dir), expected)


def test_every_record_is_either_stored_or_quarantined(spark, data_dir, files, tmp_path):
    corrupt_rows, valid_rows = [], []
    for file_id, content in files.items():
        header, records = plain_csv.parse(content)
        for record, flight in zip(records, plain_csv.parse_flights(content)):
            if reason := plain_csv.get_corruption_reason(header, record):
                corrupt_rows.append((file_id, reason, record.text))
            else:
                valid_rows.append((file_id, *flight.values()))

    assert_same_rows(
        ingestion.quarantine_corrupt_records(spark, data_dir, str(tmp_path)),
        corrupt_rows,
    )
    if valid_rows:
        stored_df = spark.read.parquet(f"{tmp_path}/checked_records/is_corrupt=false")
        assert_same_rows(stored_df.drop("reason", "corrupt_record"), valid_rows)


def test_detects_file_encodings(spark, data_dir, files):
    expected = []
    for file_id, content in files.items():
        header, records = plain_csv.parse(content)
        encoding = "UTF-16LE" if plain_csv.is_utf16(content) else "UTF-8"
        has_bom = content.startswith((b"\xff\xfe", b"\xef\xbb\xbf"))
        known_columns = set(STANDARD_HEADER_NAMES) & set(map(str.upper, header))
        expected.append((file_id, encoding, has_bom, len(known_columns), len(records)))
    assert_same_rows(ingestion.detect_file_encodings(spark, data_dir), expected)


def test_reports_unknown_missing_and_moved_columns(spark, data_dir, files):
    expected = set()
    for file_id, content in files.items():
        header, _ = plain_csv.parse(content)
        upper_header = [name.upper() for name in header]
        expected |= {
            (file_id, n, "unknown")
            for n in header
            if n.upper() not in STANDARD_HEADER_NAMES
        }
        for position, name in enumerate(STANDARD_HEADER_NAMES):
            if name not in upper_header:
                expected.add((file_id, name, "missing"))
            elif upper_header.index(name) != position:
                expected.add((file_id, name, "moved"))
    assert_same_rows(ingestion.check_file_headers(spark, data_dir), expected)


def test_infers_column_types(spark, data_dir, files):
    parsers = {
        "integer": re.compile("[+-]?[0-9]+").fullmatch,
        "double": plain_csv.to_number,
        "date": plain_csv.to_date,
    }
    expected = []
    for file_id, content in files.items():
        header, records = plain_csv.parse(content)
        for i, name in enumerate(header):
            values = [
                value
                for record in records
                for value in record.fields[i : i + 1]
                if value
            ]
            matching_types = [
                dtype
                for dtype, parse in parsers.items()
                if None not in map(parse, values)
            ]
            dtype = matching_types[0] if values and matching_types else "string"
            expected.append((file_id, i + 1, name, dtype, len(values)))
    assert_same_rows(ingestion.infer_column_types(spark, data_dir), expected)


def test_reads_lookup_tables(spark, data_dir):
    contents = {
        row["file_name"]: row["csv_bytes"]
        for row in read_rows(data_dir, "lookup_files")
    }

    def parse_lookup(file_name, header_map):
        header, records = plain_csv.parse(contents.get(file_name, b""))
        return [
            list(plain_csv.record_to_dict(header, record, header_map).values())
            for record in records
        ]

    airlines = parse_lookup("airlines.csv", AIRLINE_HEADER)
    airports = parse_lookup("airports.csv", AIRPORT_HEADER)
    airports = [(*row[:3], *map(plain_csv.to_number, row[3:])) for row in airports]
    assert_same_rows(ingestion.read_airlines_csv(spark, data_dir), airlines)
    assert_same_rows(ingestion.read_airports_csv(spark, data_dir), airports)


def test_reingestion_overwrites_previous_output(spark, data_dirs, tmp_path):
    ingestion.ingest_flight_files(spark, data_dirs["awkward"], str(tmp_path))
    second_run_df = ingestion.ingest_flight_files(
        spark, data_dirs["small"], str(tmp_path)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/flights_copy"), second_run_df)


def read_pairs(spark, *contents):
    rows = [make_delivery(file_id, content) for file_id, content in enumerate(contents)]
    files_df = make_df(spark, rows, "flight_files")
    return deliveries.read_records(files_df, {"a": "A", "b": "B"}).select("a", "b")


FIELD_STRATEGY = st.text(alphabet='",\r\n ab\\é😀 \x85', max_size=6)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), min_size=40, max_size=60))
def test_csv_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("A", "B"), *rows])
    parsed_df = read_pairs(
        spark, buffer.getvalue().encode(), buffer.getvalue().encode("utf-16-le")
    )
    assert_same_rows(parsed_df, [(a or None, b or None) for a, b in rows] * 2)


def test_long_field_is_not_truncated(spark):
    field = 'x"\n,' * 200_000
    escaped = field.replace('"', '""')
    assert to_tuples(read_pairs(spark, f'A,B\n"{escaped}",1'.encode())) == [
        (field, "1")
    ]


def test_malformed_record_does_not_affect_other_records(spark):
    unbalanced_quotes = b'A,B\n5" nail,1\nnext,2\n"open,3'
    invalid_utf8 = b"A,B\n\xff,4\n"
    invalid_utf16 = "A,B\nok,5\n".encode("utf-16-le") + b"\x00\xdc" + b",\x006\x00"
    parsed_df = read_pairs(spark, unbalanced_quotes, invalid_utf8, invalid_utf16)
    expected_values = ['5" nail', "next", '"open', "\ufffd", "ok", "\ufffd"]
    assert_same_rows(parsed_df, zip(expected_values, "123456"))
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_parses_large_file_in_parallel(spark):
    row_count = 100_001
    content = "A,B\n" + "".join(f'{n},"x\n{n}"\n' for n in range(row_count))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parsed_df = read_pairs(spark, content.encode()).withColumn(
            "task", spark_partition_id()
        )
        rows = to_tuples(parsed_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (f"{n}", f"x\n{n}") for n in range(row_count)
    )
    assert len({partition_id for _, _, partition_id in rows}) > 4


def test_reads_deliveries_from_landing_directory(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"AIRLINE,DISTANCE\nAA,1\n")
    (tmp_path / "two.csv").write_bytes("distance,airline\r\n2,BB".encode("utf-16-le"))
    files_df = deliveries.read_delivery_folder(spark.read, str(tmp_path))
    flights_df = deliveries.read_flights(files_df, "file_name").select(
        "file_name", "airline", "distance"
    )
    assert_same_rows(flights_df, [("one.csv", "AA", 1.0), ("two.csv", "BB", 2.0)])


@pytest.mark.parametrize(
    "check",
    [
        file_checks.encodings,
        file_checks.header_problems,
        file_checks.column_types,
        file_checks.check_records,
    ],
)
def test_checks_match_for_stored_files_and_inline_bytes(
    spark, data_dirs, tmp_path, check
):
    rows = read_rows(data_dirs["awkward"], "flight_files")
    for row in rows:
        (tmp_path / f"{row['file_id']}.csv").write_bytes(row["csv_bytes"])
    stored_df = deliveries.read_delivery_folder(spark.read, str(tmp_path))
    # Spark skips zero-byte files when listing a directory.
    inline_df = make_df(
        spark, [row for row in rows if row["csv_bytes"]], "flight_files"
    )
    assert_same_rows(check(stored_df).drop("file_id"), check(inline_df).drop("file_id"))
