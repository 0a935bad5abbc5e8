"""Tests for reading CSV exports and caching them as Parquet. All data is synthetic."""

import csv
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger.operators.inspection import compare_schema
from skyledger.plans.exports import check_export_schema, ingest_export
from skyledger.plans.reports import delays_by_time_of_day, top_airlines_by_delay
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources import csv_export, csv_files, deliveries
from skyledger.sources.parquet_copy import read_deliveries_cached, read_export_cached
from skyledger.sources.tables import read_table
from tests import plain_csv
from tests.made_up import split_into_chunks, make_delivery, make_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    settings,
    to_tuples,
)

EXPORT_CSV = (
    "distance,DATE,AIRLINE,REMARKS,TAIL_NUMBER\r\n"
    '1448,2015-01-01,007,"a, ""b""", Ñ1 \r\n'
    "\r\n"
    ",,,,\r\n"
    '" 12.5 ",2015-01-02,"",x,back\\slash\r\n'
    "NA,2015-02-30,AA,,T\r\n"
    "5,2015-01-03\r\n"
    "6,2015-01-04,BB,,T,surplus"
)


def write(directory: Path, file_name: str, text: str, encoding: str = "utf-8") -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(text.encode(encoding))
    return str(directory / file_name)


@pytest.mark.parametrize("mark", ["", "\ufeff"])
@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16LE"])
def test_resolves_columns_by_name_in_utf8_and_utf16(spark, tmp_path, encoding, mark):
    path = write(tmp_path / "with space", "flights.csv", mark + EXPORT_CSV, encoding)
    cached_df = read_export_cached(spark, path, f"{tmp_path}/copy").flights
    expected = [
        flight.values() for flight in plain_csv.parse_flights(EXPORT_CSV.encode())
    ]
    assert_same_rows(cached_df.drop("corrupt_record"), expected)
    corrupt_df = cached_df.select("corrupt_record").dropna()
    assert_same_rows(corrupt_df, [(line,) for line in EXPORT_CSV.splitlines()[-3:]])


def make_edge_case_files() -> list[bytes]:
    """Build CSV files that break readers assuming a fixed encoding, line ending or header, or no quoting."""
    rng, buffer = random.Random(0), io.StringIO()
    # In UTF-16LE, the byte sequence of a line feed spans the boundary of the last two characters.
    tokens = ['"', ",", "\n", "\r\n", " ", "a", "😀", "\u0a05\u4e00"]
    fields = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(300)]
    csv.writer(buffer).writerows(
        [("AIRLINE", "TAIL_NUMBER"), *zip(fields[::2], fields[1::2])]
    )
    texts = [
        buffer.getvalue(),
        "AIRLINE,TAIL_NUMBER\r\n"
        + "".join(f"A{n},T\n" for n in range(100))
        + "B,U\r\n \n",
        '\ufeffTAIL_NUMBER,AIRLINE\n5" nail,S\n'
        + "T,A\n" * 50
        + '"'
        + "line\n" * 99
        + '",Q\nT,Z',
        "AIRLINE\nAIRLINE\nAA\n",
        "\ufeff\r\n\nairline\n\ufeffAA\n",
        "AIRLINE\n\u0a05\u4e00\n",
        '"two\nlines",' + "x" * 5_000 + ",AIRLINE\n1,2,AA\n",
        "AIRLINE",
        "\n",
    ]
    return [
        text.encode(encoding) for text in texts for encoding in ("utf-8", "utf-16-le")
    ]


def expected_flight_rows(contents: list[bytes]) -> list:
    return [
        flight.values()
        for content in contents
        for flight in plain_csv.parse_flights(content)
    ]


def test_reads_directory_of_edge_case_files_without_data_loss(
    spark, tmp_path, monkeypatch
):
    for index, content in enumerate(make_edge_case_files()):
        (tmp_path / f"flights [{index}] 100%+.csv").write_bytes(content)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 4)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        flights_df = csv_export.read_flights(spark, f"{tmp_path}/flights*.csv")
        assert_same_rows(
            flights_df.drop("corrupt_record"),
            expected_flight_rows(make_edge_case_files()),
        )


@pytest.mark.parametrize("longest", [5, 200])
def test_handles_arbitrary_chunk_boundaries(spark, longest):
    chunks = split_into_chunks(make_edge_case_files(), longest, random.Random(longest))
    flights_df = deliveries.read_flights(make_df(spark, chunks, "flight_export"))
    assert_same_rows(
        flights_df.drop("file_id"), expected_flight_rows(make_edge_case_files())
    )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_ingests_export_table_without_data_loss(spark, data_dirs, data):
    contents = plain_csv.reassemble_files(read_rows(data_dirs[data], "flight_export"))
    flights_df = ingest_export(spark, data_dirs[data])
    assert_same_rows(flights_df.drop("corrupt_record"), expected_flight_rows(contents))


def test_parses_multiline_csv_in_parallel(spark, tmp_path):
    path = write(tmp_path, "flights.csv", "AIRLINE\n" + '"a\nb"\n' * 20_000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        flights_df = csv_export.read_flights(spark, path)
        rows = to_tuples(flights_df.selectExpr("airline", "spark_partition_id()"))
    assert [airline for airline, _ in rows] == ["a\nb"] * 20_000 and len(set(rows)) > 4


def test_reports_preserve_fractional_values_and_parse_files_once(
    spark, tmp_path, monkeypatch
):
    header = "DEPARTURE_DELAY,DEPARTURE_HOUR\n"
    calls = []
    original_read = csv_export.read_flights
    monkeypatch.setattr(
        csv_export,
        "read_flights",
        lambda *args: calls.append(args) or original_read(*args),
    )

    def run_report():
        (row,) = delays_by_time_of_day(spark, str(tmp_path)).collect()
        return row.avg_departure_delay, row.delay_percentage, len(calls)

    write(tmp_path, "flights.csv", header + "0.9,6\n2.9,11.5\n")
    assert [run_report(), run_report()] == [(1.9, 100.0, 1)] * 2
    write(tmp_path, "flights.csv", header + "-0.5,6\n")
    assert run_report() == (-0.5, 0.0, 2)


def test_infers_schema_only_when_requested(spark, tmp_path):
    path = write(
        tmp_path,
        "flights.csv",
        "DATE,AIRLINE,DISTANCE\n2015-01-01,AA,1.5\n",
        "utf-16-le",
    )
    inferred_df = csv_export.read_csv(spark, path, infer_types=True)
    assert inferred_df.dtypes == [
        ("DATE", "date"),
        ("AIRLINE", "string"),
        ("DISTANCE", "double"),
    ]

    untyped_df = csv_export.read_csv(spark, path).withColumnRenamed("DATE", "DAY")
    assert to_tuples(compare_schema(untyped_df, inferred_df.schema)) == [
        ("DATE", None, "date", "missing"),
        ("AIRLINE", "string", "string", None),
        ("DISTANCE", "string", "double", "wrong_type"),
        ("DAY", "string", None, "unknown"),
    ]


def test_validates_export_against_documented_schema(spark, tmp_path):
    write(tmp_path, "flights.csv", "date,AIRLINE,DISTANCE,GATE\n2015-01-01,7,100,A\n")
    report = {
        name: rest
        for name, *rest in to_tuples(check_export_schema(spark, str(tmp_path)))
    }
    assert report.pop("DATE") == ["date", "date", None]
    assert report.pop("AIRLINE") == ["bigint", "string", "wrong_type"]
    assert report.pop("DISTANCE") == ["bigint", "double", None]
    assert report.pop("GATE") == ["string", None, "unknown"]
    assert [problem for *_, problem in report.values()] == ["missing"] * 17


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16LE"])
@pytest.mark.parametrize("task_bytes", ["4096", "4097"])
def test_partitions_large_file_without_shuffle(
    spark, tmp_path, task_bytes, encoding, line_end
):
    lines = ["AIRLINE,DISTANCE", *(f"Ċ😀,{n}" for n in range(5_000))]
    path = write(tmp_path, "flights.csv", line_end.join(lines), encoding)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        flights_df = csv_export.read_flights(spark, path).select("airline", "distance")
        assert flights_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert "ShuffleQueryStage" not in get_executed_plan(flights_df)
        assert_same_rows(flights_df, [("Ċ😀", float(n)) for n in range(5_000)])


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16", "UTF-16BE"])
def test_reads_with_explicit_encoding(spark, tmp_path, encoding):
    path = write(tmp_path, "flights.csv", "AIRLINE,DISTANCE\nÑ1,5\n", encoding)
    flights_df = csv_export.read_flights(spark, path, encoding)
    assert to_tuples(flights_df.select("airline", "distance")) == [("Ñ1", 5.0)]


def test_reads_lookup_tables(spark, tmp_path):
    write(tmp_path, "airlines.csv", 'AIRLINE,IATA CODE\n"Fly, Ltd.",007\n')
    header = "IATA CODE,Airport,City,Latitude,Longitude"
    write(tmp_path, "airports.csv", f"{header}\nHUB,Hub Field,,40.5,west\n")
    assert to_tuples(read_table(spark, str(tmp_path), "airlines")) == [
        ("007", "Fly, Ltd.")
    ]
    (airport,) = to_tuples(read_table(spark, str(tmp_path), "airports"))
    assert airport == ("HUB", "Hub Field", None, 40.5, None)


def test_reads_input_tables_from_csv_directory(spark, tmp_path):
    write(
        tmp_path, "flights_1.csv", "AIRLINE,DEPARTURE_DELAY,ARRIVAL_DELAY\nAA,10.0,20\n"
    )
    write(tmp_path, "airlines.csv", "IATA CODE,AIRLINE\nAA,Made-up Air\n")
    write(tmp_path, "airports.csv", "IATA CODE,Airport\nHUB,Hub Field\n")
    for table_name in TABLE_SCHEMAS.keys() - {"flight_updates", "stored_flights"}:
        df = read_table(spark, str(tmp_path), table_name)
        assert df.columns == TABLE_SCHEMAS[table_name].names or "file_uri" in df.columns
        assert len(df.collect()) == (2 if table_name == "lookup_files" else 1)
    assert to_tuples(top_airlines_by_delay(spark, str(tmp_path))) == [
        ("AA", "Made-up Air", 15.0, 1)
    ]
    with pytest.raises(FileNotFoundError, match="flight_updates"):
        read_table(spark, str(tmp_path), "flight_updates")


def test_rebuilds_cache_only_when_stale_or_corrupt(spark, tmp_path):
    source_dir = tmp_path / "source"

    def read_cached():
        return read_export_cached(spark, str(source_dir), f"{tmp_path}/copy")

    def get_count_and_rebuilt():
        flights_df, rebuilt = read_cached()
        return flights_df.count(), rebuilt

    write(source_dir, "one.csv", "AIRLINE\nAA\n")
    assert [get_count_and_rebuilt(), get_count_and_rebuilt()] == [(1, True), (1, False)]
    write(source_dir, "two.csv", "AIRLINE\nBB\n")
    assert get_count_and_rebuilt() == (2, True)
    write(source_dir, "two.csv", "AIRLINE\nBB\nCC\n")
    assert get_count_and_rebuilt() == (3, True)
    Path(urlparse(read_cached().flights.inputFiles()[0]).path).write_bytes(b"PAR1")
    assert [get_count_and_rebuilt(), get_count_and_rebuilt()] == [(3, True), (3, False)]


def test_redelivery_of_identical_content_rebuilds_cache(spark, tmp_path):
    def triggers_rebuild(*file_ids):
        files = [make_delivery(n, b"AIRLINE\nAA\n", f"{n % 2}.csv") for n in file_ids]
        return read_deliveries_cached(
            make_df(spark, files, "flight_files"), str(tmp_path)
        ).rebuilt

    assert [triggers_rebuild(1, 2), triggers_rebuild(2, 1), triggers_rebuild(3, 2)] == [
        True,
        False,
        True,
    ]
