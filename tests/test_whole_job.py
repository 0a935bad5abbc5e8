"""End-to-end tests for the job, from input files to reports, including restart."""

from collections import defaultdict
from statistics import mean

import pytest
from skyledger.plans import whole_job
from skyledger.schemas import AIRLINE_HEADER, AIRPORT_HEADER
from skyledger.storage.target import MAX_TEXT_LENGTHS
from tests import plain_csv
from tests.support import assert_same_rows, read_rows, run_sql, to_tuples


def expected_summary(data_dir):
    csv_contents = [file["csv_bytes"] for file in read_rows(data_dir, "flight_files")]
    return compute_reference_summary(
        csv_contents, read_rows(data_dir, "airlines"), read_rows(data_dir, "airports")
    )


def compute_reference_summary(csv_contents, airlines, airports):
    flights = [
        flight
        for content in csv_contents
        for flight in plain_csv.parse_flights(content)
    ]
    airline_delays = defaultdict(list)
    airport_cancellations = defaultdict(list)
    day_part_delays = defaultdict(list)
    day_part_labels = {1: "Утро/Morning", 2: "День/Day", 3: "Вечер/Evening"}
    for flight in flights:
        departure_delay = flight["departure_delay"]
        arrival_delay = flight["arrival_delay"]
        airport_cancellations[flight["origin_airport"]].append(
            100.0 * (flight["cancelled"] == 1)
        )
        if departure_delay is not None:
            day_part = (flight["departure_hour"] or 0) // 6
            day_part_delays[day_part_labels.get(day_part, "Ночь/Night")].append(
                departure_delay
            )
        if departure_delay is not None and arrival_delay is not None:
            airline_delays[flight["airline"]].append(
                (departure_delay + arrival_delay) / 2
            )

    def generate_report_rows(
        report_name, groups, top_n, lookup_rows=(), name_column=None
    ):
        ranked_codes = sorted(
            groups, key=lambda code: (-mean(groups[code]), code is None, code)
        )
        for code in ranked_codes[:top_n]:
            names = {
                row[name_column]
                for row in lookup_rows
                if code and row["iata_code"] == code
            } - {None}
            yield report_name, code, min(names, default=None), mean(groups[code]), len(
                groups[code]
            )

    valid_flights = [
        f
        for f in flights
        if all(len(f.get(c) or "") <= n for c, n in MAX_TEXT_LENGTHS.items())
    ]
    return [
        *generate_report_rows("airline_delay", airline_delays, 5, airlines, "airline"),
        *generate_report_rows(
            "airport_cancellation", airport_cancellations, 20, airports, "airport"
        ),
        *generate_report_rows("time_of_day", day_part_delays, 4),
        ("load", "flights", None, None, min(len(valid_flights), 10_000)),
    ]


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_summary_matches_reference(spark, data_dirs, data):
    summary_df = whole_job.run_whole_job(spark, data_dirs[data])
    assert_same_rows(summary_df, expected_summary(data_dirs[data]))


def test_summary_from_export_and_lookup_files_matches_reference(spark, data_dirs):
    data_dir = data_dirs["medium"]
    lookup_files = {
        row["file_name"]: row["csv_bytes"]
        for row in read_rows(data_dir, "lookup_files")
    }

    def parse_lookup_file(file_name, header_names):
        header, records = plain_csv.parse(lookup_files[file_name])
        return [
            plain_csv.record_to_dict(header, record, header_names) for record in records
        ]

    expected = compute_reference_summary(
        plain_csv.reassemble_files(read_rows(data_dir, "flight_export")),
        parse_lookup_file("airlines.csv", AIRLINE_HEADER),
        parse_lookup_file("airports.csv", AIRPORT_HEADER),
    )
    assert_same_rows(whole_job.run_whole_job_on_export(spark, data_dir), expected)
