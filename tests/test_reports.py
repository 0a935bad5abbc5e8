"""Test business rule edge cases on datasets small enough to verify by hand."""

import logging
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.functions.flight import day_part
from skyledger.operators import (
    cancellations,
    casting,
    delays,
    enrichment,
    lookups,
    sql_reports,
    traffic,
)
from skyledger.operators.inspection import preview
from skyledger.operators.publishing import publish_by_month
from skyledger.operators.updates import DailySummary, merge_updates, summarize_days
from skyledger.plans import checks, loads
from skyledger.sources.tables import read_tables
from tests.made_up import DAY, make_flight, make_df, make_message, write_data_dir
from tests.support import assert_same_rows, list_parquet_files, run_sql, to_tuples


def test_day_part_boundaries(spark):
    hours_by_part = {"Morning": [6, 11], "Day": [12, 17], "Evening": [18, 23]}
    hours_by_part["Night"] = [None, -1, 0, 5, 24]
    expected = [(hour, part) for part, hours in hours_by_part.items() for hour in hours]
    flights = make_df(spark, [make_flight(departure_hour=hour) for hour, _ in expected])
    assert_same_rows(
        enrichment.enrich(flights).select("departure_hour", "day_part"), expected
    )
    unknown_hours = flights.where(day_part(unknown="?") == "?").select("departure_hour")
    assert_same_rows(unknown_hours, [(None,), (-1,), (24,)])


def test_long_haul_boundaries(spark):
    expected = [(1000.0, False), (1000.5, True), (None, False), (math.nan, True)]
    flights = make_df(spark, [make_flight(distance=miles) for miles, _ in expected])
    assert_same_rows(
        enrichment.enrich(flights).select("distance", "is_long_haul"), expected
    )
    assert_same_rows(enrichment.long_haul_counts(flights, 999), [(True, 3), (False, 1)])


def test_rankings_break_ties_by_code_and_deduplicate_lookups(spark):
    codes = [None, "b", "B", "A"]
    rows = [
        make_flight(airline=code, origin_airport=code, departure_delay=4)
        for code in codes
    ]
    flights = make_df(
        spark, [*rows, make_flight(airline="A", origin_airport="A", arrival_delay=None)]
    )
    names = [("A", "Zed"), ("A", "Ace"), (None, "Nobody")]
    lookup_rows = [
        {"iata_code": code, "airline": name, "airport": name} for code, name in names
    ]

    assert to_tuples(
        delays.top_airlines(flights, make_df(spark, lookup_rows, "airlines"), top=3)
    ) == [
        ("A", "Ace", 2.0, 1),
        ("B", None, 2.0, 1),
        ("b", None, 2.0, 1),
    ]
    airports = to_tuples(
        cancellations.top_airports(flights, make_df(spark, lookup_rows, "airports"))
    )
    assert (airports[0], airports[-1]) == (
        ("A", "Ace", 2, 0, 0.0),
        (None, None, 1, 0, 0.0),
    )


def test_worst_time_of_day_depends_on_metric(spark):
    rows = [make_flight(departure_hour=8, departure_delay=1)] * 2
    flights = make_df(
        spark, [*rows, make_flight(departure_hour=20, departure_delay=50)]
    )
    assert delays.by_time_of_day(flights).first().time_of_day == "Вечер/Evening"
    assert (
        delays.by_time_of_day(flights, "delayed_flights").first().time_of_day
        == "Утро/Morning"
    )


def test_exact_halves_are_rounded_away_from_zero(spark):
    # 201 / 200 = 1.005 and 23 / 160 = 14.375%; in floating point both fall just below the midpoint.
    rows = [make_flight(departure_delay=-201), *[make_flight()] * 199]
    assert to_tuples(sql_reports.airline_stats(make_df(spark, rows))) == [
        ("AA", 200, -1.01)
    ]
    rows = [make_flight(cancelled=int(n < 23)) for n in range(160)]
    assert to_tuples(sql_reports.cancellation_stats(make_df(spark, rows))) == [
        ("HUB", 160, 14.38)
    ]


def test_flight_time_uses_configured_speed(spark):
    flights = make_df(
        spark, [make_flight(), make_flight(), make_flight(airline="BB", distance=None)]
    )
    report = sql_reports.flight_time(
        flights, make_df(spark, [], "airlines"), speed_mph=300
    )
    assert to_tuples(report) == [("AA", None, 2, 1000.0, 3.33)]


def test_connections_break_below_thirty_minutes_and_exclude_round_trips(spark):
    inbound = make_flight(
        origin_airport="ONE", destination_airport="HUB", arrival_delay=30
    )

    def make_outbound(hour, delay=0, destination="TWO"):
        return make_flight(
            destination_airport=destination, departure_hour=hour, departure_delay=delay
        )

    eligible = [make_outbound(10), make_outbound(10, delay=-1), make_outbound(12)]
    ineligible = [
        make_outbound(9),
        make_outbound(13),
        make_outbound(10, delay=-1, destination="ONE"),
    ]
    flights = make_df(spark, [inbound, inbound, *eligible, *ineligible])
    assert to_tuples(traffic.connections(flights)) == [("HUB", "AA", 6, 2)]


def test_cast_flights_accepts_subset_of_columns(spark):
    raw_df = spark.sql(
        "SELECT '2015-01-01' AS flight_date, '007' AS airline, ' 1e3 ' AS distance"
    )
    assert to_tuples(casting.cast_flights(raw_df, "float")) == [
        (date(2015, 1, 1), "007", 1000.0)
    ]


def test_verify_flights_logs_schema_and_five_rows(spark, data_dirs, caplog):
    with caplog.at_level(logging.INFO, "skyledger"):
        checks.verify_flights(spark, data_dirs["small"])
    schema_log, preview_log = caplog.messages
    assert "flight_date date, day_of_week int" in schema_log
    assert len(preview_log.splitlines()) == 7


def test_ordered_preview_is_deterministic(spark):
    assert to_tuples(preview(spark.range(99, 0, -1), 2, ordered=True)) == [(1,), (2,)]


def test_republishing_overwrites_only_month_partitions_in_input(spark, tmp_path):
    def publish(*dates_and_airlines):
        route = {"origin_airport": "HUB", "destination_airport": "ONE"}
        rows = [
            route | {"flight_date": d, "airline": airline}
            for d, airline in dates_and_airlines
        ]
        publish_by_month(
            make_df(spark, rows, "flights_text"), f"{tmp_path}/t", f"{tmp_path}/q"
        )
        return spark.read.parquet(f"{tmp_path}/t")

    publish(("2023-01-05", "old"), ("2023-02-05", "old"), ("2023-03-05", "old"))
    table = publish(("2023-02-06", "new"), ("2023-02-06", "new"), ("2023-03-06", None))

    assert_same_rows(
        table.select(F.month("flight_month"), "airline"), [(1, "old"), (2, "new")]
    )
    partition_dirs = {folder.name for folder in (tmp_path / "t").iterdir()}
    assert partition_dirs == {f"flight_month=2023-0{month}-01" for month in (1, 2)}
    quarantine = spark.read.parquet(f"{tmp_path}/q").select("flight_date", "outcome")
    assert_same_rows(
        quarantine, [("2023-02-06", "repeat"), ("2023-03-06", "missing_code")]
    )


def test_merge_is_idempotent_and_quarantines_null_key_messages(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    merged = loads.merge_flight_updates(spark, data_dir, str(tmp_path))
    (messages,) = read_tables(spark, data_dir, "flight_updates")
    assert_same_rows(merge_updates(merged, messages), merged)
    null_key_sql = """FROM flight_updates WHERE flight_date IS NULL OR airline IS NULL
                 OR flight_number IS NULL OR origin_airport IS NULL"""
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/keyless_messages")
    assert_same_rows(quarantine, run_sql(data_dir, null_key_sql))


def test_summary_matches_full_recompute_after_unordered_and_replayed_batches(
    spark, data_dirs, tmp_path
):
    flights, messages = read_tables(
        spark, data_dirs["awkward"], "flights", "flight_updates"
    )
    for batch_index in (2, 0, 1, 0):
        DailySummary(flights, str(tmp_path)).apply(
            messages.where(messages.update_id % 3 == batch_index)
        )
    expected = summarize_days(merge_updates(flights, messages))
    assert_same_rows(DailySummary(flights, str(tmp_path)).read(), expected)


def test_summary_recomputes_only_affected_days_and_skips_writes_on_replay(
    spark, tmp_path
):
    days = [DAY + timedelta(n) for n in range(3)]
    path = f"{tmp_path}/summary"
    DailySummary(make_df(spark, [make_flight(flight_date=day) for day in days]), path)
    # Omit the third day from the input, so recomputing it would drop it from the summary.
    summary = DailySummary(
        make_df(spark, [make_flight(flight_date=day) for day in days[:2]]), path
    )
    batch = [
        make_message(1, "cancelled", cancelled=1),
        make_message(2, "withdrawn", flight_date=days[1]),
    ]
    summary.apply(make_df(spark, batch, "flight_updates"))
    cancelled = spark.read.parquet(path).select("flight_date", "cancelled_flights")
    assert_same_rows(cancelled, [(days[0], 1), (days[2], 0)])

    files_before_replay = list_parquet_files(tmp_path)
    summary.apply(
        make_df(spark, [*batch, make_message(3, "departed", -1)], "flight_updates")
    )
    assert list_parquet_files(tmp_path) == files_before_replay


@pytest.mark.parametrize("broadcast_codes", [0, 100])
def test_airport_code_resolution_requires_majority_vote(
    spark, tmp_path, monkeypatch, broadcast_codes
):
    origins = (
        [(1, "HUB")] * 2 + [(1, "123")] * 2 + [(None, "123"), (1, "hub"), (2, "hub")]
    )
    rows = [
        make_flight(flight_number=number, origin_airport=code)
        for number, code in origins
    ]
    airport_rows = [
        {"iata_code": "HUB", "airport": "Hub Field"},
        {"iata_code": "ONE"},
    ] * 2
    data_dir = write_data_dir(tmp_path, flights=rows, airports=airport_rows)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_CODES", broadcast_codes)

    resolved = checks.resolve_airport_codes(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        resolved, [("123", 3, "HUB", 2, "Hub Field"), ("hub", 2, None, 0, None)]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/resolved_flights")
    expected = [
        (*row.values(), row["origin_airport"].replace("123", "HUB"), "ONE")
        for row in rows
    ]
    assert_same_rows(output_df, expected)
