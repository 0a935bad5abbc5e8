"""Test the query plan properties that keep jobs efficient on large tables."""

import re
from pathlib import Path

import pytest

from skyledger.operators import casting, file_checks, quality
from skyledger.operators.days import build_date_filter
from skyledger.plans import checks, estimates, loads, network, reports
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from skyledger.sources import deliveries
from skyledger.sources.tables import read_table
from tests.made_up import make_flight, make_df, write_data_dir
from tests.support import get_executed_plan, settings

JIT_LIMIT_BYTES = 8_000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def find_flight_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/flights.parquet" in line
    ]


def test_top_airlines_prunes_columns_and_joins_after_aggregation(spark, data_dirs):
    plan = get_executed_plan(reports.top_airlines_by_delay(spark, data_dirs["small"]))
    (scan,) = find_flight_scans(plan)
    assert (
        "PushedFilters: [IsNotNull(departure_delay), IsNotNull(arrival_delay)]" in scan
    )
    assert (
        "ReadSchema: struct<airline:string,departure_delay:int,arrival_delay:int>"
        in scan
    )
    plan_nodes = [
        "TakeOrderedAndProject",
        "BroadcastHashJoin",
        "partial_avg",
        "/flights.parquet",
    ]
    assert plan_nodes == sorted(plan_nodes, key=plan.index)


@pytest.mark.parametrize(
    "job",
    [
        checks.verify_flights,
        checks.domain_violations,
        checks.field_consistency_checks,
        checks.orphan_codes,
        reports.airline_scorecard,
        reports.airline_delay_vs_peers,
        reports.airport_peak_hours,
        reports.delay_cause_breakdown,
        reports.delay_subtotals,
    ],
)
def test_flights_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, data_dirs, job
):
    plan = get_executed_plan(job(spark, data_dirs["small"]))
    (scan,) = find_flight_scans(plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_" in first_stage


def test_peer_comparison_shuffles_only_preaggregated_counts(spark, data_dirs, capsys):
    reports.airline_delay_vs_peers(spark, data_dirs["small"]).explain("formatted")
    _, peer_exchange, _ = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    columns = re.findall(r"(\w+)#", peer_exchange)
    assert columns == [
        "origin_airport",
        "flight_date",
        "airline",
        "departure_delay",
        "count",
    ]


def test_profiling_scans_each_column_once(spark, data_dirs):
    plan = get_executed_plan(checks.profile_flight_columns(spark, data_dirs["small"]))
    schemas = [scan.rpartition("ReadSchema: ")[2] for scan in find_flight_scans(plan)]
    assert sorted(re.findall(r"(\w+):", " ".join(schemas))) == sorted(FLIGHT_COLUMNS)


@pytest.mark.parametrize(
    "job", [estimates.sampled_delay_rates, estimates.stratified_load_sample]
)
def test_sampling_uses_only_equi_joins(spark, data_dirs, job):
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(job(spark, data_dirs["medium"]))
    )


def test_date_filter_is_pushed_down_to_scan(spark, data_dirs):
    flights = read_table(spark, data_dirs["small"], "flights")
    plan = get_executed_plan(
        flights.where(build_date_filter(make_df(spark, [make_flight()])))
    )
    assert "EqualTo(flight_date,2023-01-30)" in plan


def test_jdbc_read_prunes_columns(spark, tmp_path, database):
    data_dir = write_data_dir(tmp_path, stored_flights=[make_flight(id=1)])
    plan = get_executed_plan(
        loads.airline_flight_time(spark, data_dir, database=database)
    )
    assert re.search(
        "JDBCRelation.*ReadSchema: struct<airline:string,distance:double>", plan
    )


@pytest.mark.parametrize(
    ("table", "parse"),
    [
        ("flight_files", deliveries.read_flights),
        ("flight_files", file_checks.check_records),
        ("flights_text", casting.cast_flights),
    ],
)
def test_parsing_codegen_fits_jit_limit_without_python_udfs(
    spark, data_dirs, capsys, table, parse
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parse(read_table(spark, data_dirs["small"], table)).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_LIMIT_BYTES
    )
    assert "Python" not in codegen_output


@pytest.mark.parametrize("read", [file_checks.check_records, file_checks.column_types])
def test_delivered_files_are_scanned_once_without_caching(spark, data_dirs, read):
    plan = get_executed_plan(
        read(read_table(spark, data_dirs["small"], "flight_files"))
    )
    assert plan.count("FileScan") == 1 and "InMemoryRelation" not in plan


def test_null_distance_filter_is_pushed_down_to_scan(spark, data_dirs):
    plan = get_executed_plan(loads.airline_flight_time(spark, data_dirs["small"]))
    assert "PushedFilters: [IsNotNull(distance)]" in plan


def test_duplicate_key_detection_scans_only_key_columns(spark, data_dirs, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        quality, "materialize", lambda df: materialized.append(df) or df
    )
    checks.duplicate_flight_keys(spark, data_dirs["small"])
    (scan,) = find_flight_scans(get_executed_plan(materialized[0]))
    assert re.findall(r"(\w+):", scan.rpartition("ReadSchema: ")[2]) == FLIGHT_KEY


@pytest.mark.parametrize(
    "job",
    [
        network.airport_pagerank,
        network.airline_network_components,
        network.earliest_arrival_from_hub,
    ],
)
def test_iterative_jobs_clean_up_unreferenced_scratch_dirs(spark, data_dirs, job):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"), "skyledger/scratch")
    dirs_before = set(scratch_root.glob("*"))
    referenced_dirs = {
        Path(file).parent.name for file in job(spark, data_dirs["small"]).inputFiles()
    }
    assert {
        folder.name for folder in set(scratch_root.glob("*")) - dirs_before
    } == referenced_dirs
