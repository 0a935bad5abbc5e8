"""Test that the code paths for large inputs, data skew and task failures give the same results."""

import math
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from skyledger.operators import (
    aircraft,
    days,
    delays,
    loading,
    reshape,
    sequences,
    skew,
    traffic,
)
from skyledger.plans import streams
from skyledger.plans.sql import get_sql_statements
from skyledger.sources.tables import read_table, stream_table
from skyledger.storage import folders
from skyledger.storage.database import open_target
from skyledger.streaming import arrivals, runner
from skyledger.streaming.arrivals import with_arrival
from tests.made_up import (
    FileStreamFeed,
    make_flight,
    make_df,
    make_message,
    write_data_dir,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    settings,
    to_tuples,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


@pytest.mark.parametrize("follow", [aircraft.delay_propagation, aircraft.delay_chains])
def test_splitting_aircraft_days_into_blocks_preserves_results(spark, awkward, follow):
    result = follow(read_table(spark, awkward, "flights"), max_group_rows=7)
    assert_same_rows(result, run_sql(awkward, get_sql_statements()[follow.__name__]))


@pytest.fixture
def many_legs(spark):
    """Return four legs, each delayed by 20 minutes, for each of 1,000 aircraft."""
    return spark.range(4_000).selectExpr(
        "string(id DIV 4) AS tail_number",
        "DATE '2023-01-30' + int(id DIV 400) AS flight_date",
        "int(id % 4) AS departure_hour",
        "id AS flight_number",
        "0 AS cancelled",
        *(f"20 AS {kind}_delay" for kind in ("departure", "arrival", "late_aircraft")),
    )


def test_delay_propagation_scales_partitions_with_input_size(many_legs, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    result = aircraft.delay_propagation(many_legs)
    assert re.search(
        r"hashpartitioning\(tail_number\S+ flight_date\S+ 200\)",
        get_executed_plan(result),
    )
    assert_same_rows(result, [(hour, "late", 1_000, 1_000, 20.0) for hour in (1, 2, 3)])


def test_delay_chains_scales_partitions_with_input_size(many_legs, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    chains = aircraft.delay_chains(many_legs)
    assert (
        max(
            count
            for _, count in to_tuples(chains.groupBy(spark_partition_id()).count())
        )
        < 50
    )
    actual = chains.select(
        "flight_number", "follower_count", "knock_on_minutes", "last_hour"
    )
    assert_same_rows(
        actual, [(first_leg, 3, 60, 3) for first_leg in range(0, 4_000, 4)]
    )


def test_skewed_day_keeps_partitions_small_for_other_days(many_legs, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    skewed_df = many_legs.where("flight_number < 40").withColumn(
        "tail_number", lit("busy")
    )
    chains = aircraft.delay_chains(
        many_legs.union(skewed_df).union(skewed_df), max_group_rows=10
    )
    assert re.search(
        r"hashpartitioning\(tail_number\S+ flight_date\S+ 40\)",
        get_executed_plan(chains),
    )
    actual = chains.select(
        "flight_number", "follower_count", "knock_on_minutes", "last_hour"
    )
    assert_same_rows(
        actual,
        [(0, 39, 780, 3), *((first_leg, 3, 60, 3) for first_leg in range(0, 4_000, 4))],
    )


@pytest.fixture
def many_transfers(spark):
    """Return one delayed hub arrival and its missed connecting flight for each of 500 days."""
    return spark.range(1_000).selectExpr(
        "if(id < 500, 'AA', 'BB') AS airline",
        "DATE '2023-01-30' + int(id DIV 2) AS flight_date",
        "if(id % 2 = 0, 'ONE', 'HUB') AS origin_airport",
        "if(id % 2 = 0, 'HUB', 'TWO') AS destination_airport",
        "int(8 + id % 2 * 2) AS departure_hour",
        "int(9 + id % 2 * 2) AS arrival_hour",
        "0 AS cancelled",
        "0 AS departure_delay",
        "45 AS arrival_delay",
    )


def test_connections_scales_partitions_with_input_size(many_transfers, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    result = traffic.connections(many_transfers)
    _, _, first_shuffle = get_executed_plan(result).split("Exchange")
    assert re.search(r"flight_date\S+ 40\)", first_shuffle)
    assert not re.search("Generate|Aggregate", first_shuffle)
    assert_same_rows(result, [("HUB", "AA", 250, 250), ("HUB", "BB", 250, 250)])


def test_skewed_airline_day_is_repartitioned_by_airport_and_hour(
    spark, many_transfers, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    skewed_df = (
        many_transfers.where("flight_date = '2023-01-30'")
        .crossJoin(spark.range(500))
        .drop("id")
    )
    result = traffic.connections(many_transfers.union(skewed_df), max_group_rows=10)
    plan = get_executed_plan(result)
    assert re.search(r"flight_date\S+ 80\)", plan) and re.search(r"hour\S+ 41\)", plan)
    assert_same_rows(
        result, [("HUB", "AA", 249 + 501**2, 249 + 501**2), ("HUB", "BB", 250, 250)]
    )


@pytest.mark.parametrize("max_group_rows", [1, 40, skew.MAX_GROUP_ROWS])
def test_connections_handles_edge_cases_and_duplicates_across_skew_thresholds(
    spark, awkward, max_group_rows
):
    flights = read_table(spark, awkward, "flights")
    result = traffic.connections(flights.union(flights), max_group_rows=max_group_rows)
    baseline = to_tuples(run_sql(awkward, get_sql_statements()["hub_connections"]))
    assert_same_rows(
        result, [(*key, 4 * offered, 4 * broken) for *key, offered, broken in baseline]
    )


def test_peer_comparison_handles_edge_cases_and_duplicates_across_partitions(
    spark, awkward, monkeypatch
):
    flights = read_table(spark, awkward, "flights")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    num_partitions = max(
        math.ceil(2 * flights.count() / 100), spark.sparkContext.defaultParallelism
    )
    result = delays.compare_with_peers(flights.union(flights))
    assert re.search(
        rf"origin_airport\S+ flight_date\S+ {num_partitions}\)",
        get_executed_plan(result),
    )
    baseline = to_tuples(
        run_sql(awkward, get_sql_statements()["airline_delay_vs_peers"])
    )
    expected = [
        (airline, 2 * count, *means, 2 * worse)
        for airline, count, *means, worse in baseline
    ]
    assert_same_rows(result, expected)


def test_splitting_flight_reports_into_blocks_preserves_results(spark, awkward):
    reports = read_table(spark, awkward, "flight_updates").where(
        "kind IN ('departed', 'arrived')"
    )
    paired = with_arrival(reports, max_group_rows=7)
    paired = paired.select(
        "update_id", "airline", "event_at", "arrival_id", "flight_minutes"
    )
    assert_same_rows(
        paired, run_sql(awkward, get_sql_statements()["stream_match_arrivals"])
    )


def test_previous_value_is_forward_filled_across_all_null_blocks(spark):
    df = spark.range(9_000).selectExpr("id", "if(id < 3000, 0, id) AS group")
    skewed_keys = skew.find_skewed_keys(df, ["group"], max_rows=1_000)
    assert to_tuples(skewed_keys.select("group")) == [(0,)]
    sparse_col = when(col("id").isin(5, 2_990), col("id"))
    result = sequences.with_previous_non_null(
        df, "mark", sparse_col, ["group"], ["id"], skewed_keys
    )
    assert_same_rows(
        result.groupBy("mark").count(), [(None, 6_006), (5, 2_985), (2_990, 9)]
    )


@pytest.mark.parametrize(
    ("choose", "chosen"), [(days.with_keys, 40_000), (days.without_keys, 20_000)]
)
def test_aqe_splits_skewed_key_below_salting_threshold(spark, choose, chosen):
    other_key_exprs = [
        "DATE '2023-01-30' AS flight_date",
        "'AA' AS airline",
        "'HUB' AS origin_airport",
    ]
    skewed_key_expr = "if(id % 3 = 0, 0, id) AS flight_number"
    flights = spark.range(0, 60_000, 1, 8).selectExpr(
        *other_key_exprs, skewed_key_expr, "md5(string(id)) AS x"
    )
    keys_df = spark.range(0, 60_000, 2).selectExpr(
        *other_key_exprs, "id AS flight_number"
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | skew_join_settings):
        result = choose(flights, folders.materialize(keys_df))
        assert "skew=true" in get_executed_plan(result)
        assert result.count() == chosen


@pytest.mark.parametrize(
    ("hot_key", "how"), [("0", "left_semi"), ("1", "left_anti"), ("NULL", "left_anti")]
)
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, hot_key, how):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    keys_df = spark.range(0, 300_000, 2).toDF("key")
    with settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        result = skew.skew_aware_join(df, keys_df, ["key"], how)
        partition_counts = result.groupBy("key", spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 50_000
        agg_exprs = [F.count("*"), count_distinct("key"), F.sum("key")]
        assert_same_rows(
            result.agg(*agg_exprs), df.join(keys_df, "key", how).agg(*agg_exprs)
        )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = spark.sql("SELECT 'a' AS value, 200001L AS copies")
    partition_counts = (
        reshape.repeat_rows(df, "copies").groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in to_tuples(partition_counts)]
    assert sum(counts) == 200_001 and max(counts) < 200_001


def test_messages_are_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    rows = [make_message(1, "arrived")] * 5_000 + [make_message(2, "departed")]
    messages = stream_table(
        spark, write_data_dir(tmp_path, flight_updates=rows), "flight_updates"
    )
    plans, received = [], []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return folders.materialize(df)

    def capture_messages(batch_df, _):
        received.extend(to_tuples(batch_df.select("update_id", "kind")))

    monkeypatch.setattr(runner, "materialize", capture_plan)
    runner.run_deduplicated_stream(
        messages, f"{tmp_path}/table", runner.StreamSettings(), capture_messages
    )
    assert sorted(received) == [(1, "arrived"), (2, "departed")]
    (plan,) = plans
    assert "HashAggregate" in plan.rpartition("Exchange")[2] and "Arrow" not in plan


def test_arrival_matching_distributes_hot_key_in_every_batch(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamFeed(tmp_path)
    max_partition_shares = []

    def capture_partition_skew(*args):
        paired = with_arrival(*args)
        partition_counts = [
            count
            for _, count in to_tuples(paired.groupBy(spark_partition_id()).count())
        ]
        max_partition_shares.append(max(partition_counts) / sum(partition_counts))
        return paired

    monkeypatch.setattr(arrivals, "MAX_GROUP_ROWS", 50)
    monkeypatch.setattr(arrivals, "with_arrival", capture_partition_skew)
    monkeypatch.setattr(folders, "MIN_BYTES_PER_TASK", 1)
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_SETTINGS | no_coalesce_settings):
        for first_id, kind in enumerate(["departed", "arrived"]):
            feed.add(*[make_message(n, kind, n) for n in range(first_id, 2_000, 2)] * 2)
            paired = feed.run(spark, streams.stream_match_arrivals)
    expected = [(n, n + 1) for n in range(0, 2_000, 2)]
    assert_same_rows(paired.select("departure_id", "arrival_id"), expected)
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.6
    assert (
        spark.read.parquet(f"{feed.output_dir}/_work/paired_flights/journal").count()
        == 2_000
    )


def test_append_assigns_consecutive_ids(spark, tmp_path):
    last_id = 2**63 - 101
    existing_df = loading.from_stored_flights(
        make_df(spark, [make_flight(id=last_id)], "stored_flights")
    )
    target = open_target(spark, str(tmp_path), None, initial=existing_df)
    target.append(
        loading.to_target_rows(make_df(spark, [make_flight()] * 100).repartition(4))
    )
    assert_same_rows(target.read().select("id"), [(last_id + n,) for n in range(101)])


@pytest.mark.parametrize("in_database", [False, True])
def test_task_retries_do_not_lose_or_duplicate_rows(
    spark, tmp_path, database, in_database
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flights = make_df(
        spark, [make_flight(flight_number=n % 50) for n in range(100)]
    ).repartition(4)
    target = open_target(spark, str(tmp_path), database if in_database else None)
    target.append(
        loading.to_target_rows(flights.mapInArrow(fail_first_attempt, flights.schema))
    )
    assert_same_rows(loading.read_loaded_rows(target), loading.to_target_rows(flights))
    assert target.read().select("id").distinct().count() == 100
