"""Tests that compare sample- and sketch-based estimates with exact results."""

import math
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import rand

from skyledger.operators import sketches
from skyledger.operators.sampling import apportion, fast_sample_rows, sample_rows
from skyledger.plans import estimates
from skyledger.plans.sql import get_sql_statements
from skyledger.sources.tables import read_table
from tests.support import assert_same_rows, assert_subset, run_sql, to_tuples


def allocate_proportionally(df, sample_size):
    counts = Counter(airline for (airline,) in to_tuples(df.select("airline")))
    quotas = {
        code: Fraction(sample_size * count, counts.total())
        for code, count in counts.items()
    }
    allocation = Counter({code: math.floor(quota) for code, quota in quotas.items()})
    by_remainder = sorted(
        quotas, key=lambda code: (-(quotas[code] % 1), code is None, code)
    )
    return allocation + Counter(by_remainder[: sample_size - allocation.total()])


@pytest.mark.parametrize("size", [20, 2_000])
def test_fast_sample_is_independent_of_row_count_estimate(spark, size):
    df = spark.range(1_000).selectExpr("id % 900 AS n")
    expected_df = df.withColumn("lot", rand(7)).orderBy("lot").limit(size).drop("lot")
    for row_count_estimate in (0, 1_000, 100_000):
        assert_same_rows(fast_sample_rows(df, size, 7, row_count_estimate), expected_df)


def test_fast_sample_includes_duplicates_proportionally(spark):
    df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS n")
    for seed in range(3):
        assert (
            250 < to_tuples(fast_sample_rows(df, 900, seed, 30_000)).count((0,)) < 350
        )


def test_apportion_breaks_ties_by_input_order():
    assert apportion([5, 5, 5, 1], 16, 5) == [2, 2, 1, 0]


@pytest.mark.parametrize("size", [1, 7, 500, 2_352])
def test_stratified_sample_is_proportional_and_order_independent(
    spark, data_dirs, size
):
    flights_df = read_table(spark, data_dirs["awkward"], "flights")
    sample = sample_rows(flights_df, size, seed=1, stratum="airline").toArrow()
    assert Counter(sample["airline"].to_pylist()) == allocate_proportionally(
        flights_df, size
    )
    assert_subset(sample, flights_df)
    reordered_df = flights_df.repartition(5, "distance").sortWithinPartitions(
        "tail_number"
    )
    assert_same_rows(sample_rows(reordered_df, size, seed=1, stratum="airline"), sample)


def test_load_sample_is_capped_at_ten_thousand_rows(spark, data_dirs):
    flights_df = read_table(spark, data_dirs["medium"], "flights")
    sample = estimates.stratified_load_sample(spark, data_dirs["medium"]).toArrow()
    assert Counter(sample["airline"].to_pylist()) == allocate_proportionally(
        flights_df, 10_000
    )
    assert_subset(sample, flights_df)
    for data_dir in (data_dirs["small"], data_dirs["empty"]):
        all_flights_df = read_table(spark, data_dir, "flights")
        assert_same_rows(
            estimates.stratified_load_sample(spark, data_dir), all_flights_df
        )


def test_sampling_is_uniform_including_duplicates(spark):
    # A third of the rows are duplicates with value 0; the rest are unique.
    df = spark.range(30_000).selectExpr("if(id < 10000, 0, id) AS n")
    samples = [
        [n for (n,) in to_tuples(sample_rows(df, 3_000, seed))] for seed in (1, 2)
    ]
    for sample in samples:
        assert len(sample) == 3_000 and sample.count(0) == 1_000
        decile_counts = Counter(n // 2_000 for n in sample if n)
        assert len(decile_counts) == 10 and all(
            140 < count < 260 for count in decile_counts.values()
        )
    assert 140 < len(set(samples[0]) & set(samples[1])) < 260


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_sampled_delay_rates_are_within_tolerance(spark, data_dirs, data):
    exact_rates = run_sql(
        data_dirs[data], get_sql_statements()["most_often_delayed_time_of_day"]
    )
    exact_rates = {
        time_of_day: rate for time_of_day, _, rate, *_ in to_tuples(exact_rates)
    }
    count_result = run_sql(
        data_dirs[data], "SELECT count(departure_delay) FROM flights"
    )
    ((departure_count,),) = to_tuples(count_result)
    sampled_rates = to_tuples(estimates.sampled_delay_rates(spark, data_dirs[data]))

    assert sum(sample_size for _, sample_size, _, _ in sampled_rates) == min(
        departure_count, 10_000
    )
    for time_of_day, sample_size, rate, standard_error in sampled_rates:
        tolerance = 250 / math.sqrt(sample_size) if departure_count > 10_000 else 1e-9
        assert abs(rate - exact_rates[time_of_day]) <= tolerance
        assert standard_error == pytest.approx(
            math.sqrt(rate * (100 - rate) / sample_size)
        )


def assert_counts_close(estimated, exact):
    estimated, exact = to_tuples(estimated), to_tuples(exact)
    assert_same_rows([row[:-1] for row in estimated], [row[:-1] for row in exact])
    exact_counts = {row[:-1]: row[-1] for row in exact}
    for *group_key, estimate in estimated:
        assert estimate == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )


KNOWN_AIRCRAFT_SQL = """
    FROM (SELECT *, date_trunc('month', flight_date)::DATE AS month FROM flights)
    WHERE origin_airport IS NOT NULL AND month IS NOT NULL AND tail_number NOT IN ('', 'UNKNOWN')
"""


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_estimates_distinct_aircraft_for_any_month_range(
    spark, data_dirs, tmp_path, data
):
    data_dir = data_dirs[data]
    aggregates = "count(*), count(DISTINCT tail_number)"
    group_by = "GROUP BY origin_airport, ROLLUP (month)"
    exact = run_sql(
        data_dir,
        f"SELECT origin_airport, month, {aggregates} {KNOWN_AIRCRAFT_SQL} {group_by}",
    )
    assert_counts_close(
        estimates.approx_distinct_aircraft(spark, data_dir, str(tmp_path)), exact
    )

    month_range_sql = (
        "AND month BETWEEN '2023-02-01' AND '2023-04-01' GROUP BY origin_airport"
    )
    exact = run_sql(
        data_dir,
        f"SELECT origin_airport, {aggregates} {KNOWN_AIRCRAFT_SQL} {month_range_sql}",
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/aircraft_sketches")
    assert_counts_close(
        sketches.estimate_aircraft_between(
            sketches_df, date(2023, 2, 1), date(2023, 4, 1)
        ),
        exact,
    )


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_approx_percentiles_are_within_rank_tolerance(spark, data_dirs, data):
    sorted_delays_sql = """
        SELECT airline, date_trunc('month', flight_date)::DATE, list_sort(list(arrival_delay))
        FROM flights WHERE flight_date IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL
    """
    delays_by_group = {
        row[:2]: row[2]
        for row in to_tuples(run_sql(data_dirs[data], sorted_delays_sql))
    }
    result = to_tuples(estimates.approx_delay_percentiles(spark, data_dirs[data]))

    assert_same_rows(
        [row[:3] for row in result], [(*g, len(d)) for g, d in delays_by_group.items()]
    )
    for airline, month, count, *percentiles in result:
        tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.ceil(quantile * count - tolerance)
            max_rank = math.floor(quantile * count + tolerance)
            assert (
                estimate
                in delays_by_group[airline, month][max(min_rank, 1) - 1 : max_rank]
            )
