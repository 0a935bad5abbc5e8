"""Tests that evaluate models on holdout data or against NumPy reference results."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, weekday

from skyledger.models import clustering, forecasting, regression, risk
from skyledger.plans import learning
from skyledger.sources.tables import read_table
from tests.made_up import DAY, make_flight, make_df
from tests.support import assert_same_rows, run_sql, to_tuples


def held_out(data_dir, label_expr):
    query = f"""
        SELECT flight_date, airline, flight_number, origin_airport, departure_hour, {label_expr}
        FROM flights WHERE flight_date IS NOT NULL AND ({label_expr}) IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY flight_date DESC)
                <= ceil(count(DISTINCT flight_date) OVER () / 5)
    """
    return run_sql(data_dir, query)


def area_under_roc(predictions):
    *_, labels, probabilities = map(np.array, zip(*predictions))
    ranks = pd.Series(probabilities).rank()[labels]
    positives = labels.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / positives / (~labels).sum()


@pytest.mark.parametrize(("data", "least_area"), [("medium", 0.53), ("large", 0.55)])
def test_delay_model_auc_beats_random_baseline(spark, data_dirs, data, least_area):
    predictions_df = learning.predict_departure_delay(spark, data_dirs[data])
    predictions = to_tuples(predictions_df)
    assert_same_rows(
        [row[:-1] for row in predictions],
        held_out(data_dirs[data], "departure_delay > 0"),
    )
    assert area_under_roc(predictions) >= least_area
    reported_auc = risk.evaluate(predictions_df, "is_delayed").area_under_roc
    assert reported_auc == pytest.approx(area_under_roc(predictions), abs=1e-3)


def test_cancellation_model_meets_min_auc_and_is_calibrated(spark, data_dirs):
    predictions = to_tuples(learning.predict_cancellation(spark, data_dirs["large"]))
    *_, labels, probabilities = zip(*predictions)
    assert area_under_roc(predictions) >= 0.56
    assert 0.5 < sum(probabilities) / sum(labels) < 2


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_scores_every_holdout_flight(spark, data_dirs, data):
    predictions = to_tuples(learning.predict_cancellation(spark, data_dirs[data]))
    expected = held_out(data_dirs[data], "if(cancelled IN (0, 1), cancelled = 1, NULL)")
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(0 < row[-1] < 1 for row in predictions)


@pytest.mark.parametrize("dates", [1, 4, 5, 6, 15, 35])
def test_split_holds_out_latest_20_percent_of_dates(spark, dates):
    rows = [make_flight(flight_date=DAY + timedelta(n * n)) for n in range(dates)]
    train_df, holdout_df = risk.split_by_date(
        make_df(spark, [*rows, make_flight(flight_date=None)])
    )
    split_index = dates - math.ceil(dates / 5)
    assert_same_rows(train_df, make_df(spark, rows[:split_index]))
    assert_same_rows(holdout_df, make_df(spark, rows[split_index:]))


def test_scoring_needs_only_schedule_columns_and_handles_empty_training_set(spark):
    flights_df = make_df(spark, [make_flight(), {}]).withColumn("is_late", lit(True))
    schedule_df = flights_df.select(
        "flight_date", "airline", "origin_airport", "distance", "departure_hour"
    )
    predictions_df = risk.score(schedule_df, risk.train(flights_df.limit(0), "is_late"))
    assert_same_rows(predictions_df.select("probability"), [(0.5,), (0.5,)])


def test_explain_ranks_dominant_factor_first(spark, data_dirs):
    flights_df = read_table(spark, data_dirs["small"], "flights")
    flights_df = flights_df.withColumn("is_late", weekday("flight_date").eqNullSafe(4))
    factors = risk.explain(flights_df, risk.train(flights_df, "is_late")).collect()
    assert (factors[0].factor, factors[0].riskiest_value) == ("weekday", "Fri")
    assert factors[0].share_percentage > 60


def test_delay_factor_shares_sum_to_100_percent(spark, data_dirs):
    factors = learning.explain_delay_drivers(spark, data_dirs["medium"]).collect()
    assert {row.factor for row in factors} == set(risk.FACTORS)
    assert sum(row.share_percentage for row in factors) == pytest.approx(100)
    assert all(
        row.safest_contribution < 0 < row.riskiest_contribution for row in factors
    )


def test_regression_matches_numpy_least_squares(spark, data_dirs):
    training_sql = """
        SELECT airline, list([1, departure_delay, distance / 1000]), list(arrival_delay)
        FROM flights
        WHERE airline IS NOT NULL AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
          AND isfinite(distance) AND distance > 0
        GROUP BY airline HAVING count(*) >= 30
    """
    expected = []
    for airline, features, delays in to_tuples(
        run_sql(data_dirs["medium"], training_sql)
    ):
        coefficients, (squared_error,), _, _ = np.linalg.lstsq(features, delays)
        rmse = math.sqrt(squared_error / len(delays))
        expected.append((airline, len(delays), *coefficients.tolist(), rmse))
    assert_same_rows(learning.fit_arrival_delay(spark, data_dirs["medium"]), expected)


def test_regression_returns_null_without_unique_solution(spark):
    feature_builders = {
        "same miles": lambda n: (n, 777.7),
        "same delay": lambda n: (3, 100.0 + n),
        "on a line": lambda n: (n, 100.1 + 7.3 * n),
        "exact": lambda n: (n, 1000.0 * (1 + n % 4)),
    }
    rows = [
        make_flight(
            airline=name,
            departure_delay=delay,
            distance=miles,
            arrival_delay=2 * n - n % 4,
        )
        for name, build_features in feature_builders.items()
        for n in range(40)
        for delay, miles in [build_features(n)]
    ]
    fits = {
        row[0]: row[2:]
        for row in to_tuples(regression.fit_arrival_delay(make_df(spark, rows)))
    }
    assert fits.pop("exact") == pytest.approx((1, 2, -1, 0), abs=1e-6)
    assert list(fits.values()) == [(None, None, None, None)] * 3


@pytest.mark.parametrize("data", ["small", "large", "awkward"])
def test_assigns_airports_to_nearest_centroid(spark, data_dirs, data):
    profiles_sql = """
        SELECT origin_airport, count(*) FILTER (departure_delay > 0) / count(*) * 100,
               count(*) FILTER (cancelled = 1) / count(*) * 100,
               count(*) FILTER (distance > 1000) / count(*) * 100
        FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
    """
    result = to_tuples(learning.cluster_airports(spark, data_dirs[data]))
    assert_same_rows(
        [row[:-1] for row in result], run_sql(data_dirs[data], profiles_sql)
    )

    features, clusters = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    assert set(clusters) == {0, 1, 2, 3}
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_clusters = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.95


@pytest.mark.parametrize("different", [0, 1, 4, 5])
def test_assigns_identical_profiles_to_same_cluster(spark, different):
    rows = [
        make_flight(
            origin_airport=f"{profile_id}-{airport_index}",
            departure_delay=int(n < profile_id),
        )
        for profile_id in range(different)
        for airport_index in range(9 if profile_id == 0 else 2)
        for n in range(30)
    ]
    clusters_df = clustering.cluster_airports(make_df(spark, rows))
    assignments = set(to_tuples(clusters_df.select("delay_percentage", "cluster")))
    assert len(assignments) == different
    assert {cluster for _, cluster in assignments} == set(range(min(different, 4)))


@pytest.mark.parametrize("data", ["medium", "large", "awkward", "empty"])
def test_forecasts_cover_horizon_and_beat_seasonal_naive_baseline(
    spark, data_dirs, data
):
    departures = """
        SELECT origin_airport, flight_date, departure_delay > 0 FROM flights
        WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL AND departure_delay IS NOT NULL
    """
    departures = to_tuples(run_sql(data_dirs[data], departures))
    delay_counts = Counter(
        (airport, day) for airport, day, is_delayed in departures if is_delayed
    )
    holdout_start = max((day for _, day, _ in departures), default=DAY) - timedelta(27)
    train_origins = [airport for airport, day, _ in departures if day < holdout_start]
    expected_keys = [
        (airport, holdout_start + timedelta(n))
        for airport in set(train_origins)
        for n in range(28)
    ]

    result = to_tuples(learning.forecast_airport_delays(spark, data_dirs[data]))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, delay_counts[key]) for key in expected_keys],
    )
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    if len(train_origins) >= 10_000:
        squared_error = sum(
            (actual - forecast) ** 2 for _, _, actual, forecast in result
        )
        baseline_squared_error = sum(
            (
                actual
                - delay_counts[
                    airport,
                    holdout_start + timedelta((day - holdout_start).days % 7 - 7),
                ]
            )
            ** 2
            for airport, day, actual, _ in result
        )
        assert squared_error <= 0.8 * baseline_squared_error


def test_forecast_follows_weekly_seasonality_without_holdout_leakage(spark):
    days = [DAY + timedelta(n) for n in range(45)]
    train_rows = [
        make_flight(flight_date=day, departure_delay=1)
        for day in days
        for _ in range(day.isoweekday())
    ]
    on_time_holdout_flight = make_flight(flight_date=days[-1] + timedelta(28))
    for row in forecasting.backtest(
        make_df(spark, [*train_rows, on_time_holdout_flight])
    ).collect():
        assert row.delayed_flights == 0
        assert row.forecast == pytest.approx(row.flight_date.isoweekday())


def test_training_converges_and_raises_when_max_iterations_too_low(
    spark, data_dirs, monkeypatch
):
    def compute_shares():
        factors = learning.explain_delay_drivers(spark, data_dirs["medium"]).collect()
        return {row.factor: row.share_percentage for row in factors}

    default_shares = compute_shares()
    monkeypatch.setattr(risk, "MAX_ITERATIONS", 10 * risk.MAX_ITERATIONS)
    monkeypatch.setattr(risk, "TOLERANCE", risk.TOLERANCE / 100)
    strict_shares = compute_shares()
    assert list(strict_shares) == list(
        default_shares
    ) and strict_shares == pytest.approx(default_shares, abs=0.02)
    monkeypatch.setattr(risk, "MAX_ITERATIONS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        compute_shares()
