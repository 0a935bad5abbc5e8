"""Test graph jobs on non-hub topologies, and PageRank against a linear algebra reference."""

import random
from itertools import pairwise

import numpy as np
import pytest

from skyledger.operators import network, trips
from skyledger.plans.network import airport_pagerank
from skyledger.plans.sql import get_sql_statements
from skyledger.sources.tables import read_table
from skyledger.storage import folders
from tests.made_up import DAY, make_flight, make_df
from tests.support import assert_same_rows, read_rows, run_sql, settings


def make_legs(stops, **overrides):
    return [
        make_flight(origin_airport=a, destination_airport=b, **overrides)
        for a, b in pairwise(stops)
    ]


def reference_pagerank(rows):
    operated_flights = [row for row in rows if row["cancelled"] == 0]
    routes = [
        (row["origin_airport"], row["destination_airport"]) for row in operated_flights
    ]
    routes = [(a, b) for a, b in routes if a != b and None not in (a, b)]
    airport_index = {
        airport: i
        for i, airport in enumerate({code for route in routes for code in route})
    }
    size = len(airport_index)
    counts = np.zeros((size, size))
    for origin, destination in routes:
        counts[airport_index[origin], airport_index[destination]] += 1
    departures = counts.sum(axis=1, keepdims=True)
    transitions = np.where(
        departures > 0, 0.85 * counts / departures.clip(1) + 0.15 / size, 1 / size
    )
    scores = np.linalg.solve(np.eye(size) - transitions.T + 1, np.ones(size))
    return [
        (airport, float(scores[i]), int(departures[i, 0]))
        for airport, i in airport_index.items()
    ]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_pagerank_matches_stationary_distribution(spark, data_dirs, data):
    expected = reference_pagerank(read_rows(data_dirs[data], "flights"))
    assert_same_rows(airport_pagerank(spark, data_dirs[data]), expected)


def test_pagerank_handles_rank_sink_dangling_node_and_disconnected_component(spark):
    rows = make_legs("ABCDEFGHIJKLK") + make_legs("AZ") * 3 + make_legs("XYX")
    assert_same_rows(network.pagerank(make_df(spark, rows)), reference_pagerank(rows))


def test_pagerank_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(folders, "MIN_BYTES_PER_TASK", 1)
    rows = make_legs("ABCAD")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            network.pagerank(make_df(spark, rows)), reference_pagerank(rows)
        )


def test_pagerank_handles_empty_input(spark, data_dirs):
    assert airport_pagerank(spark, data_dirs["empty"]).isEmpty()


def test_long_chain_is_one_connected_component(spark):
    chain = [f"P{n:03}" for n in range(300)]
    random.Random(0).shuffle(chain)
    rows = make_legs(chain) + make_legs("XY") + make_legs(chain[:2], airline="BB")
    rows += make_legs(["X", chain[0]], cancelled=1)
    expected = [("AA", airport, "P000", 300) for airport in chain]
    expected += [("AA", airport, "X", 2) for airport in "XY"]
    expected += [("BB", airport, min(chain[:2]), 2) for airport in chain[:2]]
    assert_same_rows(network.airline_components(make_df(spark, rows)), expected)


@pytest.mark.parametrize("max_broadcast_routes", [40, 39])
def test_shortest_trips_minimizes_time_and_legs_independently(
    spark, max_broadcast_routes
):
    chain = [f"P{n:02}" for n in range(40)]
    rows = make_legs(chain) + make_legs([chain[0], chain[-1]], distance=99_999.0)
    expected = [
        (chain[a], chain[b], float(b - a), 1 if b - a == 39 else b - a)
        for a in range(40)
        for b in range(a + 1, 40)
    ]
    actual = trips.shortest_trips(
        make_df(spark, rows), max_broadcast_routes=max_broadcast_routes
    )
    assert_same_rows(actual, expected)


def test_shortest_trips_without_broadcast_matches_sql(spark, data_dirs):
    flights = read_table(spark, data_dirs["awkward"], "flights")
    expected = run_sql(
        data_dirs["awkward"], get_sql_statements()["shortest_flight_time"]
    )
    assert_same_rows(trips.shortest_trips(flights, max_broadcast_routes=0), expected)


def test_earliest_arrivals_allows_at_most_one_leg_per_hour(spark):
    stops = "ABCDEFGHIJKL"
    hours = [*range(10), 9]
    rows = [
        leg | {"departure_hour": hour, "arrival_hour": hour}
        for leg, hour in zip(make_legs(stops), hours)
    ]
    expected = [(DAY, airport, hour) for hour, airport in enumerate(stops[1:-1])]
    assert_same_rows(trips.earliest_arrivals(make_df(spark, rows), "A"), expected)
