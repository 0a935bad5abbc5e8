"""Shortest paths between airports and earliest arrivals from a hub in the route network.

Flights are aggregated to routes once. The join-based search then iterates until convergence,
extending only the paths that just improved and materializing each iteration in shared storage.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from skyledger.functions.flight import (
    CRUISE_SPEED_MPH,
    flight_hours,
    has_valid_schedule,
    has_valid_distance,
    lands_same_day,
    has_valid_route,
    was_flown,
)
from skyledger.functions.measures import all_not_null
from skyledger.schemas import ROUTE_KEY
from skyledger.storage.folders import discard, materialize

# Broadcast up to this many routes (16 MB as arrays). Larger networks use the join-based search.
MAX_BROADCAST_ROUTES = 1_000_000

# Hub-and-spoke networks have nearly converged after this many iterations.
SINGLE_ROUTE_PASSES = 3


def shortest_trips(
    flights: DataFrame,
    speed_mph: float = CRUISE_SPEED_MPH,
    max_broadcast_routes: int = MAX_BROADCAST_ROUTES,
) -> DataFrame:
    """Return the minimum flight time and leg count from each airport to every reachable airport.

    The two minimums may come from different paths. A route's length is its most frequently reported
    distance, with ties broken by the smaller value.
    """
    flown = flights.where(was_flown() & has_valid_route() & has_valid_distance())
    modal_distance = F.min(struct(-col("count"), "distance"))["distance"]
    distance_counts = flown.groupBy(*ROUTE_KEY, "distance").count()
    routes = materialize(
        distance_counts.groupBy(*ROUTE_KEY).agg(
            modal_distance.alias("miles"), lit(1).alias("legs")
        )
    )
    search = (
        _search_by_broadcast
        if routes.count() <= max_broadcast_routes
        else _search_by_joins
    )
    return search(routes).select(
        *ROUTE_KEY,
        flight_hours(col("miles"), speed_mph).alias("flight_time_hours"),
        col("legs").alias("fewest_legs"),
    )


def busiest_origin(flights: DataFrame) -> str | None:
    """Return the airport with the most departures (smallest code on a tie), or None if none."""
    origin_counts = (
        flights.where(all_not_null("origin_airport")).groupBy("origin_airport").count()
    )
    busiest = origin_counts.orderBy(desc("count"), "origin_airport").first()
    return busiest and busiest.origin_airport


def earliest_arrivals(flights: DataFrame, origin: str | None) -> DataFrame:
    """Return the earliest scheduled arrival hour at each airport from ``origin``, per date.

    Trips may use any airline's flights that were neither cancelled nor diverted and that land on
    the same date. Each leg must depart in a later hour than the previous leg's arrival.
    """
    is_eligible = (
        was_flown() & (col("diverted") == 0) & has_valid_schedule() & lands_same_day()
    )
    is_onward_route = has_valid_route() & (col("destination_airport") != origin)
    legs = materialize(
        flights.where(is_eligible & is_onward_route)
        .groupBy("flight_date", *ROUTE_KEY, "departure_hour")
        .agg(F.min("arrival_hour").alias("earliest_hour"))
        .withColumnRenamed("destination_airport", "airport")
    )
    key_cols = ["flight_date", "airport"]
    direct = legs.where(col("origin_airport") == origin).groupBy(*key_cols)
    direct = materialize(direct.agg(F.min("earliest_hour").alias("earliest_hour")))

    def extend_paths(frontier: DataFrame, *_: object) -> DataFrame:
        arrivals = frontier.toDF("flight_date", "origin_airport", "landed_hour")
        connections = legs.join(arrivals, ["flight_date", "origin_airport"])
        valid_connections = connections.where(
            col("departure_hour") > col("landed_hour")
        )
        return valid_connections.select(*key_cols, "earliest_hour")

    earliest = _relax_until_converged(direct, key_cols, extend_paths)
    if earliest is not direct:
        discard(legs, direct)
    return earliest


def _search_by_broadcast(routes: DataFrame) -> DataFrame:
    """Broadcast the route graph and compute shortest paths from each origin in parallel."""
    sc = routes.sparkSession.sparkContext
    edges = routes.toArrow()
    endpoints = pa.concat_arrays(
        [edges[c].combine_chunks() for c in ROUTE_KEY]
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    broadcast_graph = sc.broadcast(
        (endpoints.dictionary, src, dst, edges["miles"].to_numpy())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, src, dst, miles = broadcast_graph.value

        def run_bellman_ford(origin_idx: int, weights: np.ndarray | int) -> np.ndarray:
            costs = np.full(len(codes), np.inf)
            costs[origin_idx] = 0
            while (
                is_shorter := (candidates := costs[src] + weights) < costs[dst]
            ).any():
                np.minimum.at(costs, dst[is_shorter], candidates[is_shorter])
            return costs

        for code in (code for batch in batches for code in batch["origin_airport"]):
            origin_idx = codes.index(code).as_py()
            legs = run_bellman_ford(origin_idx, 1)
            reachable = np.flatnonzero((legs > 0) & np.isfinite(legs))
            paths = {
                "origin_airport": pa.repeat(code, len(reachable)),
                "destination_airport": codes.take(reachable),
                "miles": run_bellman_ford(origin_idx, miles)[reachable],
                "legs": legs[reachable].astype(np.int32),
            }
            yield pa.record_batch(paths)

    origins = (
        routes.select("origin_airport").distinct().repartition(sc.defaultParallelism)
    )
    return origins.mapInArrow(search_partition, routes.schema)


def _search_by_joins(routes: DataFrame) -> DataFrame:
    def extend_paths(frontier: DataFrame, best: DataFrame, iteration: int) -> DataFrame:
        # Path doubling: extending by whole paths costs more per iteration, but even a long chain
        # of airports converges in a few iterations.
        extensions = routes if iteration <= SINGLE_ROUTE_PASSES else best
        paths = frontier.toDF("origin_airport", "via", "miles", "legs").join(
            extensions.toDF("via", "destination_airport", "more_miles", "more_legs"),
            "via",
        )
        return paths.where(has_valid_route()).select(
            *ROUTE_KEY,
            (col("miles") + col("more_miles")).alias("miles"),
            (col("legs") + col("more_legs")).alias("legs"),
        )

    return _relax_until_converged(routes, ROUTE_KEY, extend_paths)


def _relax_until_converged(
    best: DataFrame,
    key_cols: list[str],
    extend: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> DataFrame:
    """Minimize each non-key column of ``best`` over candidates from ``extend`` until convergence.

    ``extend`` receives the frontier (rows that just improved), all current best rows and the
    iteration number.
    """
    cost_cols = best.drop(*key_cols).columns
    min_exprs = [F.min(c).alias(c) for c in cost_cols]
    improved_exprs = [
        ~F.min(c).eqNullSafe(F.min(when(col("is_known"), col(c)))) for c in cost_cols
    ]
    frontier, state = best, None
    for iteration in count(1):
        if frontier.isEmpty():
            return best
        candidates = extend(frontier, best, iteration).withColumn(
            "is_known", lit(False)
        )
        next_state = materialize(
            candidates.unionByName(best.withColumn("is_known", lit(True)))
            .groupBy(*key_cols)
            .agg(*min_exprs, reduce(or_, improved_exprs).alias("is_improved"))
        )
        if state is not None:
            discard(state)
        state = next_state
        best = state.drop("is_improved")
        frontier = state.where("is_improved").drop("is_improved")
