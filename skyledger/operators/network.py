"""Graph algorithms on the route network: airport PageRank and connected components.

Flights are aggregated to routes once, and every iteration joins over those edges. Intermediate
results are materialized to shared storage to truncate lineage, so query plans stay small and
losing an executor costs at most one iteration.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    stack,
    struct,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.flight import has_valid_route, was_flown
from skyledger.functions.measures import all_not_null
from skyledger.schemas import ROUTE_KEY
from skyledger.storage.folders import discard, materialize

DAMPING = 0.85
HOPS_PER_PASS = 12


def pagerank(
    flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each airport's PageRank score and departure count over non-cancelled flights.

    With probability ``damping`` the random walk follows one of the airport's departures. Otherwise,
    or if there are none, it teleports to a random airport. The L1 error of the scores is
    approximately bounded by ``tolerance``.

    Teleportation is uniform, so scores are proportional to the expected visits of one walk per
    airport that terminates instead of teleporting. ``pending`` holds the residual: the probability
    mass that has not been propagated yet.
    """
    flown = flights.where(was_flown() & has_valid_route())
    routes = materialize(flown.groupBy(*ROUTE_KEY).count())
    endpoints = routes.select(col("origin_airport").alias("airport"), "count").union(
        routes.select("destination_airport", lit(0))
    )
    airports = endpoints.groupBy("airport").agg(F.sum("count").alias("departures"))
    checkpoint = materialize(
        airports.withColumns({"visits": lit(0.0), "pending": lit(1.0)})
    )
    airports = checkpoint
    edges = routes.toDF("airport", "next", "flights").join(airports, "airport")
    edges = edges.select(
        "airport", "next", damping * col("flights") / col("departures")
    )
    # Zero-probability self-loops carry each airport's own state through a hop.
    self_loops = airports.select(
        "airport", col("airport").alias("next"), lit(0.0).alias("chance")
    )
    edges = materialize(self_loops.union(edges))

    mean_residual = 1.0
    while mean_residual > tolerance * (1 - damping):
        previous = checkpoint
        checkpoint = materialize(_propagate_residuals(airports, edges))
        discard(previous)
        airports, mean_residual = _accumulate_visits(checkpoint)
    discard(routes, edges)
    total_visits = airports.agg(F.sum("visits")).scalar()
    return airports.select(
        "airport", (col("visits") / total_visits).alias("score"), "departures"
    )


def airline_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each airline's undirected route graph across all dates.

    Each component is labelled with its smallest airport code. Every iteration contracts each node
    into the highest-degree node among itself and its neighbours, so a hub absorbs its spokes in one
    step. Ties are broken by a hash reseeded per iteration, so long chains shrink geometrically.
    """
    flown = flights.where(was_flown() & has_valid_route() & all_not_null("airline"))
    edges = materialize(_symmetrize_edges(flown, *ROUTE_KEY))
    members = edges.select("airline", col("node").alias("airport"), "node").distinct()
    member_dependencies = [edges]
    for iteration in count():
        if edges.isEmpty():
            break
        leaders = materialize(_select_leaders(edges, iteration))
        member_dependencies.append(leaders)
        members = members.join(leaders, ["airline", "node"], "left").select(
            "airline", "airport", coalesce("leader", "node").alias("node")
        )
        contracted = edges.join(leaders, ["airline", "node"]).join(
            leaders.toDF("airline", "neighbour", "other_leader"),
            ["airline", "neighbour"],
        )
        cross_edges = contracted.where(col("leader") < col("other_leader"))
        previous = edges
        edges = materialize(_symmetrize_edges(cross_edges, "leader", "other_leader"))
        if iteration:
            discard(previous)

    members = materialize(members)
    discard(edges, *member_dependencies)
    components = members.groupBy("airline", "node").agg(
        F.min("airport").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(components, ["airline", "node"]).drop("node")


def _propagate_residuals(airports: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand ``pending`` into ``trail``, each airport's residual after 0, 1, 2, ... hops."""
    is_self_loop = col("airport") == col("next")
    state = F.max(when(is_self_loop, struct("departures", "visits", "trail")))
    incoming = F.sum(element_at("trail", -1) * col("chance"))
    agg_exprs = [
        state["departures"],
        state["visits"],
        array_append(state["trail"], incoming),
    ]
    trails = airports.select(
        "airport", "departures", "visits", array("pending").alias("trail")
    )
    for _ in range(HOPS_PER_PASS):
        trails = (
            edges.join(trails, "airport")
            .groupBy("next")
            .agg(*agg_exprs)
            .toDF(*trails.columns)
        )
    return trails


def _accumulate_visits(trails: DataFrame) -> tuple[DataFrame, float]:
    """Add the weighted hops to ``visits`` and return the airports and the mean absolute residual.

    Adding ``w * trail[k]`` to the visits reduces the residual by ``w * (trail[k] - trail[k + 1])``;
    the ``reliefs`` column holds these differences. Unit weights give plain power iteration, while
    least-squares weights (restarted GMRES) usually leave a much smaller residual. The better of
    the two is used, so convergence is never slower than power iteration.
    """
    before = F.slice("trail", 1, HOPS_PER_PASS)
    after = F.slice("trail", 2, HOPS_PER_PASS)
    trails = trails.withColumn("reliefs", zip_with(before, after, lambda a, b: a - b))
    deltas = col("reliefs")
    residual = col("trail")[0]

    terms = [*(deltas[hop] for hop in range(HOPS_PER_PASS)), residual]
    by_hop = trails.select("*", posexplode(deltas).alias("hop", "relief")).groupBy(
        "hop"
    )
    sums = by_hop.agg(*(F.sum(col("relief") * term) for term in terms)).collect()
    if not sums:
        return trails, 0.0
    equations = np.array(sorted(sums))[:, 1:]
    candidates = [
        np.ones(HOPS_PER_PASS),
        np.linalg.lstsq(equations[:, :-1], equations[:, -1])[0],
    ]

    new_residuals = [residual - _dot(deltas, weights) for weights in candidates]
    norms = trails.agg(
        *(avg(F.abs(new_residual)) for new_residual in new_residuals)
    ).first()
    best = int(np.argmin(norms))
    visits = col("visits") + _dot(before, candidates[best])
    return (
        trails.withColumns({"visits": visits, "pending": new_residuals[best]}),
        norms[best],
    )


def _dot(values: Column, weights: np.ndarray) -> Column:
    products = zip_with(values, lit(weights), lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    both_directions = stack(lit(2), src, dst, dst, src).alias("node", "neighbour")
    return edges.select("airline", both_directions).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the highest-degree node among itself and its neighbours."""
    priority = struct(F.count("*"), xxhash64("node", lit(seed)), "node")
    nodes = edges.groupBy("airline", "node").agg(priority.alias("standing"))
    neighbours = edges.join(nodes, ["airline", "node"]).select(
        "airline", "neighbour", "standing"
    )
    candidates = nodes.union(neighbours).groupBy("airline", "node")
    return candidates.agg(F.max("standing")["node"].alias("leader"))
