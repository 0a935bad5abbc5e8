"""Approximate aggregations using fixed-size sketches, built per partition and merged by Spark."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from skyledger.functions.flight import flight_month, has_known_aircraft
from skyledger.functions.measures import all_not_null
from skyledger.schemas import ROUTE_KEY
from skyledger.storage.folders import materialize

# 2**14 registers give HyperLogLog a standard error of 0.8%.
HLL_PRECISION = 14

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1_000


def build_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count flights and build a HyperLogLog sketch of tail numbers per origin and month."""
    valid = flights.where(
        all_not_null("flight_date", "origin_airport") & has_known_aircraft()
    )
    return valid.groupBy("origin_airport", flight_month()).agg(
        count("*").alias("flight_count"),
        hll_sketch_agg("tail_number", HLL_PRECISION).alias("aircraft"),
    )


def estimate_aircraft_per_month(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct aircraft per origin and month."""
    estimated = sketches.withColumn(
        "aircraft_estimate", hll_sketch_estimate("aircraft")
    )
    return estimated.drop("aircraft")


def estimate_aircraft_between(
    sketches: DataFrame, first_month: date | None = None, last_month: date | None = None
) -> DataFrame:
    """Estimate distinct aircraft per origin over an inclusive month range, from sketches alone."""
    if first_month:
        sketches = sketches.where(col("flight_month") >= first_month)
    if last_month:
        sketches = sketches.where(col("flight_month") <= last_month)
    return sketches.groupBy("origin_airport").agg(
        F.sum("flight_count").alias("flight_count"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_estimate"),
    )


def delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles per airline and month. Each is an observed value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("arrival_delay", quantiles, PERCENTILE_ACCURACY)
    arrived = flights.where(all_not_null("flight_date", "arrival_delay"))
    return arrived.groupBy("airline", flight_month()).agg(
        count("*").alias("flight_count"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def busiest_routes(flights: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the directed routes with at least ``min_share`` of all flights, with their counts.

    Route cardinality is low regardless of flight volume, so each task's partial aggregate is as
    small as a frequent-items sketch. The aggregates merge in parallel and the counts are exact.
    """
    routes = flights.where(all_not_null(*ROUTE_KEY)).groupBy(*ROUTE_KEY)
    routes = materialize(routes.agg(count("*").alias("flight_estimate")))
    total = routes.agg(F.sum("flight_estimate")).scalar()
    return routes.where(col("flight_estimate") >= min_share * total)
