"""Clustering of airports by their delay, cancellation and long-haul profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from skyledger.functions.flight import is_cancelled, is_delayed, is_long_haul
from skyledger.functions.measures import all_not_null, percentage_of_rows
from skyledger.storage.folders import materialize

FEATURES = ["delay_percentage", "cancellation_percentage", "long_haul_percentage"]
MAX_STARTS = 10


def build_airport_profiles(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute ``FEATURES`` for each origin airport with enough flights for a meaningful sample."""
    conditions = [is_delayed(), is_cancelled(), is_long_haul()]
    percentages = [
        percentage_of_rows(condition).alias(name)
        for name, condition in zip(FEATURES, conditions)
    ]
    by_origin = flights.where(all_not_null("origin_airport")).groupBy("origin_airport")
    profiles = by_origin.agg(count("*").alias("flights"), *percentages)
    return profiles.where(col("flights") >= min_flights).drop("flights")


def cluster_airports(
    flights: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return airport profiles with a ``cluster`` assigned by k-means on standardized features.

    No cluster is empty as long as there are at least ``num_clusters`` distinct profiles.
    """
    profiles = materialize(build_airport_profiles(flights))
    points = profiles.withColumn("features", _standardize_features(profiles))
    centres = _find_centres(points.select("features"), num_clusters, seed)
    return points.withColumn("cluster", _nearest_centre(centres)).drop("features")


def _standardize_features(profiles: DataFrame) -> Column:
    stats = profiles.agg(*(struct(avg(name), stddev_pop(name)) for name in FEATURES))
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats.first())
    ]
    return array(*scaled)


def _find_centres(
    points: DataFrame, num_clusters: int, seed: int
) -> list[Sequence[float]]:
    distinct_points = points.distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return sorted(point.features for point in distinct_points)
    vectors = points.withColumn("features", array_to_vector("features"))
    # A poor initialization can leave a cluster empty; if so, retry with the next seed.
    for attempt_seed in range(seed, seed + MAX_STARTS):
        model = KMeans(k=num_clusters, seed=attempt_seed, maxIter=100, tol=0.01).fit(
            vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.clusterCenters()
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")


def _nearest_centre(centres: list[Sequence[float]]) -> Column:
    if not centres:
        return lit(0)
    point = col("features")
    distances = array(
        *(
            sum((point[i] - float(x)) ** 2 for i, x in enumerate(centre))
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
