"""Jobs that compute approximate results from samples and sketches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import sampling, sketches
from skyledger.operators.loading import SAMPLE_ROWS
from skyledger.sources.tables import read_table
from skyledger.storage.folders import resolve_output_folder
from skyledger.storage.plain import publish


def stratified_load_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a random sample of 10,000 flights, stratified proportionally by airline.

    Taking the first rows would cover only a few days. The same seed gives the same sample.
    """
    flights = read_table(spark, data_dir, "flights")
    return sampling.sample_rows(flights, SAMPLE_ROWS, seed, stratum="airline")


def sampled_delay_rates(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate the delay rate by time of day from a random sample of 10,000 flights.

    The standard error indicates how reliable a report on a sample of this size is.
    """
    return sampling.sampled_delay_rates(
        read_table(spark, data_dir, "flights"), SAMPLE_ROWS, seed
    )


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct aircraft per airport, by month and overall.

    Distinct counts are not additive, but sketches can be merged over any range of months. The
    overall row has a null month.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/aircraft_sketches"
    stored = publish(
        sketches.build_aircraft_sketches(read_table(spark, data_dir, "flights")), path
    )
    overall = sketches.estimate_aircraft_between(stored)
    return sketches.estimate_aircraft_per_month(stored).unionByName(
        overall, allowMissingColumns=True
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delays per airline and month.

    Each estimate is an observed delay with a rank error of at most 0.1% of the group size.
    """
    return sketches.delay_percentiles(read_table(spark, data_dir, "flights"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.15% of all flights.

    The result is exact: route cardinality is so low that counting costs no more than a sketch.
    """
    return sketches.busiest_routes(read_table(spark, data_dir, "flights"))
