"""Seeded random samples of an exact size."""

import math
import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    rand,
    sqrt,
    xxhash64,
)

from skyledger.functions.flight import day_part, is_delayed
from skyledger.functions.measures import all_not_null, percentage_of_rows
from skyledger.schemas import FLIGHT_KEY
from skyledger.storage.folders import discard, materialize

MAX_BUCKETS_PER_SAMPLE = 64

_SAMPLING_PLAN_COLUMNS = ["stratum_no", "stratum_rows", "places", "offset", "buckets"]


def fast_sample_rows(
    df: DataFrame, size: int, seed: int, expected_rows: int
) -> DataFrame:
    """Return a materialized random sample of ``size`` rows, or all rows if there are fewer.

    Duplicates are sampled as separate rows. This is cheaper than ``sample_rows`` because nothing
    is hashed, but a seed only reproduces the sample on the same input files.

    Only rows whose random key is below a threshold derived from ``expected_rows`` are sorted. The
    threshold is raised if too few qualify, so the estimate only affects performance.
    """
    keyed = df.withColumn("lot", rand(seed))
    fraction = 2 * size / max(expected_rows, 1)
    while True:
        candidates = keyed.where(col("lot") <= fraction)
        sample = materialize(candidates.orderBy("lot").limit(size).drop("lot"))
        if fraction >= 1 or sample.count() == size:
            return sample
        discard(sample)
        fraction *= 8


def apportion(sizes: list[int], total: int, sample_size: int) -> list[int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` out of ``total``.

    Uses the largest remainder method, with ties going to the earlier entry.
    """
    quotas = [divmod(size * sample_size, total) for size in sizes]
    unallocated = sample_size - sum(base for base, _ in quotas)
    rounded_up = set(
        sorted(range(len(sizes)), key=lambda i: -quotas[i][1])[:unallocated]
    )
    return [base + (i in rounded_up) for i, (base, _) in enumerate(quotas)]


def sample_rows(
    df: DataFrame, size: int, seed: int, stratum: str | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer.

    Duplicates are sampled as separate rows, and the result does not depend on input order. If
    ``stratum`` names a string column, the sample is stratified proportionally by its values,
    including null.

    Uses systematic sampling from a random offset, with each stratum ordered by a seeded hash. To
    avoid a full sort, row counts per hash bucket identify the buckets that contain sample points
    (at most ``size``), and only those buckets are shuffled and sorted.
    """
    stratum_value = col(stratum) if stratum else lit("")
    # A larger stratum never gets a smaller allocation, so only the ``size`` largest can be sampled.
    stratum_counts = df.groupBy(stratum_value.alias("stratum")).count()
    top_strata = stratum_counts.orderBy(desc("count"), asc_nulls_last("stratum")).take(
        size
    )
    total = (
        sum(count for _, count in top_strata) if len(top_strata) < size else df.count()
    )
    if total <= size:
        return df

    bucketed = (
        _join_sampling_plan(
            df, _build_sampling_plan(top_strata, total, size, seed), stratum
        )
        .withColumn("hash", xxhash64(lit(seed), *df.columns))
        .withColumn("bucket", pmod("hash", "buckets"))
    )
    # This window covers at most ``size * MAX_BUCKETS_PER_SAMPLE`` counts, regardless of input size.
    stratum_window = Window.partitionBy("stratum_no").orderBy("bucket")
    selected_buckets = (
        bucketed.groupBy(*_SAMPLING_PLAN_COLUMNS, "bucket")
        .count()
        .withColumn("bucket_start", F.sum("count").over(stratum_window) - col("count"))
        .where(_count_sample_points(col("bucket_start")) > 0)
        .select("stratum_no", "bucket", "bucket_start")
    )
    bucket_window = Window.partitionBy("stratum_no", "bucket").orderBy(
        "hash", *df.columns
    )
    return (
        bucketed.join(broadcast(selected_buckets), ["stratum_no", "bucket"])
        .groupBy(*_SAMPLING_PLAN_COLUMNS, "bucket", "bucket_start", "hash", *df.columns)
        .count()
        .withColumn(
            "start",
            col("bucket_start") + F.sum("count").over(bucket_window) - col("count"),
        )
        .withColumn(
            "copy", explode(array_repeat(lit(0), _count_sample_points(col("start"))))
        )
        .select(*df.columns)
    )


def sampled_delay_rates(flights: DataFrame, size: int, seed: int) -> DataFrame:
    """Estimate the departure delay rate and its standard error per day part from a sample."""
    departed = flights.where(all_not_null("departure_delay"))
    departed = departed.select(*FLIGHT_KEY, "departure_hour", "departure_delay")
    delay_pct = col("delay_percentage")
    return (
        sample_rows(departed, size, seed)
        .groupBy(day_part().alias("day_part"))
        .agg(
            F.count("*").alias("sample_rows"),
            percentage_of_rows(is_delayed()).alias("delay_percentage"),
        )
        .withColumn(
            "standard_error", sqrt(delay_pct * (100 - delay_pct) / col("sample_rows"))
        )
    )


def _build_sampling_plan(
    strata: list[tuple[str | None, int]], total: int, size: int, seed: int
) -> pa.Table:
    """Build a table of the allocation, random offset and bucket count for each sampled stratum."""
    strata = sorted(strata, key=lambda stratum: (stratum[0] is None, stratum[0]))
    allocations = apportion([count for _, count in strata], total, size)
    rng = random.Random(seed)
    plan_rows = [
        {
            "stratum": value,
            "stratum_no": index,
            "stratum_rows": count,
            "places": allocation,
            "offset": rng.randrange(count),
            "buckets": allocation
            * min(math.isqrt(count // allocation), MAX_BUCKETS_PER_SAMPLE),
        }
        for index, ((value, count), allocation) in enumerate(zip(strata, allocations))
        if allocation
    ]
    schema = pa.schema(
        {"stratum": pa.string()} | dict.fromkeys(_SAMPLING_PLAN_COLUMNS, pa.int64())
    )
    return pa.Table.from_pylist(plan_rows, schema)


def _join_sampling_plan(
    df: DataFrame, plan: pa.Table, stratum: str | None
) -> DataFrame:
    """Join each row to its stratum's sampling parameters.

    The plan has no more rows than the sample, so it is small enough to broadcast.
    """
    if stratum is None:
        (plan_row,) = plan.to_pylist()
        return df.withColumns(
            {name: lit(plan_row[name]) for name in _SAMPLING_PLAN_COLUMNS}
        )
    plan_df = df.sparkSession.createDataFrame(plan)
    return df.join(broadcast(plan_df), df[stratum].eqNullSafe(plan_df.stratum))


def _count_sample_points(start: Column) -> Column:
    """Count the stratum's sample points within the ``count`` rows beginning at ``start``."""

    def count_points_before(position: Column) -> Column:
        scaled = position * col("places") + col("offset")
        return call_function("div", scaled, col("stratum_rows"))

    return (
        count_points_before(start + col("count")) - count_points_before(start)
    ).cast("int")
