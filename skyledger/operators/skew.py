"""Detect skewed keys and distribute their rows across partitions.

Group sizes are estimated from a sample. They only affect the execution strategy, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from skyledger.storage.folders import materialize

MAX_GROUP_ROWS = 50_000

# Approximate row limit for a task that aggregates and sorts entire groups in memory.
ROWS_PER_TASK = 400_000

# Maximum number of keys to salt. This covers every key with more than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

# Expected number of sampled rows for a group whose size is exactly at the skew threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100


def find_skewed_keys(
    rows: DataFrame, group_cols: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys whose row count ``estimate`` exceeds ``max_rows``, or None if none do."""
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / max_rows)
    sample = rows.select(*group_cols).sample(fraction, seed=0)
    group_sizes = sample.groupBy(*group_cols).agg(
        (count("*") / fraction).alias("estimate")
    )
    skewed_keys = group_sizes.where(col("estimate") > max_rows)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def partition_by_group(
    rows: DataFrame, group_cols: Sequence[str], expected_rows: int | None = None
) -> DataFrame:
    """Repartition by ``group_cols`` so that finer-grained aggregations need no extra shuffle.

    The partition count scales with the row count. Spark would size partitions by compressed bytes,
    which greatly understate memory use, and would never exceed ``spark.sql.shuffle.partitions``.
    Triggers a count unless ``expected_rows`` gives the total row count across all partitions.
    """
    num_partitions = -(
        -(rows.count() if expected_rows is None else expected_rows) // ROWS_PER_TASK
    )
    if num_partitions <= 1:
        return rows.repartition(*group_cols)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        *group_cols,
    )


def skew_aware_join(
    rows: DataFrame, other: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Scan ``rows`` for skewed join keys, then run an inner or left join with those keys salted."""
    return salted_join(rows, other, on, how, find_skewed_keys(rows, on))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: list[str],
    how: str,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Join like ``skew_aware_join``, using precomputed ``skewed_keys`` (for example, in a loop).

    The salt is derived from the row's content and partition ID, so it distributes even exact
    duplicates and is stable across retries. Matching rows in ``other`` are replicated per salt.
    """
    if skewed_keys is None:
        return rows.join(other, on, how)

    top_keys = skewed_keys.orderBy(desc("estimate"), *on).limit(MAX_SALTED_KEYS)
    hot_keys = broadcast(top_keys.select(struct(*on).alias("hot_key")))
    # Compare as structs so that keys containing nulls also match.
    is_hot_key = struct(*on) == col("hot_key")
    num_salts = when(isnull("hot_key"), 1).otherwise(get_shuffle_partitions(rows))
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = (pmod(F.hash(*hashable_cols), num_salts) + spark_partition_id()) % num_salts
    salted_rows = rows.join(hot_keys, is_hot_key, "left").withColumn("salt", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    # Materialize so that Spark has size statistics and can still broadcast this side if it is small.
    salted_other = materialize(
        other.join(hot_keys, is_hot_key, "left").select(*other.columns, all_salts)
    )
    return salted_rows.join(salted_other, [*on, "salt"], how).drop("hot_key", "salt")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which is also used to split skewed groups."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
