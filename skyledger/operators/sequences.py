"""Skew-aware lookup of previous values within ordered groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from skyledger.operators.skew import partition_by_group, get_shuffle_partitions
from skyledger.storage.folders import materialize


def with_previous_non_null(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    skewed_keys: DataFrame | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` from preceding rows in the same group.

    ``order_cols`` must be unique within a group. A window processes an entire group in one task,
    so groups in ``skewed_keys`` are range-partitioned into blocks instead. The window runs on each
    block, and rows with no result fall back to the last non-null value from earlier blocks.

    ``deduplicate`` runs first to merge duplicate rows within a group. For non-skewed groups it
    shares a shuffle with the window, with a bounded number of rows per partition.
    """
    non_skewed = (
        df if skewed_keys is None else df.join(skewed_keys, [*group_cols], "left_anti")
    )
    non_skewed = deduplicate(partition_by_group(non_skewed, group_cols))
    non_skewed = non_skewed.withColumn(
        output_col, _previous_non_null(value, group_cols, order_cols)
    )
    if skewed_keys is None:
        return non_skewed

    blocks = materialize(
        deduplicate(df.join(skewed_keys, [*group_cols], "left_semi"))
        .repartitionByRange(get_shuffle_partitions(df), *group_cols, *order_cols)
        .withColumn("block", spark_partition_id())
    )
    block_key = [*group_cols, "block"]
    last_value = max_by(value, when(value.isNotNull(), struct(*order_cols)))
    carried_forward = (
        blocks.groupBy(*block_key)
        .agg(last_value.alias("ends_on"))
        .select(
            *block_key,
            _previous_non_null(col("ends_on"), group_cols, ["block"]).alias("inherited")
        )
    )
    skewed = (
        blocks.withColumn(output_col, _previous_non_null(value, block_key, order_cols))
        .join(carried_forward, block_key)
        .withColumn(output_col, coalesce(output_col, "inherited"))
        .drop("block", "inherited")
    )
    return non_skewed.unionByName(skewed)


def _previous_non_null(
    value: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)
