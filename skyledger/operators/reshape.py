"""DataFrame reshaping helpers shared by several reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

COPIES_PER_CHUNK = 10_000


def labelled_struct_array(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per entry of ``rows``, storing its key in ``label_col``.

    Pass the result to ``inline`` to unpivot measures computed in a single pass into rows.
    """
    structs = [
        struct(
            lit(key).alias(label_col),
            *(value.alias(name) for name, value in row.items()),
        )
        for key, row in rows.items()
    ]
    return array(*structs)


def fill_missing_column_counts(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a report row for each ``column_name`` in ``columns``, filling missing counts with 0."""
    spark = report.sparkSession
    expected = spark.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return expected.join(report, "column_name", "left").fillna(0)


def merge_counts_by_key(key: str, *count_dfs: DataFrame) -> DataFrame:
    """Sum count columns across DataFrames by ``key``, keeping null keys. Missing counts are 0."""
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in combined.drop(key).columns
    ]
    return combined.groupBy(key).agg(*totals)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks first, so no single task writes every copy of a row.
    """
    to_repeat = df.where(col(count_col) > 0)
    remaining = sequence(col(count_col), lit(1), lit(-COPIES_PER_CHUNK))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = to_repeat.withColumn(count_col, explode(remaining)).repartition(
        num_partitions, *df.columns
    )
    copy_indices = sequence(lit(1), least(col(count_col), lit(COPIES_PER_CHUNK)))
    return chunks.withColumn(count_col, explode(copy_indices)).drop(count_col)
