"""Consecutive row numbers without a global window over the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from skyledger.storage.folders import materialize

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers as ``output_col``, in the current row order, sorted or not.

    Rows are materialized with their position in their partition, so a task retry cannot change it.
    Only one count per partition is shuffled and broadcast.
    """
    indexed = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    if len(indexed.inputFiles()) == 1:
        return indexed.withColumn(output_col, col(output_col) % 2**_ROW_BITS)
    partition_id = shiftright(output_col, _ROW_BITS)
    counts = indexed.groupBy(partition_id.alias("task")).count()
    rows_before = F.sum("count").over(Window.orderBy("task")) - col("count")
    offsets = counts.select(
        "task", (rows_before - shiftleft("task", _ROW_BITS)).alias("shift")
    )
    joined = indexed.join(broadcast(offsets), partition_id == offsets["task"])
    row_number = (col(output_col) + offsets["shift"]).alias(output_col)
    return joined.withColumn(output_col, row_number).drop(
        offsets["task"], offsets["shift"]
    )
