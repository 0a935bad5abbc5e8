"""Test helpers for running reference SQL on a data directory and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import raise_error, spark_partition_id, when

from skyledger.schemas import TABLE_SCHEMAS


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            # Load via Arrow because DuckDB would rely on Parquet statistics, which exclude NaN.
            arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
            connection.from_arrow(arrow_table).create(table)
        return connection.sql(query).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, including duplicates. Floats use a tolerance and NaN equals NaN."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_subset(subset, superset) -> None:
    """Assert that every row in ``subset`` occurs at least as many times in ``superset``."""

    def count_rows(rows) -> Counter:
        return Counter(
            tuple(v if v == v else "NaN" for v in row) for row in to_tuples(rows)
        )

    assert not count_rows(subset) - count_rows(superset)


def list_parquet_files(directory) -> set[str]:
    """Recursively list Parquet part files as paths relative to ``directory``."""
    return {
        str(file.relative_to(directory))
        for file in Path(directory).rglob("part-*.parquet")
    }


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return the same rows, but fail any task that processes a row matching ``condition``."""
    # Referencing the partition ID stops Spark from evaluating the condition at planning time.
    runtime_guard = spark_partition_id() >= 0
    failure = when(runtime_guard & condition, raise_error("made-up failure"))
    return df.repartition(2).where(failure.otherwise(True))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    row = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for value in row
    ]
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]
