"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.sql import get_job_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row kept keep_id row_hash content length size source_size target copies ticket
    threshold origin score rejected fingerprint node shard slot place id hash col salt digest host
    path rule tokens times rank query_id floor piece_ids findings""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def table(spark, rows: list[tuple], schema: str, num_partitions: int = 3) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )
    return df.repartition(num_partitions)


def make_documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text and optional language and source."""
    return table(spark, rows, TABLE_SCHEMAS["documents"], num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.map": create_map(lit("k"), lit(1))})


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, blank and long texts, ties, duplicate rows and ids."""
    shared_text = random_text(1, 60)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\v\f", "en", "a"),
        (4, shared_text, "en", "a"),
        (4, shared_text, "en", "a"),
        (5, shared_text.replace(" ", "\n "), "de", "b"),
        (6, shared_text.upper(), None, "b"),
        (7, random_text(2, 40), "en", None),
        (7, random_text(3, 40), "fr", "c"),
        (None, random_text(4, 50), "en", "c"),
        (None, random_text(5, 50) + " " + shared_text, "en", "c"),
        (None, None, None, None),
        (-(2**63), "Größe\u00a0é 😀 \x00 \x1c \u2003 梦", "xx", "é"),
        (2**63 - 1, "one", "en", ""),
        (8, random_text(6, 60_000), "en", "long"),
        (9, "x" * 100_000, "en", "long"),
    ]


def read_input_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(data_dir: str, job: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(
                name
            )
        return connection.sql(get_job_sql(job)).to_arrow_table()
