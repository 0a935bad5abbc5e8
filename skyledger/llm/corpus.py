"""Corpus table schemas and helpers for reading and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, min_by, struct, to_json, xxhash64

from skyledger.operators.skew import MAX_GROUP_ROWS, salted_join
from skyledger.storage.folders import materialize

# Numeric columns use the widest type, since Spark upcasts narrower types on read.
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}

# Word delimiters used by all operators: ASCII space, tab, LF, VT, FF and CR.
WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def row_hash() -> Column:
    """Return a non-null hash that distinguishes documents with a duplicate or null ``doc_id``."""
    return xxhash64("doc_id", "text").alias("row_hash")


def filter_by_keep_flag(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``flags``, preserving all columns.

    ``flags`` has one row per document, with its ``doc_id`` and ``row_hash``. Retained rows are
    deduplicated by id and text. Only the keys of rows to drop are joined, so Spark can broadcast
    them when there are few, which avoids shuffling the text.
    """
    join_key = struct("doc_id", "row_hash").alias("key")
    key_stats = flags.groupBy(join_key).agg(
        bool_or("kept").alias("kept"), count("*").alias("estimate")
    )
    affected_keys = materialize(key_stats.where("NOT kept OR estimate > 1"))
    hot_keys = affected_keys.where(col("estimate") > MAX_GROUP_ROWS)
    hot_keys = None if hot_keys.isEmpty() else hot_keys

    keyed_docs = docs.select(
        struct("doc_id", row_hash()).alias("key"), struct("*").alias("row")
    )
    result = salted_join(
        keyed_docs, affected_keys.select("key"), ["key"], "left_anti", hot_keys
    )
    duplicate_keys = affected_keys.where("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicates = salted_join(
            keyed_docs, duplicate_keys, ["key"], "left_semi", hot_keys
        ).groupBy("key")
        result = result.unionByName(
            duplicates.agg(min_by("row", to_json("row")).alias("row"))
        )
    return result.select("row.*")
