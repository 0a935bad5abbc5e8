"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled splitter keys. Spark's external sort makes
duplicates adjacent, and each text is compared in full with the previous one. Equality is never
determined by a hash alone.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from skyledger.llm.batches import Columns, map_batches
from skyledger.llm.corpus import WHITESPACE, filter_by_keep_flag, row_hash
from skyledger.storage.folders import materialize

# A splitter key is a text prefix of this length plus a full-text hash to break ties. Spark collects
# the sampled keys on the driver, where full texts could exhaust memory.
_SPLITTER_BYTES = 32

_RUN_SCHEMA = """doc_id long, row_hash long, content_sha256 string, place long, run long, keep_id long,
    group_size long, at_border boolean, border_content binary"""


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def find_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Group documents with identical ``content``, which defaults to the text without whitespace.

    Each group keeps the longest original text, breaking ties by smallest id. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``content_sha256`` and
    ``row_hash``.

    Null text is treated as empty, and null ids sort last. Identical rows all count towards the
    group size, but only one is kept. Texts are compared in full regardless of length. Other columns
    are ignored, and empty input produces an empty result.
    """
    content = remove_whitespace(col("text")) if content is None else content
    runs = materialize(
        map_batches(_sort_by_content(docs, content), _find_runs, _RUN_SCHEMA)
    )
    complete_groups = runs.where("NOT at_border")
    groups = complete_groups.unionByName(_merge_split_runs(runs.where("at_border")))
    keep_flag = (col("place") == col("run")).alias("kept")
    return groups.select(
        "doc_id", "keep_id", "group_size", keep_flag, "content_sha256", "row_hash"
    )


def drop_copies(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_exact_duplicates`` group, keeping all columns."""
    return filter_by_keep_flag(docs, find_exact_duplicates(docs, content))


def _sort_by_content(docs: DataFrame, content: Column) -> DataFrame:
    """Sort rows globally so that duplicates are adjacent and the row to keep comes first."""
    df = docs.select(
        "doc_id",
        row_hash(),
        coalesce(content, lit("")).cast("binary").alias("content"),
        coalesce(length("text"), lit(0)).alias("length"),
        spark_partition_id().alias("reader"),
    )
    prefix = substring("content", 1, _SPLITTER_BYTES)
    content_hash = xxhash64("content")
    df = df.withColumn("splitter", concat(prefix, unhex(F.hex(content_hash))))
    # Partition on the tiebreakers too, so a very large duplicate group is spread across tasks.
    tiebreakers = [desc("length"), asc_nulls_last("doc_id"), "row_hash", "reader"]
    partitioned = df.repartitionByRange("splitter", *tiebreakers)
    return partitioned.sortWithinPartitions("splitter", "content", *tiebreakers).select(
        "doc_id",
        "row_hash",
        "splitter",
        "content",
        sha2("content", 256).alias("content_sha256"),
        monotonically_increasing_id().alias("place"),
    )


def _find_runs(batch: pa.RecordBatch) -> Columns:
    """Split a sorted batch into runs of equal content, each keyed by its first row's ``place``."""
    content = batch["content"]
    splitter = batch["splitter"]
    is_run_start = np.append(True, np.asarray(pc.not_equal(content[1:], content[:-1])))
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=batch.num_rows)
    start_indexes = np.repeat(run_starts, run_lengths)
    at_boundary = np.asarray(pc.is_in(splitter, splitter.take([0, batch.num_rows - 1])))
    return {
        name: batch[name] for name in ("doc_id", "row_hash", "content_sha256", "place")
    } | {
        "run": batch["place"].take(start_indexes),
        "keep_id": batch["doc_id"].take(start_indexes),
        "group_size": np.repeat(run_lengths, run_lengths),
        "at_border": at_boundary,
        "border_content": content.take(
            pa.array(start_indexes, mask=~(is_run_start & at_boundary))
        ),
    }


def _merge_split_runs(df: DataFrame) -> DataFrame:
    """Merge runs split across batch or partition boundaries, again comparing full content.

    Each run is represented by one row and is no larger than a batch, so the keys are not skewed.
    """
    first_rows = df.where("place = run")
    groups = first_rows.groupBy("content_sha256", "border_content").agg(
        struct(
            F.min("run").alias("run"),
            min_by("keep_id", "run").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        ).alias("united")
    )
    groups_by_run = first_rows.select("content_sha256", "run").join(
        groups, "content_sha256"
    )
    df = df.join(groups_by_run.select("run", "united"), "run")
    return (
        df.drop("run", "keep_id", "group_size").select("*", "united.*").drop("united")
    )
