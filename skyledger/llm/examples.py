"""Build hashed, weighted training examples from labelled documents and aggregate over them.

Examples are randomly assigned to partitions of a few megabytes, each stored as one row. Training
can then scan them repeatedly without a shuffle and is independent of the input partitioning.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.batches import BATCH_BYTES, Columns, map_batches, lengths_to_offsets
from skyledger.llm.text_cnn import HashedTexts
from skyledger.operators.skew import skew_aware_join
from skyledger.session import default_settings
from skyledger.storage.folders import materialize, short_lived_scratch

PART_BYTES = BATCH_BYTES

# Per-example overhead, excluding the text.
_EXAMPLE_BYTES = 64
# Maximum size of the labelled-id bitmap, in longs. A denser bitmap only adds false positives.
_BITMAP_WORDS = 2**20
# Sum values as integer multiples of this unit so results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-26
# The Parquet writer would otherwise buffer hundreds of example partitions at once.
_ONE_RECORD_PER_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "1"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_HASHED_PARTITION_SCHEMA = """part int, words binary, buckets binary, counts array<long>, toxic array<int>,
    lang array<string>, least array<long>, greatest array<long>"""


@dataclass(frozen=True)
class ExamplePartition:
    """A partition of examples. ``half`` is each example's fold (0 or 1), shared by duplicates."""

    texts: HashedTexts
    toxic: np.ndarray
    weights: np.ndarray
    half: np.ndarray
    languages: pa.Array


def materialize_examples(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Materialize all distinct labelled documents as example partitions keyed by ``part``."""
    with short_lived_scratch() as checkpoint:
        valid_labels = labels.where(col("toxic").isin(0, 1))
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max("toxic").cast("int").alias("toxic")
            )
        )
        docs = docs.select("doc_id", coalesce("text", lit("")).alias("text"), "lang")
        sizes = docs.select(
            "doc_id", (octet_length("text") + _EXAMPLE_BYTES).alias("size")
        )
        num_docs, total_bytes = (
            sizes.join(doc_labels, "doc_id").agg(count("*"), F.sum("size")).first()
        )
        labelled_docs = _prefilter_by_id(docs, doc_labels, num_docs).join(
            doc_labels, "doc_id"
        )
        num_parts = (total_bytes or 0) // PART_BYTES + 1
        part_id = pmod(xxhash64(lit(seed), "doc_id", "text"), num_parts).cast("int")
        partitioned = (
            labelled_docs.withColumn("part", part_id)
            .repartitionById(num_parts, "part")
            .distinct()
        )
        with default_settings(
            docs.sparkSession, _ONE_RECORD_PER_FILE_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            parts = materialize(
                partitioned.groupBy("part").applyInArrow(
                    _serialize_partition, _HASHED_PARTITION_SCHEMA
                )
            )
            return checkpoint(parts.join(_count_near_duplicates(parts), "part"))


@contextmanager
def add_up(
    parts: DataFrame,
    measure: Callable[[ExamplePartition], Columns],
    keys: dict[str, str],
    amounts: Sequence[str],
    means: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Apply ``measure`` to each partition and sum its ``amounts`` columns, grouped by ``keys``.

    Columns in ``means`` are instead averaged over their non-zero values.

    ``keys`` maps the grouping columns to their types. Consume the result inside the ``with`` block:
    ``measure`` may capture entire neural networks, so its broadcast is destroyed on exit.
    """
    spark = parts.sparkSession
    # Unlike the default broadcast pickler, cloudpickle includes this package's code.
    measure_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(measure))

    def to_fixed_point(columns: Columns) -> pa.RecordBatch:
        scaled = {
            n: np.rint(columns[n] / _FIXED_POINT_UNIT).astype(np.int64)
            for n in (*amounts, *means)
        }
        masked = {
            name: pa.array(scaled[name], mask=columns[name] == 0) for name in means
        }
        return pa.record_batch({**columns, **scaled, **masked})

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        results = map(
            cloudpickle.loads(measure_broadcast.value), _deserialize_partitions(batch)
        )
        combined = pa.concat_batches(list(map(to_fixed_point, results)))
        return dict(zip(combined.column_names, combined.columns))

    col_types = keys | dict.fromkeys((*amounts, *means), "long")
    sums = [(F.sum(name) * _FIXED_POINT_UNIT).alias(name) for name in amounts]
    averages = [
        coalesce(avg(name) * _FIXED_POINT_UNIT, lit(0.0)).alias(name) for name in means
    ]
    try:
        metrics = map_batches(
            parts, compute_metrics, ", ".join(map(" ".join, col_types.items()))
        )
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield metrics.groupBy(*keys).agg(*sums, *averages)
    finally:
        measure_broadcast.destroy()


def sum_vectors(
    parts: DataFrame,
    measure: Callable[[ExamplePartition], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``measure`` over all partitions. Each result has this ``shape``, one vector per row."""
    col_names = [f"amount_{i}" for i in range(shape[0])]

    def measure_sparse(part: ExamplePartition) -> Columns:
        vectors = measure(part)
        indexes = np.flatnonzero(vectors.any(axis=0))
        return {
            "place": indexes.astype(np.int32),
            **dict(zip(col_names, vectors[:, indexes])),
        }

    with add_up(parts, measure_sparse, {"place": "int"}, col_names) as aggregated:
        table = aggregated.toArrow()
    sums = np.zeros(shape)
    sums[:, table["place"].to_numpy()] = [table[name].to_numpy() for name in col_names]
    return sums


def _prefilter_by_id(docs: DataFrame, labels: DataFrame, num_ids: int) -> DataFrame:
    """Return all documents whose id is in ``labels``, plus a few false positives.

    A bitmap of hashed ids, sized for about ``num_ids`` entries, drops most unlabelled documents
    before the exact join shuffles them.
    """
    id_hash = xxhash64(col("doc_id").cast(docs.schema["doc_id"].dataType))
    word_index = pmod(
        shiftright(id_hash, 6), min(num_ids // 4 + 1, _BITMAP_WORDS)
    ).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, 64).cast("int")
    )
    bitmap = labels.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = docs.select("*", word_index).join(broadcast(bitmap), "word")
    return joined.where(bit_mask.bitwiseAND(col("bits")) != 0).select(docs.columns)


def _serialize_partition(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "text", "lang")])
    texts = HashedTexts.of(rows["text"].combine_chunks())
    min_hashes, max_hashes = map(pa.array, _min_max_hashes(texts))
    list_columns = {
        "counts": pa.array(texts.counts),
        "toxic": rows["toxic"].combine_chunks(),
        "lang": rows["lang"].combine_chunks(),
        "least": min_hashes,
        "greatest": max_hashes,
    }
    return pa.table(
        {
            "part": rows["part"][:1],
            "words": [texts.words.tobytes()],
            "buckets": [texts.buckets.tobytes()],
            **{
                name: pa.ListArray.from_arrays([0, len(rows)], values)
                for name, values in list_columns.items()
            },
        }
    )


def _deserialize_partitions(batch: pa.RecordBatch) -> Iterator[ExamplePartition]:
    for row in batch.to_struct_array():
        counts, toxic, duplicate_counts, min_hashes = (
            row[name].values.to_numpy()
            for name in ("counts", "toxic", "copies", "least")
        )
        words = np.frombuffer(row["words"].as_py(), np.int32)
        buckets = np.frombuffer(row["buckets"].as_py(), np.uint32).reshape(-1, 2)
        texts = HashedTexts(words, counts, buckets)
        yield ExamplePartition(
            texts, toxic, 1 / duplicate_counts, min_hashes % 2, row["lang"].values
        )


def _min_max_hashes(texts: HashedTexts) -> np.ndarray:
    """Return each text's min and max trigram hash, with wraparound. Blank texts get zero."""
    non_empty = np.flatnonzero(texts.counts)
    starts = lengths_to_offsets(texts.counts)[non_empty]
    prev_indexes = np.arange(len(texts.words)) - 1
    prev_indexes[starts] += texts.counts[non_empty]
    word_hashes = texts.buckets[texts.words, 0].astype(np.int64)
    trigrams, sketches = np.zeros_like(word_hashes), np.zeros(
        (2, len(texts.counts)), np.int64
    )
    for _ in range(3):
        trigrams = (trigrams[prev_indexes] + word_hashes) * 0x5851F42D4C957F2D
    sketches[:, non_empty] = [
        op.reduceat(trigrams, starts) for op in (np.minimum, np.maximum)
    ]
    return sketches


def _count_near_duplicates(parts: DataFrame) -> DataFrame:
    """Count each example's near-duplicates across all partitions, as one array per partition.

    Near-duplicates have the same min or max trigram hash and share the weight of one example. At
    full weight, many near-duplicates of one toxic text would make all its rare words appear toxic.
    """
    sketches = parts.select("part", posexplode(arrays_zip("least", "greatest")))
    with_counts = sketches = sketches.select("part", "pos", "col.*")
    for hash_col in ("least", "greatest"):
        hash_counts = (
            sketches.groupBy(hash_col)
            .count()
            .where("count > 1")
            .toDF(hash_col, f"same_{hash_col}")
        )
        with_counts = skew_aware_join(with_counts, hash_counts, [hash_col], "left")
    duplicate_count = greatest("same_least", "same_greatest", lit(1)).alias("copies")
    ordered_counts = sort_array(collect_list(struct("pos", duplicate_count)))
    return with_counts.groupBy("part").agg(ordered_counts["copies"].alias("copies"))
