"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a sample hash of its id and text (the ``ticket`` column). To reach a source's
target, all its documents are repeated a whole number of times, plus once more for those whose hash
is below a threshold. The threshold comes from a histogram of word counts by hash. Only the boundary
bucket is refined, which avoids sorting the documents. Samples are nested: a larger budget selects
a superset of what a smaller one selects.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.corpus import WHITESPACE
from skyledger.operators.numbering import with_row_numbers
from skyledger.operators.skew import skew_aware_join
from skyledger.storage.folders import discard, materialize, short_lived_scratch

MAX_BROADCAST_SOURCES = 100_000

_SAMPLE_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = map_from_arrays(
            lit(list(weights)), lit(list(map(float, weights.values())))
        )
        return sources.withColumn(
            "weight", coalesce(lookup[col("source")], lit(default))
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_numbers(sources.orderBy(asc_nulls_last("source")), "rank")
        weight = lit(list(map(float, pattern)))[col("rank") % len(pattern)]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget`` times the corpus word count is split by source ``weights``.

    Each target is capped at ``max_repeats`` times the source's word count, and the excess is
    redistributed to the other sources. A source's sampled word count is within half a document of
    its target.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError("budget must not be negative, and max_repeats at least 1")


def compute_sample_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document is sampled. ``docs`` must also have a ``source`` column.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target`` and ``copies``. The result is deterministic regardless of partitioning.

    Null is treated as a regular source. Null or blank text has size 0, and sources with no words or
    no positive weight are not sampled. Ids may be null. Rows with the same id and text get the same
    count, as if they were one long document. Other columns are ignored, and an empty input returns
    an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    counts = _with_sample_counts(doc_sizes, _build_sampling_plan(doc_sizes, config))
    return counts.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document by its count from ``compute_sample_counts``, preserving all columns."""
    rows = docs.select(
        _source_join_key(), _sample_hash(config), struct("*").alias("row")
    )
    sampled = _with_sample_counts(
        rows, _build_sampling_plan(_compute_doc_sizes(docs, config), config)
    ).where("copies > 0")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _sample_hash(config: MixConfig) -> Column:
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text")
    return shiftrightunsigned(doc_hash, 64 - _SAMPLE_HASH_BITS).alias("ticket")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(f"[^{WHITESPACE}]+"))
    size = word_count.cast("long").alias("size")
    return materialize(
        docs.select("doc_id", _source_join_key(), _sample_hash(config), size)
    )


def _with_sample_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = (col("ticket") < col("threshold")).cast("int")
    return _join_on_source(rows, plan).withColumn(
        "copies", col("whole_copies") + extra_copy
    )


def _join_on_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    if per_source.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(per_source), "origin")
    return skew_aware_join(rows, per_source, ["origin"])


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full copies and hash threshold."""
    totals = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    with short_lived_scratch() as materialize_result:
        sources = materialize_result(config.weights(totals))
    rounded_target = F.round("target").cast("long")
    targets = sources.select(
        _source_join_key(),
        "source_size",
        _target_word_count(sources, config).alias("target"),
    )
    targets = targets.withColumn("wanted", rounded_target).withColumns(
        {
            "whole_copies": expr("int(wanted div greatest(source_size, 1))"),
            "missing": expr("wanted % greatest(source_size, 1)"),
        }
    )
    boundaries = _find_hash_cutoffs(
        doc_sizes, targets.where("missing > 0").select("origin", "missing")
    )
    # Include the boundary hash if that brings the word count closer to the target.
    threshold = col("first") + (2 * col("missing") >= col("words")).cast("long")
    thresholds = boundaries.select("origin", threshold.alias("threshold"))
    plan = materialize(
        targets.join(thresholds, "origin", "left").fillna(0, "threshold")
    )
    discard(sources, boundaries)
    return plan


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Compute targets by raising words per unit weight until uncapped sources fill the budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = when(weight > 0, config.max_repeats * col("source_size")).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_budget, uncapped_weight = sources.agg(
            config.budget * F.sum("source_size")
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return least(max_words.cast("double"), words_per_weight * weight)
        words_per_weight = remaining_budget / uncapped_weight


def _find_hash_cutoffs(doc_sizes: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Find each source's ``first`` hash at which the cumulative word count exceeds its shortfall.

    Also returns the word count at that hash (``words``) and the shortfall that remains after
    including all lower hashes (``missing``).
    """
    candidates = doc_sizes.where("size > 0")
    intermediates = []
    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BITS_PER_HISTOGRAM)):
        histogram = candidates.groupBy(
            "origin", shiftright("ticket", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("ticket").alias("first"),
            F.max("ticket").alias("last"),
        )
        words_before = F.sum("words").over(
            Window.partitionBy("origin").orderBy("bucket")
        ) - col("words")
        buckets = histogram.join(shortfalls, "origin").withColumn(
            "missing", col("missing") - words_before
        )
        boundaries = materialize(buckets.where("0 <= missing AND missing < words"))
        if boundaries.where("first < last").isEmpty():
            break
        boundary_docs = _join_on_source(candidates, boundaries).where(
            "ticket BETWEEN first AND last"
        )
        candidates = materialize(boundary_docs.select("origin", "ticket", "size"))
        shortfalls = boundaries.select("origin", "missing")
        intermediates += [boundaries, candidates]
    discard(*intermediates)
    return boundaries
