"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints within the Hamming radius differ in at most ``radius`` bit fields, so bucketing by
every combination of all but ``radius`` fields puts each such pair in at least one common bucket.
Buckets are compared using bit slicing, and the matches are merged into connected components. No
pair within the radius is missed.
"""

from functools import partial
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from skyledger.llm.batches import (
    Columns,
    Words,
    map_batches,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from skyledger.llm.bit_slices import find_hamming_pairs
from skyledger.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    to_star_edges,
    union_sets,
)
from skyledger.llm.corpus import filter_by_keep_flag, row_hash
from skyledger.operators.skew import skew_aware_join
from skyledger.storage.folders import discard, materialize

SHINGLE_SEED = 42

# Bit fields are added until the expected bucket size for random fingerprints is at most this.
_TARGET_BUCKET_SIZE = 512
_SHINGLES_PER_CHUNK = 2**16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and ``fingerprint`` (a signed long) for every input row.

    A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates. Shingles
    are word n-grams, ASCII-lowercased and joined by single spaces. A text with fewer than
    ``shingle_words`` words is one shingle, and a null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    texts = docs.select("doc_id", row_hash(), "text")
    return map_batches(
        texts, fingerprint_fn, "doc_id long, row_hash long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster documents transitively linked by fingerprints within Hamming distance ``radius``.

    Returns the columns of ``compute_fingerprints``, ``component_id`` (the cluster's smallest id)
    and ``kept`` (whether this is the document with that id).

    Null and blank texts match through fingerprint 0. Null ids sort last, so ``component_id`` is
    null only if all ids in the cluster are. Duplicate rows get identical results. Texts are never
    truncated. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "row_hash")
    agg_exprs = [F.min(sort_key).alias("first"), F.count("*").alias("rows")]
    distinct_df = materialize(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
    roots = fingerprint_components(distinct_df, radius)

    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    clusters = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    duplicates = skew_aware_join(members, clusters.where("size > 1"), ["root"])
    leaders = materialize(duplicates.select("fingerprint", "leader"))
    discard(distinct_df, roots, members)

    leader = coalesce("leader", sort_key)
    return skew_aware_join(fingerprints, leaders, ["fingerprint"], "left").select(
        *fingerprints.columns,
        leader["doc_id"].alias("component_id"),
        (leader == sort_key).alias("kept")
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the smallest-id row of each ``find_near_duplicates`` cluster, with all its columns."""
    return filter_by_keep_flag(docs, find_near_duplicates(docs, shingle_words, radius))


def fingerprint_components(
    distinct_df: DataFrame, radius: int, part_size: int = 4096
) -> DataFrame:
    """Return the ``connected_components`` of materialized rows with unique ``fingerprint`` values.

    Buckets larger than ``part_size`` are split into parts of that size. Each pair of parts forms a
    tile, and tiles are distributed across executors. Tasks emit spanning star edges, not all pairs.
    """
    if not 0 <= radius <= 16:
        raise ValueError("radius must be between 0 and 16")
    masks = lit(bucket_masks(distinct_df.count(), radius)).cast("array<long>")
    keyed = distinct_df.select("fingerprint", explode(masks).alias("mask"))
    keyed = keyed.withColumn("bucket", expr("fingerprint & mask"))
    part_counts = keyed.groupBy("mask", "bucket").agg(
        ceil(F.count("*") / part_size).alias("parts")
    )
    skewed_buckets = materialize(part_counts.where("parts > 1"))
    tiled = (
        keyed.withColumn("tile", lit(0))
        if skewed_buckets.isEmpty()
        else _replicate_to_tiles(keyed, skewed_buckets)
    )

    tiles = tiled.groupBy("mask", "bucket", "tile").agg(
        collect_list("fingerprint").alias("all")
    )
    tiles = tiles.where(size("all") > 1).select("all")
    roots = connected_components(
        map_batches(
            tiles, partial(_link_near_duplicates, radius=radius), STAR_EDGE_SCHEMA
        )
    )
    discard(skewed_buckets)
    return roots


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within the radius match under at least one."""
    num_fields = next(
        n
        for n in count(radius + 1)
        if num_fingerprints <= _TARGET_BUCKET_SIZE * 2 ** (64 * (n - radius) // n)
    )
    boundaries = [64 * field // num_fields for field in range(num_fields + 1)]
    field_masks = [2**stop - 2**start for start, stop in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(field_masks, num_fields - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _replicate_to_tiles(keyed: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its part of the bucket."""
    df = skew_aware_join(keyed, skewed_buckets, ["mask", "bucket"], "left").fillna(
        1, "parts"
    )
    df = df.withColumn("part", pmod(xxhash64("fingerprint"), col("parts")))
    df = df.withColumn("other", explode(expr("sequence(0, parts - 1)")))
    tile = expr("least(part, other) * parts + greatest(part, other)")
    return df.where("other <> part OR parts = 1").withColumn("tile", tile)


def _link_near_duplicates(batch: pa.RecordBatch, radius: int) -> Columns:
    values = batch["all"].flatten().to_numpy()
    roots = np.arange(len(values))
    for left, right in find_hamming_pairs(
        values, batch["all"].value_lengths().to_numpy(), radius
    ):
        roots = union_sets(roots, left, right)
    is_child = roots != np.arange(len(values))
    return to_star_edges(values[is_child], values[roots[is_child]])


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    row_ids = segment_ids(shingle_counts)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    # Join all words in the batch with spaces so that every shingle is a slice of one buffer.
    text = (
        Words(words.values, words.offsets[[0, -1]]).joined()[0].as_buffer().to_pybytes()
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)

    bit_counts = np.zeros((batch.num_rows, 64), np.int64)
    for i in range(0, len(row_ids), _SHINGLES_PER_CHUNK):
        rows = row_ids[i : i + _SHINGLES_PER_CHUNK]
        starts = shingle_starts[i : i + _SHINGLES_PER_CHUNK]
        stops = np.minimum(starts + shingle_words, words.offsets[rows + 1])
        spans = map(
            slice, byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist()
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(text.__getitem__, spans), repeat(SHINGLE_SEED)
        )
        bit_counts[rows[0] : rows[-1] + 1] += _count_bits(
            np.fromiter(hashes, "<u8"), rows - rows[0]
        )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {
        "doc_id": batch["doc_id"],
        "row_hash": batch["row_hash"],
        "fingerprint": majority_bits.view("<i8").ravel(),
    }


def _count_bits(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per row, using a histogram of each byte's values."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = 256 * row_ids
    histograms = (
        np.bincount(bin_offsets + byte, minlength=bin_offsets[-1] + 256).reshape(
            -1, 256
        )
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [counts.astype(np.float32) @ bits for counts in histograms]
    ).astype(np.int64)
