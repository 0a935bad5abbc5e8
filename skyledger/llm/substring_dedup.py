"""Substring deduplication: remove all repeated passages, found using difference-cover anchors.

A difference cover modulo a period is a set of residues that any two positions both fall into after
a common shift of less than the period. So if a window occurs twice, both occurrences contain the
same *anchor*: a shorter word n-gram that starts at a cover position. Only anchors, under a quarter
of all positions, are shuffled for the full corpus. Each duplicated anchor is then extended to the
windows that contain it, and those are compared.

Both comparisons count by hash and return only *unique* positions. Spark aggregates the counts
map-side, so a passage in a third of all documents costs one row per task, and no pairs are formed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    struct,
)

from skyledger.llm.batches import (
    Columns,
    Words,
    map_batches,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from skyledger.llm.corpus import row_hash
from skyledger.operators.skew import find_skewed_keys, salted_join
from skyledger.session import default_settings
from skyledger.storage.folders import materialize

# Perfect difference sets keyed by period (Singer, 1938), which are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Odd multipliers of the two polynomial hashes modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_DOC_KEY = ["id", "row_hash"]
_POSITION_SCHEMA = "id long, row_hash long, position int"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including overlapping ones within a document, and all are detected
    on the original input. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text`` (the remaining words joined by single spaces). Windows are compared by a
    96-bit hash: among 10**13 windows, the probability of any collision is below 0.1%.

    Null text has no words, and no words are removed from texts shorter than the window. Duplicate
    rows count as separate occurrences; ids may be null or duplicated. Texts are never truncated.
    Other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    search = _DuplicateSearch(window)
    id_col = coalesce("doc_id", lit(0)).cast("long").alias("id")
    texts = docs.select(id_col, row_hash(), "doc_id", "text")
    # Check the ids first: they are cheap to scan, and a heavily duplicated row implies a skewed id.
    skewed_keys = (
        None
        if find_skewed_keys(docs, ["doc_id"]) is None
        else find_skewed_keys(texts, _DOC_KEY)
    )

    anchors = map_batches(texts, search.hash_anchors, f"{_POSITION_SCHEMA}, hash long")
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        unique_anchors = materialize(
            _build_unique_bitmaps(anchors, ["hash"], "lone_anchors")
        )
    texts = _with_bitmaps(texts, unique_anchors, skewed_keys)

    windows = map_batches(
        texts, search.hash_extensions, f"{_POSITION_SCHEMA}, hash long, more_hash int"
    )
    unique_windows = _build_unique_bitmaps(
        windows, ["hash", "more_hash"], "lone_windows"
    )
    texts = _with_bitmaps(texts, unique_windows, skewed_keys)
    output_schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_batches(texts, search.cut, output_schema)


def _build_unique_bitmaps(
    ngrams: DataFrame, hash_cols: list[str], bitmap_col: str
) -> DataFrame:
    """Build a per-document bitmap of the positions whose hash is globally unique."""
    # XOR of a single value is that value, and only single-row groups pass the filter.
    position_aggs = [
        bit_xor(column).alias(column) for column in (*_DOC_KEY, "position")
    ]
    unique = (
        ngrams.groupBy(*hash_cols)
        .agg(count("*").alias("times"), *position_aggs)
        .where("times = 1")
    )
    bits = bit_or(expr("shiftleft(1L, position % 64)")).alias("bits")
    block = shiftright("position", 6).alias("block")
    blocks = unique.repartition(*_DOC_KEY).groupBy(*_DOC_KEY, block).agg(bits)
    return blocks.groupBy(*_DOC_KEY).agg(
        collect_list(struct("block", "bits")).alias(bitmap_col)
    )


def _with_bitmaps(
    texts: DataFrame, bitmaps: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    # Replace nulls with empty arrays: Spark takes quadratic time to batch consecutive null arrays.
    bitmap_col = bitmaps.columns[-1]
    joined = salted_join(texts, bitmaps, _DOC_KEY, "left", skewed_keys)
    return joined.withColumn(bitmap_col, coalesce(bitmap_col, array()))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Batch functions for the three passes over the texts. Masks have one entry per word."""

    window: int

    @property
    def period(self) -> int:
        """Longest period that keeps anchors at least a third of the window, to limit chance matches."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def anchor_length(self) -> int:
        return self.window - self.period + 1

    def hash_anchors(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        starts = np.flatnonzero(self._anchors(words))
        [hashes] = _hash_ngrams(words, starts, self.anchor_length, lanes=1)
        return _position_columns(batch, words, starts) | {"hash": hashes}

    def hash_extensions(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        starts = np.flatnonzero(self._extensions(batch, words))
        hashes, extra_hashes = _hash_ngrams(words, starts, self.window, lanes=2)
        return _position_columns(batch, words, starts) | {
            "hash": hashes,
            "more_hash": extra_hashes >> 32,
        }

    def cut(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        is_duplicate = self._extensions(batch, words) & ~_unpack_bitmaps(
            batch["lone_windows"], words
        )
        remove_mask = _any_in_window(is_duplicate[::-1], self.window)[::-1]
        kept_words = words.where(~remove_mask)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - kept_words.counts,
            "kept_text": kept_words.joined(),
        }

    def _anchors(self, words: Words) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        min_length_mask = np.repeat(words.counts >= self.window, words.counts)
        cover_mask = in_cover[concat_ranges(0, words.counts) % self.period]
        return (
            cover_mask & min_length_mask & _valid_start_mask(words, self.anchor_length)
        )

    def _extensions(self, batch: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the start positions of windows that contain a duplicated anchor."""
        is_duplicate = self._anchors(words) & ~_unpack_bitmaps(
            batch["lone_anchors"], words
        )
        return _any_in_window(is_duplicate, self.period) & _valid_start_mask(
            words, self.window
        )


def _valid_start_mask(words: Words, length: int) -> np.ndarray:
    """Return a mask of the start positions where ``length`` words fit within the same text."""
    valid_counts = np.maximum(words.counts - length + 1, 0)
    run_lengths = np.column_stack([valid_counts, words.counts - valid_counts]).ravel()
    return np.repeat(np.tile([True, False], len(valid_counts)), run_lengths)


def _any_in_window(mask: np.ndarray, length: int) -> np.ndarray:
    """Return, for each position, whether any of the ``length`` entries starting there is set."""
    prefix_sums = lengths_to_offsets(np.append(mask, np.zeros(length - 1, bool)))
    return prefix_sums[length:] > prefix_sums[: len(mask)]


def _hash_ngrams(
    words: Words, starts: np.ndarray, length: int, lanes: int
) -> list[np.ndarray]:
    """Compute independent polynomial hashes of the n-grams at ``starts`` using prefix sums."""
    encoded = pc.dictionary_encode(words.values)
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocab)), "<u8"
    ).reshape(-1, 2)
    hashes = []
    for lane, base in enumerate(_HASH_BASES[:lanes]):
        powers = np.cumprod(np.full(len(encoded), base, np.uint64))
        prefix_sums = np.zeros(len(encoded) + 1, np.uint64)
        np.cumsum(
            digests[:, lane][encoded.indices.to_numpy()] * powers, out=prefix_sums[1:]
        )
        # Make hashes position-independent: shift each n-gram to the batch end, then back to 0.
        scale = powers[::-1][starts] * np.uint64(pow(base, -len(encoded), 2**64))
        hashes.append(
            ((prefix_sums[starts + length] - prefix_sums[starts]) * scale).view(
                np.int64
            )
        )
    return hashes


def _position_columns(batch: pa.RecordBatch, words: Words, starts: np.ndarray) -> dict:
    row_ids = segment_ids(words.counts)[starts]
    return {name: batch[name].take(row_ids) for name in _DOC_KEY} | {
        "position": starts - words.offsets[row_ids]
    }


def _unpack_bitmaps(bitmaps: pa.ListArray, words: Words) -> np.ndarray:
    """Decode the per-document bitmaps from ``_build_unique_bitmaps`` into a per-word mask."""
    blocks = bitmaps.flatten()
    row_ids = segment_ids(bitmaps.value_lengths().to_numpy())
    block_starts = words.offsets[row_ids] + 64 * blocks.field("block").to_numpy()
    bits = blocks.field("bits").to_numpy().view(np.uint8)
    set_bits = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
    mask = np.zeros(len(words.values), bool)
    mask[block_starts[set_bits >> 6] + (set_bits & 63)] = True
    return mask
