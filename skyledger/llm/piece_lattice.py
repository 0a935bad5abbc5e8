"""Text segmentation into pieces using suffix-array matching.

The texts are concatenated and their suffixes sorted. Two binary searches per piece find all its
occurrences, which form the edges of a lattice. The edges are sorted by position and relaxed to find
the best path to each position (Viterbi). A unigram model weights each edge by its piece's score. A
BPE model allows an edge only if its piece would not merge with the previous one, so the only valid
path is the BPE segmentation.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import lengths_to_offsets, concat_ranges, to_bytes
from skyledger.llm.piece_model import PieceModel

# This byte never occurs in UTF-8, so no piece can match across it.
_SEPARATOR = 0xFF
_ID_BITS = 24
_CACHE_SLOTS = 2**20

# Below this many edges, a scalar loop is faster than vectorized relaxation.
_MIN_EDGES_PER_STEP = 48
_EDGES_PER_LIST = 2**16


class Lattice:
    """Segments batches of text with one model, caching BPE merge checks for pairs of pieces."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = np.full(_CACHE_SLOTS, -1)

    def segment(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the piece ids of each text, without normalizing it."""
        data, offsets = to_bytes(texts)
        lengths = np.diff(offsets)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        depth = concat_ranges(0, lengths + 1)
        last_piece = self._relax(*self._sort(*self._match(text), depth), len(text))

        on_path = np.zeros(len(text), bool)
        text_offsets = lengths_to_offsets(lengths + 1)
        pos = text_offsets[1:] - 1
        while len(pos := pos[depth[pos] > 0]):
            on_path[pos] = True
            pos = pos - self._model.lengths[last_piece[pos]]
        ids = last_piece[on_path].astype(np.int32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(on_path)[text_offsets], ids
        )

    def _match(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and piece id of every match."""
        model = self._model
        prefix_dtype = self._model.lower_bounds.dtype
        # Searches never read past the longest piece, so sort suffixes only up to that length.
        padded = np.pad(text, (0, prefix_dtype.itemsize))
        suffixes = np.ndarray(len(text), prefix_dtype, padded, strides=(1,)).copy()
        suffix_array = np.argsort(suffixes, kind="stable")
        first = np.searchsorted(suffixes, model.lower_bounds, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, model.upper_bounds, "right", suffix_array) - first
        )
        starts = suffix_array[concat_ranges(first, counts)]
        pieces = np.repeat(model.sought, counts)

        is_unknown = text != _SEPARATOR
        is_character = model.is_character[pieces]
        is_unknown[
            concat_ranges(starts[is_character], model.lengths[pieces[is_character]])
        ] = False
        ends = np.concatenate(
            [starts + model.lengths[pieces], np.flatnonzero(is_unknown) + 1]
        )
        return ends, np.concatenate([pieces, model.fallback[text[is_unknown]]])

    @staticmethod
    def _sort(
        ends: np.ndarray, pieces: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort edges by depth (end offset within their text) and count the edges at each depth."""
        positions = np.argsort(depth, kind="stable")
        rank = np.empty_like(positions)
        rank[positions] = np.arange(len(positions))
        edges = np.sort(rank[ends] << _ID_BITS | pieces)
        return (
            positions[edges >> _ID_BITS],
            edges & (2**_ID_BITS - 1),
            np.bincount(depth[ends]),
        )

    def _relax(
        self,
        ends: np.ndarray,
        pieces: np.ndarray,
        edges_per_depth: np.ndarray,
        num_positions: int,
    ) -> np.ndarray:
        """Return the last piece on the best path to each position, vectorized across texts."""
        best_score = np.zeros(num_positions)
        best_score[ends] = -np.inf
        last_piece = np.full(num_positions, self._model.unknown_id)
        starts = ends - self._model.lengths[pieces]
        dense_depths = (
            np.flatnonzero(edges_per_depth >= _MIN_EDGES_PER_STEP).max(initial=-1) + 1
        )
        edge_offsets = lengths_to_offsets(edges_per_depth[:dense_depths])
        for first, stop in pairwise(edge_offsets):
            start = starts[first:stop]
            end = ends[first:stop]
            piece = pieces[first:stop]
            score = best_score[start] + self._weights(last_piece[start], piece)
            np.maximum.at(best_score, end, score)
            is_best = score == best_score[end]
            last_piece[end[is_best]] = piece[is_best]

        weight_cache = {}
        for first in range(edge_offsets[-1], len(ends), _EDGES_PER_LIST):
            edges = (
                column[first : first + _EDGES_PER_LIST]
                for column in (starts, ends, pieces)
            )
            for start, end, piece in zip(*map(np.ndarray.tolist, edges)):
                if (pair := (last_piece.item(start), piece)) not in weight_cache:
                    weight_cache[pair] = self._weights(*np.array(pair)[:, None]).item()
                if (
                    score := best_score.item(start) + weight_cache[pair]
                ) >= best_score.item(end):
                    best_score[end], last_piece[end] = score, piece
        return last_piece

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._model.merges is None:
            return self._model.scores[pieces]
        # Each cache entry packs the pair's key in the high bits and the result in the lowest bit.
        keys = prev_pieces << _ID_BITS | pieces
        entries = self._memo[_hash_to_slots(keys)]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            packed = new_keys << 1 | self._model.merges.stay_apart(
                *np.divmod(new_keys, 2**_ID_BITS)
            )
            self._memo[_hash_to_slots(new_keys)], entries[misses] = (
                packed,
                packed[inverse],
            )
        return np.where(entries & 1, 0.0, -np.inf)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x2545F4914F6CDD1D >> 40) & (_CACHE_SLOTS - 1)
