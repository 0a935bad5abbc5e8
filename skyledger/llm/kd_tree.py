"""KD-tree for maximum inner product search over one shard's integer vectors."""

import io
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import concat_ranges

# Sentinel lower than any valid score.
NO_SCORE = -(2**63) + 1


class Hits(NamedTuple):
    """Parallel arrays of query index, candidate score and candidate id."""

    query: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray


class KdTree(NamedTuple):
    """Array-backed KD-tree in which node i has children 2i + 1 and 2i + 2.

    The tight bounding box of node i spans ``low[i]`` to ``high[i]``. Every split is at the median,
    so the leaves hold consecutive, evenly sized slices of ``points``.
    """

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Split at the median of the widest axis until no leaf exceeds ``leaf_size`` points."""
        depth = ((len(ids) - 1) // leaf_size).bit_length()
        order, low, high = np.arange(len(ids)), [], []
        for level in range(depth + 1):
            boundaries = _split_boundaries(len(ids), 2 ** (level + 1))
            for (start, stop), middle in zip(
                pairwise(boundaries[::2]), boundaries[1::2]
            ):
                indices = order[start:stop]
                node_points = points[indices]
                low.append(node_points.min(axis=0))
                high.append(node_points.max(axis=0))
                if level < depth:
                    axis_values = node_points[:, np.argmax(high[-1] - low[-1])]
                    indices[:] = indices[np.argpartition(axis_values, middle - start)]
        min_dtype = np.min_scalar_type(-1 - int(np.abs(points).max()))
        return cls(
            ids[order], points[order].astype(min_dtype), np.array(low), np.array(high)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top ``k`` points that meet its minimum score, excluding its own id.

        The search is best-first: each query expands the frontier node with the highest upper bound
        until that bound falls below its kth score. Queries advance in lockstep so that those
        visiting the same leaf share one matrix multiplication.
        """
        max_score = np.abs(queries).sum(axis=1).max() * float(np.abs(self.points).max())
        # float64 is fastest and exact up to 2**53. Above that, pad the bounds for rounding error.
        dtype, slack = (
            (np.float64, 0) if max_score < 2**53 else (np.int64, max_score / 2**30)
        )
        queries = queries.astype(dtype)
        cutoffs = min_scores.copy()
        top_k = Hits(*np.empty((3, 0), np.int64))
        frontier = np.full((len(queries), len(self.low)), -np.inf)
        active = np.arange(len(queries))
        first_leaf = len(self.low) // 2
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active)) + slack
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= cutoffs[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf
            expanding = active[nodes < first_leaf]
            parents = nodes[nodes < first_leaf]
            for children in (2 * parents + 1, 2 * parents + 2):
                frontier[expanding, children] = (
                    self._bounds(queries[expanding], children) + slack
                )
            leaf_hits = []
            for leaf in np.unique(nodes[nodes >= first_leaf]):
                rows = active[nodes == leaf]
                hits = self._scan(
                    leaf - first_leaf, ids[rows], queries[rows], cutoffs[rows], k
                )
                leaf_hits.append(hits._replace(query=rows[hits.query]))
            if leaf_hits:
                top_k = _merge_top_k([top_k, *leaf_hits], cutoffs, k)
        return top_k

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in its node, using the best box corner."""
        corners = np.where(queries > 0, self.high[nodes], self.low[nodes])
        return (queries * corners.astype(np.float64)).sum(axis=1)

    def _scan(
        self,
        leaf: int,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Hits:
        span = slice(
            *_split_boundaries(len(self.ids), len(self.low) // 2 + 1)[leaf : leaf + 2]
        )
        scores = (queries @ self.points[span].astype(queries.dtype).T).astype(np.int64)
        scores[ids[:, None] == self.ids[span]] = NO_SCORE - 1
        is_hit = scores >= min_scores[:, None]
        if len(over_k := np.flatnonzero(np.count_nonzero(is_hit, axis=1) > k)):
            is_hit[over_k] = (
                scores[over_k] >= np.partition(scores[over_k], -k, axis=1)[:, [-k]]
            )
        query_idx, point_idx = np.nonzero(is_hit)
        return Hits(query_idx, scores[query_idx, point_idx], self.ids[span][point_idx])


def _split_boundaries(num_points: int, num_parts: int) -> np.ndarray:
    return num_points * np.arange(num_parts + 1) // num_parts


def _merge_top_k(hit_batches: list[Hits], cutoffs: np.ndarray, k: int) -> Hits:
    """Keep each query's top ``k`` hits, raising ``cutoffs`` in place to its kth score, if any."""
    hits = Hits(*map(np.concatenate, zip(*hit_batches)))
    order = np.lexsort((hits.vec_id, -hits.score, hits.query))
    rank = concat_ranges(1, np.bincount(hits.query))
    kth_idx = order[rank == k]
    cutoffs[hits.query[kth_idx]] = hits.score[kth_idx]
    return Hits(*(column[order[rank <= k]] for column in hits))
