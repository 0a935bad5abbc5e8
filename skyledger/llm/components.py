"""Distributed connected components for graphs that may not fit on one machine.

Edges are contracted towards the smallest node by alternating large-star and small-star steps
(Kiveris et al., 2014), which converges in a logarithmic number of iterations. Each task also
contracts its edges locally, so the edge count never grows and small graphs converge immediately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count

from skyledger.llm.batches import Columns, map_batches
from skyledger.operators.skew import skew_aware_join
from skyledger.storage.folders import discard, materialize

STAR_EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``. Roots have no row.

    Each input edge points from a ``node`` to a smaller ``root``, with at most one edge per node
    from each source batch.
    """
    forest = _contract(edges)
    while not (unconverged := _find_unconverged_nodes(forest)).isEmpty():
        joined = skew_aware_join(forest, unconverged, ["root"], "left")
        contracted = _contract(
            joined.select("node", coalesce("parent", "root").alias("root"))
        )
        discard(forest, unconverged)
        forest = contracted
    discard(unconverged)
    return forest


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over index pairs. ``roots`` maps each index to the smallest one in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, indexes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_sets(np.arange(len(nodes)), indexes[: len(left)], indexes[len(left) :])
    ]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _contract(edges: DataFrame) -> DataFrame:
    roots_by_node = edges.groupBy("node").agg(collect_set("root").alias("roots"))
    return materialize(
        map_batches(roots_by_node, _contract_batch, STAR_EDGE_SCHEMA, fill=True)
    )


def _contract_batch(batch: pa.RecordBatch) -> Columns:
    nodes = np.repeat(batch["node"].to_numpy(), batch["roots"].value_lengths())
    return to_star_edges(nodes, batch["roots"].flatten().to_numpy())


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return each node with multiple parents, or a parent and a child, and its smallest parent."""
    endpoints = forest.selectExpr("stack(2, node, root, root, NULL) AS (root, parent)")
    degrees = endpoints.groupBy("root").agg(
        F.min("parent").alias("parent"), count("*").alias("links")
    )
    return materialize(degrees.where("parent IS NOT NULL AND links > 1").drop("links"))
