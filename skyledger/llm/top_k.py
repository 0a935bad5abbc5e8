"""Exact top-k maximum inner product search, with one KD-tree per shard.

Candidates are hash-partitioned into shards of bounded size and queries into blocks; each task
searches one tree for one block. Shards are searched in waves of increasing size. Each wave uses the
kth best score so far as a threshold, which prunes its trees and keeps lower-scoring hits out of the
shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from skyledger.llm.kd_tree import NO_SCORE, KdTree
from skyledger.storage.folders import discard, materialize

_WAVE_GROWTH = 8


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to every component. Null or non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return when(F.abs(scaled) < float(2**63), floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_000,
    block_rows: int = 2_000,
    leaf_size: int = 512,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, breaking ties by the smaller id.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. A query never matches
    its own id. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``.

    A row is excluded if its id, its vector or a component is null, or if its squared norm overflows
    a long, since its scores could overflow too. Shorter vectors are zero-padded. Duplicate
    candidates count separately; queries are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or leaf_size < 2:
        raise ValueError("k must be at least 1, and leaf_size at least 2")
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)
    trees = materialize(
        _build_trees(_filter_valid_vectors(candidates), num_shards, leaf_size)
    )
    unique_queries = _filter_valid_vectors(queries).groupBy(
        col("vec_id").alias("query_id")
    )
    unique_queries = materialize(unique_queries.agg(F.max("vector").alias("vector")))
    num_blocks = max(math.ceil(unique_queries.count() / block_rows), 1)

    hits = _search_wave(
        trees,
        range(1),
        unique_queries.withColumn("floor", lit(NO_SCORE)),
        num_blocks,
        k,
    )
    top_k = materialize(_rank_top_k(hits, k))
    num_searched = 1
    while num_searched < num_shards:
        wave = range(num_searched, min(_WAVE_GROWTH * num_searched, num_shards))
        hits = _search_wave(
            trees, wave, _with_score_thresholds(unique_queries, top_k, k), num_blocks, k
        )
        merged = materialize(_rank_top_k(hits.unionByName(top_k.drop("rank")), k))
        discard(top_k)
        top_k, num_searched = merged, wave.stop
    discard(trees, unique_queries)
    return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.where(isnotnull("vec_id") & (squared_norm < 0.999 * 2**63))


def _build_trees(candidates: DataFrame, num_shards: int, leaf_size: int) -> DataFrame:
    def build_tree(table: pa.Table) -> pa.Table:
        tree = KdTree.build(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), leaf_size
        )
        return pa.table({"shard": table["shard"][:1], "tree": [tree.to_bytes()]})

    # Salt the hash with the partition id so that a heavily duplicated id does not skew one shard.
    shard = pmod(F.hash("vec_id", spark_partition_id()), lit(num_shards))
    by_shard = candidates.withColumn("shard", shard).groupBy("shard")
    return by_shard.applyInArrow(build_tree, "shard int, tree binary")


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add each query's current kth best score as ``floor``, the minimum score for a new hit."""
    kth_scores = top_k.where(col("rank") == k).select("query_id", "score")
    threshold = coalesce("score", lit(NO_SCORE)).alias("floor")
    return queries.join(kth_scores, "query_id", "left").select(
        *queries.columns, threshold
    )


def _search_wave(
    trees: DataFrame, wave: range, queries: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    def explode_range(ids: range) -> Column:
        return explode(sequence(lit(ids[0]), lit(ids[-1])))

    trees = trees.where(col("shard").between(wave[0], wave[-1]))
    trees = trees.withColumn("block", explode_range(range(num_blocks)))
    queries = queries.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
    queries = queries.withColumn("shard", explode_range(wave))
    cogrouped = trees.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    schema = "query_id long, vec_id long, score long"
    return cogrouped.applyInArrow(
        lambda tree_table, block: _search_tree(tree_table, block, k), schema
    )


def _search_tree(tree_table: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not tree_table.num_rows or not block.num_rows:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    tree = KdTree.from_bytes(tree_table["tree"][0].as_py())
    ids = block["query_id"].to_numpy()
    dim = tree.points.shape[1]
    queries = _to_matrix(block["vector"], dim)[:, :dim]
    hits = tree.search(ids, queries, block["floor"].to_numpy(), k)
    return pa.table(
        {"query_id": ids[hits.query], "vec_id": hits.vec_id, "score": hits.score}
    )


def _to_matrix(vectors: pa.ChunkedArray, min_dim: int = 1) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
