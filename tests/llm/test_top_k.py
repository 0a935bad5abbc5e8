"""Test the KD-tree top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from skyledger.llm import jobs
from skyledger.llm.kd_tree import NO_SCORE, KdTree
from skyledger.llm.top_k import top_k_inner_products, quantize
from tests.llm import corpus
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in others
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_job_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["large"]
    assert_same_rows(
        jobs.nearest_vectors(spark, data_dir),
        corpus.run_sql(data_dir, "nearest_vectors"),
    )


@pytest.mark.parametrize(("width", "largest"), [(3, 2), (8, 10**9)])
def test_multi_shard_search_with_ties_and_large_scores(spark, width, largest):
    points = np.random.default_rng(0).integers(
        -largest, largest, (300, width), endpoint=True
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    actual = top_k_inner_products(
        vectors_df.where("vec_id < 30"),
        vectors_df,
        7,
        shard_rows=30,
        block_rows=16,
        leaf_size=4,
    )
    assert_same_rows(actual, brute_force(rows[:30], rows, 7))


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5]),
        (-5, [-1, -1, -1]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (8, [2**62, 1])]
    vectors_df = corpus.with_conflicting_columns(
        corpus.table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    actual = top_k_inner_products(vectors_df, vectors_df, 20)
    assert_same_rows(actual, brute_force(valid_rows[1:], valid_rows, 20))


def test_empty_queries_or_candidates(spark):
    vectors_df = corpus.table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = corpus.table(spark, [], VECTORS_SCHEMA)
    assert top_k_inner_products(vectors_df, empty_df, 3).isEmpty()
    assert top_k_inner_products(empty_df, vectors_df, 3).isEmpty()


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    rows = [([0.02, -0.001, None, float("nan"), float("-inf"), 3e38],)]
    quantized_df = corpus.table(spark, rows, "x array<float>").select(
        quantize(col("x"), 64)
    )
    assert quantized_df.first()[0] == [1, -1, None, None, None, None]


def test_bounding_boxes_and_score_thresholds_prune_leaves(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 2))
    tree = KdTree.build(np.arange(4096), points, 16)
    scanned_leaves = []
    original_scan = KdTree._scan
    monkeypatch.setattr(
        KdTree,
        "_scan",
        lambda *args: scanned_leaves.append(args[1]) or original_scan(*args),
    )
    query = np.array([[3, -2]])
    hits = tree.search(np.array([-1]), query, np.array([NO_SCORE]), 5)
    assert hits.score.tolist() == sorted((points @ query[0]).tolist(), reverse=True)[:5]
    assert 0 < len(scanned_leaves) <= 5
    scanned_leaves.clear()
    assert (
        not len(tree.search(np.array([-1]), query, np.array([6000]), 5).score)
        and not scanned_leaves
    )
