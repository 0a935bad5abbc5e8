"""Tests that source mix targets match a water-filling reference and sampled word counts meet them."""

from collections import Counter, defaultdict

import pytest

from skyledger.llm import jobs, mixing
from skyledger.llm.mixing import (
    MixConfig,
    compute_sample_counts,
    mix_sources,
    named_weights,
)
from tests.llm import corpus
from tests.support import assert_same_rows, get_executed_plan


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[s]
        }
        if not newly_capped:
            break
        capped_targets, weights = capped_targets | newly_capped, {
            s: w for s, w in weights.items() if s not in newly_capped
        }
    return capped_targets | {
        source: words_per_weight * weight for source, weight in weights.items()
    }


def assert_matches_target_mix(sample_counts, input_rows):
    doc_sizes = [
        (doc_id, source, len(corpus.words(text)))
        for doc_id, text, _, source in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in sample_counts], doc_sizes
    )
    by_source = defaultdict(list)
    for row in sample_counts:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        max_group_words = max(
            row.size * count for row, count in Counter(source_rows).items()
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max_group_words / 2 + 0.5
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_job_meets_source_targets(spark, data_dirs):
    rows = corpus.read_input_rows(
        data_dirs["medium"], "documents", "doc_id", "text", "lang", "source"
    )
    sample_counts = jobs.source_mix(spark, data_dirs["medium"]).collect()
    assert_matches_target_mix(sample_counts, rows)
    assert all(row.taken == row.size * row.copies for row in sample_counts)


def test_edge_case_mix_matches_sample_counts_and_preserves_schema(odd_docs):
    sample_counts = compute_sample_counts(odd_docs, jobs.MIX_CONFIG).collect()
    assert_matches_target_mix(sample_counts, corpus.edge_case_rows())
    mixed_df = mix_sources(odd_docs.repartition(2), jobs.MIX_CONFIG)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in sample_counts for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_handles_empty_input_and_blank_text(spark, no_docs):
    assert mix_sources(no_docs, jobs.MIX_CONFIG).isEmpty()
    sample_counts = compute_sample_counts(
        corpus.make_documents(spark, [(1, " ")]), jobs.MIX_CONFIG
    )
    assert_same_rows(sample_counts, [(1, None, 0, 0, 0.0, 0)])


def test_refined_thresholds_produce_exact_nested_samples(spark):
    columns = ["id AS doc_id", "'word' AS text", "chr(97 + id % 3) AS source"]
    docs = spark.range(60_000).selectExpr(*columns)
    small_sample, large_sample = (
        mix_sources(docs, MixConfig(named_weights({"a": 3, "b": 1}), budget))
        for budget in (0.1, 0.2)
    )
    assert_same_rows(small_sample.groupBy("source").count(), [("a", 4500), ("b", 1500)])
    assert (
        large_sample.count() == 12_000 and small_sample.subtract(large_sample).isEmpty()
    )
    plan = get_executed_plan(small_sample)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Sort", "ShuffleQueryStage")
    )


def test_meets_targets_when_sources_exceed_broadcast_limit(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert_matches_target_mix(
        compute_sample_counts(odd_docs, jobs.MIX_CONFIG).collect(),
        corpus.edge_case_rows(),
    )
