"""Tests for exact deduplication against a brute-force reference that groups by normalised text."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, spark_partition_id

from skyledger.llm import exact_dedup, jobs
from skyledger.llm.exact_dedup import drop_copies, find_exact_duplicates
from tests.llm import corpus
from tests.support import assert_same_rows, settings, to_tuples

SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(corpus.words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    ]


def test_job_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["medium"]
    assert_same_rows(
        jobs.exact_copies(spark, data_dir), corpus.run_sql(data_dir, "exact_copies")
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("row_hash"),
        brute_force(corpus.edge_case_rows()),
    )


def test_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = drop_copies(odd_docs)
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in brute_force(corpus.edge_case_rows())
        if is_kept
    ]
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


def test_deduplicates_identical_rows(spark):
    docs = corpus.make_documents(
        spark, [(1, "a b", "fr"), (1, "a b", "en"), (2, "ab"), (None, "c")] * 2
    )
    deduplicated_df = drop_copies(docs).select("doc_id", "text", "lang")
    assert_same_rows(deduplicated_df, [(1, "a b", "en"), (None, "c", None)])


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty() and drop_copies(no_docs).isEmpty()


def test_skewed_group_is_split_across_partitions_and_merged(spark):
    rows = [
        (i, "same" + " " * (i % 5) if i % 3 else f"text {i % 50}") for i in range(900)
    ]
    docs = corpus.make_documents(spark, rows)
    with settings(spark, SMALL_BATCH_SETTINGS):
        content = exact_dedup.remove_whitespace(col("text"))
        by_partition = exact_dedup._sort_by_content(docs, content).groupBy(
            spark_partition_id()
        )
        assert max(size for _, size in to_tuples(by_partition.count())) < 200
        assert_same_rows(
            find_exact_duplicates(docs).drop("row_hash"), brute_force(rows)
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    rows = [(i, "x" * 100 + str(i % 3)) for i in range(60)]
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0).cast("long"))
    with settings(spark, SMALL_BATCH_SETTINGS):
        actual = find_exact_duplicates(corpus.make_documents(spark, rows)).drop(
            "row_hash"
        )
        assert_same_rows(actual, brute_force(rows))


def test_supports_custom_deduplication_key(spark):
    docs = corpus.make_documents(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    assert_same_rows(drop_copies(docs, lower("text")).select("doc_id"), [(1,), (3,)])
