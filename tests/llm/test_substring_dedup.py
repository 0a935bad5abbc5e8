"""Test substring deduplication against a brute-force count of every sliding window."""

from collections import Counter

import pytest

from skyledger.llm import jobs
from skyledger.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import corpus
from tests.support import assert_same_rows, settings


def brute_force(rows, window):
    tokenized_docs = [corpus.words(text) for _, text, *_ in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, *_), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduplicated_text


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_job_matches_reference_sql(spark, data_dirs):
    expected = corpus.run_sql(data_dirs["small"], "repeated_passages")
    assert_same_rows(jobs.repeated_passages(spark, data_dirs["small"]), expected)


def test_removes_only_full_window_repeats_at_every_alignment(spark):
    def pad_passage(doc_id, prefix_length, passage, suffix_length):
        return " ".join(
            [f"{doc_id}<{i}" for i in range(prefix_length)]
            + passage
            + [f"{doc_id}>"] * suffix_length
        )

    rows = []
    for first_offset in range(21):
        for second_offset in range(21):
            for length in (34, 35):
                passage = [f"p{len(rows)}.{i}" for i in range(length)]
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), pad_passage(len(rows), offset, passage, offset % 2))
                    )
    actual = remove_repeated_passages(corpus.make_documents(spark, rows), 35).toArrow()
    assert_same_rows(actual, brute_force(rows, 35))
    assert Counter(actual["n_removed"].to_pylist()) == {0: 882, 35: 882}


@pytest.mark.parametrize("window", [1, 5, 12])
def test_overlapping_repeats_with_small_vocabulary(spark, window):
    rows = [(i, corpus.random_text(i, i * 3, vocabulary=2 + i % 4)) for i in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = remove_repeated_passages(corpus.make_documents(spark, rows), window)
        assert_same_rows(actual, brute_force(rows, window))


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        remove_repeated_passages(odd_docs, 35), brute_force(corpus.edge_case_rows(), 35)
    )


def test_empty_input_and_null_text(spark, no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
    null_text_df = corpus.make_documents(spark, [(1, None)])
    assert_same_rows(remove_repeated_passages(null_text_df), [(1, 0, 0, "")])
