"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm.corpus import read_table
from skyledger.storage.folders import materialize
from tests.llm import corpus, test_exact_dedup, test_simhash


def test_each_stage_processes_previous_stage_output(spark, data_dirs):
    data_dir = data_dirs["medium"]
    docs = read_table(spark, data_dir, "documents")
    stage_rows = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        stage_rows.append(docs.collect())
        assert set(stage_rows[-1]) < set(stage_rows[-2])
    _, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in rows] for rows in stage_rows
    )

    labels = corpus.read_input_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, doc_id in non_toxic_ids) for doc_id, toxic in labels
    )
    assert (
        confusion_matrix[1, False] > 3 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 30 * confusion_matrix[0, False]
    )
    assert set(exact_dedup_ids) == {
        row[1] for row in test_exact_dedup.brute_force(stage_rows[1])
    }
    assert set(near_dedup_ids) == {
        row[2] for row in test_simhash.brute_force(stage_rows[2])
    }
    assert 1 < max(Counter(mixed_ids).values()) <= 3

    encoded_rows = corpus_pipeline.run(spark, data_dir).drop("piece_ids").collect()
    assert Counter(row.doc_id for row in encoded_rows) == Counter(mixed_ids)
    assert all(row.round_trip and row.n_pieces for row in encoded_rows)


@pytest.mark.parametrize("given", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(spark, data_dirs, request, given):
    docs = input_docs = request.getfixturevalue(given)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, data_dirs["small"]))
    assert docs.isEmpty() == input_docs.isEmpty()
    assert docs.where("NOT round_trip").isEmpty()
