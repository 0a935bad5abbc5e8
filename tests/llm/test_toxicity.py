"""Test the toxicity classifier on held-out documents. "grumph" is a placeholder toxic word."""

import copy
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skyledger.llm import examples, jobs, toxicity
from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.text_cnn import (
    HashedTexts,
    TextCnn,
    TrainingConfig,
    lookup_bucket_indices,
)
from tests.llm import corpus
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, corpus.random_text(i, 40, 300) + " Grumph!" * (i % 5 == 0), "en")
        for i in range(300)
    ]
    labels = [(i, None, int(i % 5 == 0)) for i in range(300)]
    labels += [(None, 0, 1), (1, 0, None), (2, 0, 7), (5, 0, 0), (999, 0, 1)]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [*rows, rows[0], (None, None)])
    )
    return docs, corpus.table(spark, labels, TABLE_SCHEMAS["labels"])


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_job_is_accurate_on_held_out_documents(spark, data_dirs):
    true_labels = dict(
        corpus.read_input_rows(data_dirs["large"], "labels", "doc_id", "toxic")
    )
    rows = jobs.toxicity_scores(spark, data_dirs["large"]).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    is_toxic = np.array([true_labels[row.doc_id] == 1 for row in held_out_rows])
    for column in ("predicted", "rejected"):
        flagged = np.array([row[column] for row in held_out_rows], bool)
        assert flagged[is_toxic].mean() > 0.85 and flagged[~is_toxic].mean() < 0.02


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    long_text = corpus.random_text(0, 100_000, 300)
    docs = corpus.make_documents(
        spark, [(1, long_text), (2, long_text + " «GRUMPH»"), (3, "w1,grumph", "new")]
    )
    assert_same_rows(toxicity.drop_toxic(docs, model).select("doc_id"), [(1,)])


def test_edge_case_rows_are_scored_and_retained_unchanged(odd_docs, no_docs, model):
    scored_df = toxicity.score(odd_docs, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.3"
    )
    assert_same_rows(scored_df, [(row[0], True) for row in corpus.edge_case_rows()])
    assert_same_rows(toxicity.drop_toxic(odd_docs, model), odd_docs)
    assert toxicity.score(no_docs, model).isEmpty()


def test_filtering_does_not_shuffle(spark, model):
    docs = spark.range(5).selectExpr(
        "id AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    assert "Exchange" not in get_executed_plan(toxicity.drop_toxic(docs, model))


def test_model_trained_without_labels_keeps_all_rows(spark, odd_docs):
    untrained_model = toxicity.train(
        odd_docs, corpus.table(spark, [], TABLE_SCHEMAS["labels"])
    )
    assert toxicity.drop_toxic(odd_docs, untrained_model).count() == odd_docs.count()


def test_training_set_matches_labelled_documents(labelled):
    """Every labelled document appears in the training set exactly once, without truncation."""
    parts_df = examples.materialize_examples(*labelled, seed=0)
    examples_df = parts_df.selectExpr("inline(arrays_zip(toxic, counts, copies))")
    assert_same_rows(examples_df, [(0, 40, 1)] * 240 + [(1, 41, 1)] * 60)


def test_training_uses_every_labelled_document_in_large_dataset(spark, monkeypatch):
    monkeypatch.setattr(examples, "PART_BYTES", 100_000)
    # Each rare word appears in three documents, and each language in one.
    rare_words = [f"{n}x" for n in range(3_000)]
    rows = [
        (i, f"u{i} {rare_words[i // 3]} v{i}" + " grumph" * (i % 2), f"l{i}")
        for i in range(9_000)
    ]
    labels_df = corpus.table(
        spark, [(i, 0, i % 2) for i in range(9_000)], TABLE_SCHEMAS["labels"]
    )
    trained_model = toxicity.train(corpus.make_documents(spark, rows), labels_df)
    assert len(trained_model.thresholds) == 9_000
    assert np.isin(
        HashedTexts.of(pa.array(rare_words)).buckets, trained_model.network.buckets
    ).all()
    clean_logit, toxic_logit = trained_model.network.logits(
        HashedTexts.of(pa.array(["a 7x", "a 7x grumph"]))
    )
    assert clean_logit < 0 < toxic_logit


def test_duplicates_are_retained_and_share_sample_weight(spark, monkeypatch):
    monkeypatch.setattr(examples, "PART_BYTES", 2_000)
    texts = [corpus.random_text(0, 50)] * 20 + [corpus.random_text(1, 7), "", None]
    labels_df = corpus.table(
        spark, [(i, 0, 1) for i in range(23)], TABLE_SCHEMAS["labels"]
    )
    parts_df = examples.materialize_examples(
        corpus.make_documents(spark, list(enumerate(texts))), labels_df, seed=0
    )
    examples_df = parts_df.selectExpr("inline(arrays_zip(counts, copies))")
    assert parts_df.count() > 1
    assert_same_rows(examples_df, [(50, 20)] * 20 + [(7, 1), (0, 2), (0, 2)])


def test_model_is_independent_of_input_partitioning(labelled, model):
    retrained_model = toxicity.train(*(df.repartition(7) for df in labelled))
    assert np.array_equal(
        retrained_model.network.parameters(), model.network.parameters()
    )


def test_out_of_vocabulary_words_train_shared_embeddings(labelled):
    network = toxicity.train(
        *labelled, training=TrainingConfig(own_embeddings=10)
    ).network
    assert len(network.buckets) == 10 and network.embeddings[10:].any()
    clean_logit, toxic_logit = network.logits(
        HashedTexts.of(pa.array(["w1 w2", "w1 grumph w2"]))
    )
    assert clean_logit < 0 < toxic_logit


def test_training_memory_overhead_is_bounded(labelled):
    parts_df = examples.materialize_examples(*labelled, seed=0)
    config = TrainingConfig(tolerance=np.inf)
    toxic_buckets = np.unique(HashedTexts.of(pa.array(["grumph"])).buckets)
    networks = [
        TextCnn(toxic_buckets, np.ones(2), config, shared=2**18) for _ in range(3)
    ]
    initial_params = networks[2].parameters()
    tracemalloc.start()
    try:
        toxicity._fit(networks, parts_df, np.array([150, 150, 300]), config)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not np.array_equal(networks[2].parameters(), initial_params)
    assert peak_bytes < 2 * len(networks) * initial_params.nbytes


def test_mean_excludes_parts_with_zero_delta(labelled, monkeypatch):
    def compute_stats(part):
        return {
            "key": np.zeros_like(part.toxic),
            "n": part.weights,
            "change": part.toxic / 4,
        }

    monkeypatch.setattr(examples, "PART_BYTES", 10_000)
    parts_df = examples.materialize_examples(*labelled, seed=0)
    with examples.add_up(
        parts_df, compute_stats, {"key": "int"}, ["n"], ["change"]
    ) as aggregated:
        assert_same_rows(aggregated, [(0, 300.0, 0.25)])


def test_applying_parameter_deltas_reproduces_trained_network():
    texts = HashedTexts.of(
        pa.array([corpus.random_text(i, 9, 1000) for i in range(40)])
    )
    buckets = np.unique(texts.buckets)
    base = TextCnn(buckets, np.full(len(buckets), 0.2), TrainingConfig())
    trained = copy.deepcopy(base)
    trained.fit(texts.take(np.arange(2)), np.array([0, 1]), TrainingConfig())
    row_indices, deltas = trained.changes_from(base)
    assert 0 < (row_indices < len(base.embeddings)).sum() <= 2 * 2 * 9
    for batch in np.array_split(np.arange(len(row_indices))[::-1], 3):
        base.move(row_indices[batch], deltas[batch])
    assert base.parameters() == pytest.approx(trained.parameters(), abs=1e-6)


def test_training_round_uses_at_most_one_task_per_part(spark):
    rounds = toxicity._split_into_rounds(spark.range(0, 10, 1, 10).toDF("part"))
    part_ids_by_round = [
        sorted(row.part for row in round_df.collect()) for round_df in rounds
    ]
    assert part_ids_by_round == [[0, 1, 2], [3, 4, 5], [6, 7], [8, 9]]
    assert all(
        round_df.rdd.getNumPartitions() <= len(part_ids)
        for round_df, part_ids in zip(rounds, part_ids_by_round)
    )


def test_shared_stem_is_hashed_once(monkeypatch):
    original_digest = xxhash.xxh32_intdigest
    hashed_words = []

    def digest_spy(word, seed):
        hashed_words.append(word)
        return original_digest(word, seed)

    monkeypatch.setattr(xxhash, "xxh32_intdigest", digest_spy)
    texts = HashedTexts.of(pa.array(["Grumph, «grumphs» grum\u00adphy — É5€", None]))
    normalized_words = ["grumph", "grumphs", "grumphy", "", "é5€"]
    assert texts.buckets.tolist() == [
        [original_digest(word, 0), original_digest(word[:5], 1)]
        for word in normalized_words
    ]
    assert hashed_words.count(b"grump") == 1


@pytest.mark.parametrize("count", [0, 1, 2, 50, 5_000])
def test_bucket_lookup_handles_skewed_and_unsorted_buckets(count):
    random_buckets = np.random.default_rng(0).integers(100, 2**32 - 1, 6_000)
    buckets = np.array([0, 2**32 - 1, *range(1, 99), *random_buckets], np.uint32)
    index_by_bucket = {bucket: index for index, bucket in enumerate(buckets[:count])}
    actual = lookup_bucket_indices(buckets.reshape(-1, 2), buckets[:count])
    assert actual.ravel().tolist() == [
        index_by_bucket.get(bucket, count) for bucket in buckets
    ]


def test_threshold_calibration_requires_enough_examples():
    logits = np.array([-4.0, -1.5])
    labels = np.array([0, 1])
    assert toxicity.calibrate_threshold(logits, labels, 1.0, 0.3) == 0.3
    assert (
        0.05
        < toxicity.calibrate_threshold(
            np.tile(logits, 50), np.tile(labels, 50), 1.0, 0.3
        )
        < 0.19
    )


def test_applies_per_language_thresholds(spark, model):
    strict_model = toxicity.ToxicityModel(model.network, {"de": 0.0}, 0.3)
    docs = corpus.make_documents(
        spark, [(1, "w1", "de"), (2, "w1", "en"), (3, "w1", None)]
    )
    scored_rows = toxicity.score(docs, strict_model).orderBy("doc_id").collect()
    assert [row.rejected for row in scored_rows] == [True, False, False]
    assert len({row.score for row in scored_rows}) == 1


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    phrases = ["away go", "go away"]
    labels = np.arange(4_000) % 2
    texts = [
        f"{corpus.random_text(2 * i, 6, 20)} {phrases[label]} {corpus.random_text(2 * i + 1, 6, 20)}"
        for i, label in enumerate(labels)
    ]
    hashed_texts = HashedTexts.of(pa.array(texts))
    buckets = np.unique(hashed_texts.buckets)
    network = TextCnn(buckets, np.zeros(len(buckets)), TrainingConfig())
    network.fit(hashed_texts.take(np.arange(3_500)), labels[:3_500], TrainingConfig())
    assert ((network.logits(hashed_texts)[3_500:] > 0) == labels[3_500:]).mean() > 0.95


def test_training_step_matches_numerical_gradient():
    texts = HashedTexts.of(pa.array([corpus.random_text(i, 9, 1000) for i in range(4)]))
    labels = np.array([0, 1, 0, 1])
    buckets = np.unique(texts.buckets)
    before = TextCnn(
        buckets, np.random.default_rng(0).random(len(buckets)) / 2, TrainingConfig()
    )
    after, learning_rate = copy.deepcopy(before), 1e-2
    after._step(texts, labels, after._rows(texts.buckets), learning_rate)

    def compute_loss(name, index, epsilon):
        perturbed = copy.deepcopy(before)
        getattr(perturbed, name).flat[index] += epsilon
        logits = perturbed.logits(texts)
        return (np.logaddexp(0, logits) - labels * logits).sum()

    for name in ("embeddings", "filters", "filter_bias", "output"):
        delta = (getattr(after, name) - getattr(before, name)).ravel()
        index = np.abs(delta).argmax()
        gradient = (
            compute_loss(name, index, 1e-3) - compute_loss(name, index, -1e-3)
        ) / 2e-3
        assert delta[index] == pytest.approx(-learning_rate * gradient, rel=0.05)
