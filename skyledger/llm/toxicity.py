"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The network is trained on every labelled document: tasks count words and run gradient descent, and
Spark aggregates the results. Scoring is a single pass over all texts with no shuffle. A score
depends only on the text; the language just selects the threshold it is compared with.
"""

import copy
import logging
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, rint

from skyledger.llm.batches import (
    Columns,
    map_batches,
    segment_ids,
    with_bounded_batches,
)
from skyledger.llm.examples import (
    ExamplePartition,
    add_up,
    sum_vectors,
    materialize_examples,
)
from skyledger.llm.text_cnn import (
    HashedTexts,
    TextCnn,
    TrainingConfig,
    lookup_bucket_indices,
    sigmoid,
)
from skyledger.storage.folders import materialize, short_lived_scratch

log = logging.getLogger(__name__)

# Candidate per-language thresholds, as log-odds offsets from the default threshold.
_THRESHOLD_SHIFTS = np.linspace(-2, 2, 17)
# Errors that each unit of shift must save, so that a few examples cannot move a threshold.
_SHIFT_PENALTY = 4.0

# Which of the two folds each network trains on. The last network is the final model.
_TRAINING_FOLD_MASK = np.array([[0, 1], [1, 0], [1, 1]])
# An epoch processes the partitions in rounds, each starting from the previous round's parameters.
_ROUNDS_PER_EPOCH = 4
# Approximate partitions per task once all cores are busy, to amortize task startup.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with calibrated per-language thresholds and a default threshold."""

    network: TextCnn
    thresholds: dict[str, float]
    usual_threshold: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on all documents (``doc_id``, ``text``, ``lang``) that have a ``toxic`` label.

    Two-fold cross-validation gives each language the threshold with the fewest errors on the
    out-of-fold scores. The final network is trained on both folds.

    Labels other than 0 and 1, or without an id, are ignored; conflicting labels resolve to toxic.
    Duplicates and most near-duplicates share the weight of one example. With no labels, the model
    rejects nothing.
    """
    with short_lived_scratch():
        partitions = materialize_examples(docs, labels, training.seed)
        doc_counts, weights = sum_vectors(partitions, _count_examples, (2, 4)).reshape(
            2, 2, 2
        )
        # Ratio of the weighted to the unweighted odds that an example is toxic.
        odds_ratio = _smoothed_odds(*weights.sum(axis=0)) / _smoothed_odds(
            *doc_counts.sum(axis=0)
        )
        networks = _initialize_networks(partitions, training)
        _fit(networks, partitions, _TRAINING_FOLD_MASK @ weights.sum(axis=1), training)
        for network in networks:
            network.output_bias -= np.log(odds_ratio)
        thresholds = _calibrate_language_thresholds(
            networks[:2], partitions, odds_ratio, default_threshold
        )
    total = doc_counts.sum()
    toxic = doc_counts[:, 1].sum()
    log.info("Toxicity: %d examples, %d toxic; thresholds %s", total, toxic, thresholds)
    return ToxicityModel(networks[-1], thresholds, default_threshold)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``threshold`` and ``rejected`` for each input row.

    Texts are never truncated; a null or empty text scores like one with no toxic content. A score
    equal to the threshold is rejected. A null or unseen ``lang`` uses the default threshold. Null
    and duplicate ids pass through. Other columns are ignored, and empty input gives an empty
    result.
    """
    schema = "doc_id long, score double, threshold double, rejected boolean"
    return map_batches(
        docs.select("doc_id", "text", "lang"),
        partial(_score_batch, model=model),
        schema,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score`` rejects, preserving all columns."""

    @arrow_udf("boolean")
    def is_rejected(texts: pa.Array, languages: pa.Array) -> pa.Array:
        scores, thresholds = _scores_and_thresholds(texts, languages, model)
        return pa.array(scores >= thresholds)

    return with_bounded_batches(docs).where(~is_rejected("text", "lang"))


def calibrate_threshold(
    logits: np.ndarray,
    labels: np.ndarray,
    clean_class_weight: float,
    default_threshold: float,
    weights: np.ndarray | float = 1.0,
) -> float:
    """Return the threshold near ``default_threshold`` that minimizes the weighted error count.

    Each clean example represents ``clean_class_weight`` times as many documents as a toxic one.
    """
    candidates = _candidate_logit_thresholds(default_threshold)
    rejected = logits >= candidates[:, None]
    errors = (rejected != labels) @ (
        weights * np.where(labels, 1.0, clean_class_weight)
    )
    best_idx = np.argmin(errors + _SHIFT_PENALTY * np.abs(_THRESHOLD_SHIFTS))
    return (
        float(sigmoid(candidates[best_idx]))
        if _THRESHOLD_SHIFTS[best_idx]
        else default_threshold
    )


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> Columns:
    scores, thresholds = _scores_and_thresholds(batch["text"], batch["lang"], model)
    return {
        "doc_id": batch["doc_id"],
        "score": scores,
        "threshold": thresholds,
        "rejected": scores >= thresholds,
    }


def _scores_and_thresholds(
    texts: pa.Array, languages: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    thresholds = [
        model.thresholds.get(lang, model.usual_threshold) for lang in languages.tolist()
    ]
    return sigmoid(model.network.logits(HashedTexts.of(texts))), np.array(thresholds)


def _candidate_logit_thresholds(default_threshold: float) -> np.ndarray:
    return np.log(default_threshold / (1 - default_threshold)) + _THRESHOLD_SHIFTS


def _smoothed_odds(clean: float, toxic: float) -> float:
    return (toxic + 1) / (clean + 1)


def _count_examples(part: ExamplePartition) -> np.ndarray:
    """Return the unweighted and weighted example counts by fold and label."""
    group_ids = 2 * part.half + part.toxic
    return np.array(
        [np.bincount(group_ids, None, 4), np.bincount(group_ids, part.weights, 4)]
    )


def _initialize_networks(
    partitions: DataFrame, training: TrainingConfig
) -> list[TextCnn]:
    """Initialize the networks from each bucket's estimated probability of making a text toxic.

    A few iterations of a noisy-OR fit attribute toxicity to actual insults, not co-occurring words.
    """
    buckets, doc_freq, toxic_freq, num_shared = _build_vocabulary(partitions, training)
    toxic_probs = (toxic_freq / (doc_freq + 2)) ** 4
    for _ in range(5):
        attributions = sum_vectors(
            partitions,
            partial(_attribute_toxicity, buckets=buckets, guilt=toxic_probs),
            toxic_probs.shape,
        )
        toxic_probs = attributions / (doc_freq + 2)
    return [
        TextCnn(
            buckets[in_multiple_docs], probs[in_multiple_docs], training, num_shared
        )
        for probs, in_multiple_docs in zip(toxic_probs, np.rint(doc_freq) > 1)
    ]


def _build_vocabulary(
    partitions: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Select the buckets that get a dedicated embedding.

    Returns the buckets, their weighted document frequencies per network in all examples and in
    toxic examples, and the number of embeddings shared by the remaining buckets. Priority goes to
    the buckets that occur in multiple texts and are most predictive of toxicity.
    """
    count_cols = ["seen_0", "seen_1", "toxic_0", "toxic_1"]
    with add_up(
        partitions, _count_buckets, {"bucket": "long"}, count_cols
    ) as aggregated:
        counts = materialize(aggregated)
    doc_freq = col("seen_0") + col("seen_1")
    toxic_freq = col("toxic_0") + col("toxic_1")
    in_multiple_docs = rint(doc_freq) > 1
    ranked = counts.orderBy(
        in_multiple_docs,
        toxic_freq * toxic_freq / (doc_freq + 2),
        doc_freq,
        "bucket",
        ascending=False,
    )
    vocab = ranked.limit(training.own_embeddings).toArrow().sort_by("bucket")
    overflows = (
        len(vocab) == training.own_embeddings < counts.where(in_multiple_docs).count()
    )
    by_fold = np.array([vocab[name].to_numpy() for name in count_cols]).reshape(
        2, 2, len(vocab)
    )
    buckets = vocab["bucket"].to_numpy().astype(np.uint32)
    return (
        buckets,
        *(_TRAINING_FOLD_MASK @ by_fold),
        training.shared_embeddings if overflows else 0,
    )


def _occurrences(
    texts: HashedTexts, bucket_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, bucket index) pairs for the words in ``texts``."""
    pairs = np.sort(
        segment_ids(texts.counts)[:, None] << 32
        | bucket_indices.take(texts.words, axis=0),
        axis=None,
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & (2**32 - 1)


def _count_buckets(part: ExamplePartition) -> Columns:
    buckets, inverse = np.unique(part.texts.buckets, return_inverse=True)
    text_idx, bucket_idx = _occurrences(part.texts, inverse.reshape(-1, 2))
    return {"bucket": buckets.astype(np.int64)} | {
        f"{name}_{fold}": np.bincount(
            bucket_idx, (weights * (part.half == fold))[text_idx], len(buckets)
        )
        for name, weights in (
            ("seen", part.weights),
            ("toxic", part.weights * part.toxic),
        )
        for fold in (0, 1)
    }


def _attribute_toxicity(
    part: ExamplePartition, buckets: np.ndarray, guilt: np.ndarray
) -> np.ndarray:
    """Return the weight of toxic examples attributed to each bucket, per network.

    ``guilt`` holds each network's current probability that a bucket makes a text toxic.
    """
    toxic_idx = np.flatnonzero(part.toxic)
    attributions = []
    text_idx, bucket_idx = _occurrences(
        part.texts.take(toxic_idx), lookup_bucket_indices(part.texts.buckets, buckets)
    )
    text_idx = toxic_idx[text_idx[bucket_idx < len(buckets)]]
    bucket_idx = bucket_idx[bucket_idx < len(buckets)]
    for probs, weights in zip(
        guilt[:, bucket_idx], _TRAINING_FOLD_MASK[:, part.half] * part.weights
    ):
        text_probs = 1 - 0.99 * np.exp(np.bincount(text_idx, np.log1p(-probs)))
        attributions.append(
            np.bincount(
                bucket_idx,
                weights[text_idx] * probs / text_probs[text_idx],
                len(buckets),
            )
        )
    return np.array(attributions)


def _fit(
    networks: list[TextCnn],
    partitions: DataFrame,
    total_weights: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Train the networks in full epochs. ``total_weights`` is each one's total example weight.

    The partitions in a round run gradient descent in parallel. Each parameter's update is averaged
    over the partitions that changed it, so a rare word is not diluted by partitions that lack it.
    """
    rounds = _split_into_rounds(partitions)
    rng = np.random.default_rng(training.seed)
    losses = {network_id: [] for network_id in np.flatnonzero(total_weights).tolist()}
    while active := {
        i: networks[i] for i, history in losses.items() if training.goes_on(history)
    }:
        epoch_losses = sum(
            _train_round(active, round_df, training, rng.integers(2**32))
            for round_df in rounds
        )
        for network_id in active:
            losses[network_id].append(
                float(epoch_losses[network_id] / total_weights[network_id])
            )
    log.info("Toxicity: mean losses by network and pass %s", losses)


def _split_into_rounds(partitions: DataFrame) -> list[DataFrame]:
    """Split the partitions into rounds, coalescing each because most tasks would be empty."""
    num_partitions = (partitions.agg(F.max("part")).first()[0] or 0) + 1
    num_cores = partitions.sparkSession.sparkContext.defaultParallelism
    rounds = []
    for part_ids in np.array_split(
        np.arange(num_partitions), min(_ROUNDS_PER_EPOCH, num_partitions)
    ):
        num_tasks = max(min(len(part_ids), num_cores), len(part_ids) // _PARTS_PER_TASK)
        rounds.append(
            partitions.where(
                col("part").between(int(part_ids[0]), int(part_ids[-1]))
            ).coalesce(num_tasks)
        )
    return rounds


def _train_round(
    networks: dict[int, TextCnn],
    round_df: DataFrame,
    training: TrainingConfig,
    seed: int,
) -> np.ndarray:
    """Update the networks in place for one round and return their losses, indexed by network id.

    Only the parameter rows that changed are collected, and they are applied batch by batch, so a
    round needs little memory beyond the networks themselves.
    """
    compute_updates = partial(_compute_local_updates, networks, training, seed)
    delta_cols = _delta_columns(training)
    with add_up(
        round_df,
        compute_updates,
        {"network": "int", "row": "int"},
        ["loss"],
        delta_cols,
    ) as aggregated:
        updates = aggregated.toArrow()
    losses = np.zeros(len(_TRAINING_FOLD_MASK))
    for batch in updates.to_batches():
        network_ids = batch["network"].to_numpy()
        rows = batch["row"].to_numpy()
        deltas = np.column_stack([batch[name].to_numpy() for name in delta_cols])
        losses += np.bincount(network_ids, batch["loss"].to_numpy(), len(losses))
        for network_id, network in networks.items():
            network.move(
                rows[network_ids == network_id], deltas[network_ids == network_id]
            )
    return losses


def _delta_columns(training: TrainingConfig) -> list[str]:
    return [f"change_{dimension}" for dimension in range(training.dimensions)]


def _compute_local_updates(
    networks: dict[int, TextCnn],
    training: TrainingConfig,
    seed: int,
    part: ExamplePartition,
) -> Columns:
    """Return each network's parameter deltas for one partition, with its loss in the first row."""
    rng, updates = np.random.default_rng(seed), []
    for network_id, network in networks.items():
        train_idx = np.flatnonzero(_TRAINING_FOLD_MASK[network_id, part.half])
        local_network = copy.deepcopy(network)
        texts = part.texts.take(train_idx)
        loss = local_network.descend(
            texts, part.toxic[train_idx], part.weights[train_idx], training, rng
        )
        rows, deltas = local_network.changes_from(network)
        losses = np.pad([np.float32(loss)], (0, len(rows) - 1))
        updates.append([np.full_like(rows, network_id), rows, losses, *deltas.T])
    column_names = ["network", "row", "loss", *_delta_columns(training)]
    return dict(zip(column_names, map(np.concatenate, zip(*updates))))


def _calibrate_language_thresholds(
    networks: list[TextCnn],
    partitions: DataFrame,
    clean_class_weight: float,
    default_threshold: float,
) -> dict[str, float]:
    """Calibrate each language's threshold on out-of-fold scores (network i scores fold i).

    Logits are rounded down to the nearest candidate threshold, which leaves error counts unchanged.
    """
    bin_edges = np.append(-np.inf, _candidate_logit_thresholds(default_threshold))

    def score_out_of_fold(part: ExamplePartition) -> Columns:
        logits = np.zeros(len(part.toxic))
        for fold, network in enumerate(networks):
            logits[part.half == fold] = network.logits(
                part.texts.take(part.half == fold)
            )
        binned = bin_edges[np.searchsorted(bin_edges, logits, "right") - 1]
        return {
            "lang": part.languages,
            "level": binned,
            "toxic": part.toxic,
            "weight": part.weights,
        }

    keys = {"lang": "string", "level": "double", "toxic": "int"}
    by_language = defaultdict(list)
    with add_up(partitions, score_out_of_fold, keys, ["weight"]) as aggregated:
        for row in sorted(aggregated.where("lang IS NOT NULL").collect()):
            by_language[row.lang].append((row.level, row.toxic, row.weight))
    return {
        language: calibrate_threshold(
            logits, labels, clean_class_weight, default_threshold, weights
        )
        for language, rows in by_language.items()
        for logits, labels, weights in [np.array(rows).T]
    }
