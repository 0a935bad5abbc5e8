"""A convolutional text classifier in NumPy, based on Kim (2014).

A word's vector is the sum of two hashed embeddings, one for the word and one for its stem. Filters
of several widths are convolved over the vectors, followed by global max pooling and a logistic
output unit. As a result, a single insult has the same effect regardless of text length.
"""

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import (
    Words,
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_bytes,
)

STEM_CHARACTERS = 5

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORDS_PER_CHUNK = 2**13
_LAYERS = ("filters", "filter_bias", "output", "output_bias")
_TRAINABLE_PARAMS = ("embeddings", *_LAYERS)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    # Maximum number of buckets with a dedicated embedding. Any others use the shared embeddings.
    own_embeddings: int = 2**18
    shared_embeddings: int = 2**15
    texts_per_step: int = 32
    learning_rate: float = 0.01
    # Training stops after the first epoch that lowers the mean loss by less than this.
    tolerance: float = 0.005
    seed: int = 0

    def goes_on(self, losses: list[float]) -> bool:
        """Return whether training should continue, given the mean loss of each epoch so far."""
        return len(losses) < 2 or losses[-2] - losses[-1] >= self.tolerance


@dataclass(frozen=True)
class HashedTexts:
    """Texts encoded as sequences of word ids, with two 32-bit hash buckets per distinct word."""

    words: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        """Tokenize on whitespace and ASCII punctuation, ignoring case and other punctuation."""
        data, offsets = to_bytes(texts.fill_null(""))
        cleaned = from_bytes(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
        words = Words.of(cleaned.view(pa.large_string()))
        encoded = pc.dictionary_encode(words.values)
        normalized = _strip_punctuation(pc.utf8_lower(encoded.dictionary))
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(normalized, 0, STEM_CHARACTERS)
        )
        stem_buckets = _hash_words(stems.dictionary, seed=1).take(
            stems.indices.to_numpy()
        )
        buckets = np.column_stack([_hash_words(normalized, seed=0), stem_buckets])
        return cls(encoded.indices.to_numpy(), words.counts, buckets)

    def take(self, indices: np.ndarray) -> "HashedTexts":
        """Return the texts at the given indices."""
        starts = lengths_to_offsets(self.counts)[:-1][indices]
        counts = self.counts[indices]
        return HashedTexts(
            self.words[concat_ranges(starts, counts)], counts, self.buckets
        )


class TextCnn:
    """CNN text classifier. Only buckets seen in training have an embedding; all others are zero.

    This keeps the table small while using 2**32 buckets, so benign words do not collide with insults.
    If training sees too many buckets to list, the unlisted ones are hashed to ``shared`` embeddings.
    """

    def __init__(
        self,
        buckets: np.ndarray,
        bucket_scores: np.ndarray,
        training: TrainingConfig,
        shared: int = 0,
    ):
        """Initialize one embedding dimension from ``bucket_scores`` and half the filters to use it.

        Max pooling propagates the gradient to only one position per text. A fully random
        initialization would need far more examples to find the few relevant words among thousands.
        The remaining filters are initialized randomly and are free to learn phrases.
        """
        rng = np.random.default_rng(training.seed)
        widths = np.repeat(training.widths, training.filters_per_width)
        warm_start = np.arange(len(widths)) % 2 == 0

        def sample_normal(*shape: int) -> np.ndarray:
            return rng.standard_normal((*shape, training.dimensions), np.float32)

        self.buckets, self.shared = buckets, shared
        self.embeddings = 0.02 * sample_normal(len(buckets) + 1)
        self.embeddings[:-1, 0], self.embeddings[-1] = bucket_scores, 0
        self.embeddings = np.pad(self.embeddings, ((0, shared), (0, 0)))
        # Filters are zero-padded to the maximum width; ``reach`` masks out the padding.
        self.reach = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        self.filters = 0.3 * sample_normal(len(widths), widths.max())
        self.filters[warm_start] /= 6
        self.filters[:, :, 0] = warm_start[:, None]
        self.filters *= self.reach
        self.filter_bias = (
            -np.resize(np.repeat([0.1, 0.3, 0.5, 0.7], 2), len(widths)) * warm_start
        )
        self.output = np.resize([1, 0.5, 1, -0.5], len(widths))
        self.output_bias = -3.0

    def logits(self, texts: HashedTexts) -> np.ndarray:
        """Return each text's log odds. Texts without words are scored with zero filter response."""
        pooled, _ = self._pool(texts, self._vectors(self._rows(texts.buckets)))
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def fit(
        self, texts: HashedTexts, labels: np.ndarray, training: TrainingConfig
    ) -> list[float]:
        """Train all weights with SGD and return the mean log loss of each epoch."""
        rng = np.random.default_rng(training.seed)
        losses = []
        while len(labels) and training.goes_on(losses):
            epoch_loss = self.descend(
                texts, labels, np.ones(len(labels)), training, rng
            )
            losses.append(epoch_loss / len(labels))
        return losses

    def descend(
        self,
        texts: HashedTexts,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        training: TrainingConfig,
        rng: np.random.Generator,
    ) -> float:
        """Run one epoch over the shuffled texts and return the weighted sum of their log losses."""
        rows = self._rows(texts.buckets)
        order = rng.permutation(len(labels))
        loss = 0.0
        for offset in range(0, len(order), training.texts_per_step):
            batch = order[offset : offset + training.texts_per_step]
            lr = training.learning_rate
            loss += self._step(
                texts.take(batch), labels[batch], rows, lr, sample_weights[batch]
            )
        return loss

    def parameters(self) -> np.ndarray:
        """Return all trainable parameters as a flat vector."""
        return np.concatenate(
            [np.ravel(getattr(self, name)) for name in _TRAINABLE_PARAMS],
            dtype="float32",
        )

    def changes_from(self, base: "TextCnn") -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse update: row indices into ``parameters`` and their deltas from ``base``.

        Each row has the length of an embedding. Unchanged embeddings are omitted.
        """
        num_embeddings, dim = self.embeddings.shape
        diff_rows = np.flatnonzero(self.embeddings != base.embeddings) // dim
        changed = diff_rows[np.diff(diff_rows, prepend=-1) > 0]
        embedding_deltas = self.embeddings.take(changed, axis=0) - base.embeddings.take(
            changed, axis=0
        )
        layer_deltas = self._layer_rows() - base._layer_rows()
        rows = np.concatenate(
            [changed, num_embeddings + np.arange(len(layer_deltas))], dtype=np.int32
        )
        return rows, np.concatenate([embedding_deltas, layer_deltas])

    def move(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Apply a sparse update in the format of ``changes_from``. Row indices must be distinct."""
        num_embeddings = len(self.embeddings)
        layer_deltas = np.zeros(self._layer_rows().shape)
        self.embeddings[rows[rows < num_embeddings]] += deltas[
            rows < num_embeddings
        ].astype(np.float32)
        layer_deltas[rows[rows >= num_embeddings] - num_embeddings] = deltas[
            rows >= num_embeddings
        ]
        remaining = layer_deltas.ravel()
        for name in _LAYERS:
            param = np.asarray(getattr(self, name))
            delta, remaining = np.split(remaining, [param.size])
            setattr(self, name, param + delta.reshape(param.shape).astype(param.dtype))

    def _layer_rows(self) -> np.ndarray:
        """Return the non-embedding ``parameters``, zero-padded into rows of embedding length."""
        dim = self.embeddings.shape[1]
        flat = np.concatenate(
            [np.ravel(getattr(self, name)) for name in _LAYERS], dtype="float32"
        )
        return np.pad(flat, (0, -len(flat) % dim)).reshape(-1, dim)

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return the two ``embeddings`` row indices for each distinct word."""
        rows = lookup_bucket_indices(buckets, self.buckets)
        return (
            rows + (rows == len(self.buckets)) * (buckets % self.shared)
            if self.shared
            else rows
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings for each index pair in ``rows``."""
        vectors = self.embeddings.take(rows[:, 0], axis=0)
        vectors += self.embeddings.take(rows[:, 1], axis=0)
        return vectors

    def _pool(
        self, texts: HashedTexts, vectors: np.ndarray, locate: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool each filter per text. With ``locate``, also find the argmax words.

        Each text is padded on both sides with word id -1, a zero vector. Every word is therefore
        seen at every filter position, and pooled values are never negative.
        """
        num_filters, width, _ = self.filters.shape
        vectors = np.pad(vectors, ((0, 1), (0, 0)))
        words = np.insert(
            texts.words, np.repeat(lengths_to_offsets(texts.counts), width), -1
        )
        all_text_ids = segment_ids(texts.counts + width)
        pooled = np.zeros((len(texts.counts), num_filters), np.float32)
        argmax_words = np.full((*pooled.shape, width), -1)
        for offset in range(0, len(all_text_ids), _WORDS_PER_CHUNK):
            text_ids = all_text_ids[offset : offset + _WORDS_PER_CHUNK]
            inputs = vectors.take(
                words[offset : offset + len(text_ids) + width], axis=0
            )
            responses = self.filters[:, 0] @ inputs[: len(text_ids)].T
            for i in range(1, width):
                responses += self.filters[:, i] @ inputs[i : i + len(text_ids)].T
            starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            chunk_max = np.maximum.reduceat(responses, starts, axis=1).T
            if locate:
                argmax = [
                    part.argmax(axis=1)
                    for part in np.split(responses, starts[1:], axis=1)
                ]
                segments, filter_ids = np.nonzero(chunk_max > pooled[text_ids[starts]])
                pos = starts[segments] + np.array(argmax)[segments, filter_ids]
                argmax_words[text_ids[pos], filter_ids] = words[
                    offset + pos[:, None] + np.arange(width)
                ]
            pooled[text_ids[starts]] = np.maximum(pooled[text_ids[starts]], chunk_max)
        return pooled, argmax_words

    def _step(
        self,
        texts: HashedTexts,
        labels: np.ndarray,
        rows: np.ndarray,
        lr: float,
        sample_weights: np.ndarray | float = 1.0,
    ) -> float:
        """Take one gradient descent step on the batch's summed log loss and return that loss."""
        rows = np.pad(
            rows.take(texts.words, axis=0), ((0, 1), (0, 0)), constant_values=-1
        )
        vectors = self._vectors(rows)
        reindexed = HashedTexts(
            np.arange(len(texts.words)), texts.counts, texts.buckets
        )
        pooled, argmax_words = self._pool(reindexed, vectors, locate=True)
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias

        logit_deltas = lr * sample_weights * (labels - sigmoid(logits))
        pooled_deltas = np.outer(logit_deltas, self.output) * (features > 0)
        vector_deltas = pooled_deltas[:, :, None, None] * self.filters
        self.output += logit_deltas @ features
        self.output_bias += logit_deltas.sum()
        self.filter_bias += pooled_deltas.sum(axis=0)
        self.filters += (
            np.einsum("tf,tfwd->fwd", pooled_deltas, vectors[argmax_words]) * self.reach
        )
        # np.add.at is much faster on 1-D arrays with matching dtypes.
        row_deltas = np.repeat(
            vector_deltas.reshape(argmax_words.size, -1), 2, axis=0
        ).astype(np.float32)
        updated_rows = rows[argmax_words].ravel()
        for column, column_deltas in zip(self.embeddings.T, row_deltas.T):
            np.add.at(column, updated_rows, column_deltas)
        self.embeddings[-1] = 0
        return float(
            (sample_weights * (np.logaddexp(0, logits) - labels * logits)).sum()
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def lookup_bucket_indices(buckets: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each bucket's index in ``vocab``, or ``len(vocab)`` if it is missing.

    Hashes are uniformly distributed, so their leading bits give an approximate position in the
    sorted array. Only the few that lie beyond that position need a binary search.
    """
    order = np.argsort(vocab, kind="stable")
    keys = buckets.ravel()
    sorted_vocab = np.append(vocab.take(order), np.uint32(2**32 - 1))
    shift = 32 - max(len(vocab), 1).bit_length()
    positions = lengths_to_offsets(np.bincount(sorted_vocab >> shift)).take(
        keys >> shift
    )
    positions += sorted_vocab.take(positions) < keys
    unresolved = np.flatnonzero(sorted_vocab.take(positions) < keys)
    positions[unresolved] = np.searchsorted(sorted_vocab, keys[unresolved])
    indices = np.where(sorted_vocab.take(positions) == keys, positions, len(vocab))
    return (
        np.append(order, len(vocab))
        .astype(np.int32)
        .take(indices)
        .reshape(buckets.shape)
    )


def _strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip punctuation and format characters. For speed, alphanumeric words skip the regex."""
    non_alnum_mask = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(non_alnum_mask), r"[\pP\p{Cf}]", ""
    )
    return pc.replace_with_mask(words, non_alnum_mask, stripped)


def _hash_words(words: pa.Array, seed: int) -> np.ndarray:
    words = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words, repeat(seed)), np.uint32, len(words)
    )
