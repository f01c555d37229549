"""A convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence
classification", 2014).

A word's embedding is the sum of the table rows indexed by hashes of the word and its prefixes, so
no vocabulary is needed and inflected forms share parameters. Filters of several widths slide over
the full text. Their outputs are max-pooled per segment, then both max- and mean-pooled across
segments, which distinguishes a single occurrence in a long text from frequent occurrences.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.llm.chunks import iter_chunks
from kerbline.llm.training import Adam, LabelledTexts, sample_balanced_batch, sigmoid
from kerbline.llm.words import (
    normalise_words,
    combine_hashes,
    hash_strings,
    offsets,
    concat_ranges,
    split_words,
)

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
STEM_LENGTHS = (4, 5, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
SEGMENT_WORDS = 64
EMBEDDING_LEARNING_RATE = 0.3

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored at the maximum width. The mask keeps narrower filters' unused weights at 0.
_FILTER_MASK = np.greater.outer(
    np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH),
    np.repeat(range(_MAX_FILTER_WIDTH), EMBEDDING_DIM),
)


class HashedTexts(NamedTuple):
    """Hashed texts with per-text word `counts`. Word `i` uses embedding rows `buckets[ids[i]]`."""

    buckets: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def take(self, text_indices: np.ndarray) -> "HashedTexts":
        word_indices = concat_ranges(
            offsets(self.counts)[text_indices], self.counts[text_indices]
        )
        unique_ids, ids = np.unique(self.ids[word_indices], return_inverse=True)
        return HashedTexts(self.buckets[unique_ids], ids, self.counts[text_indices])


@dataclass(frozen=True)
class TextCnn:
    """Binary CNN text classifier.

    If trained on fewer than two classes, it has no `weights` and predicts `constant`.
    """

    embeddings: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None
    constant: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 if it has no words."""
        hashed = hash_texts(texts)
        scores = self.forward(hashed)["score"] if self.weights else self.constant
        return np.where(hashed.counts > 0, scores, 0.0)

    def forward(self, texts: HashedTexts) -> dict[str, np.ndarray]:
        """Run the forward pass and return each layer's activations.

        Each text is padded to a whole number of segments so that no window spans two texts.
        """
        w = self.weights
        segment_counts = -(-(texts.counts + _MAX_FILTER_WIDTH - 1) // SEGMENT_WORDS)
        starts = offsets(segment_counts)[:-1]
        padded = np.full(
            segment_counts.sum() * SEGMENT_WORDS + _MAX_FILTER_WIDTH - 1,
            len(texts.buckets),
        )
        padded[concat_ranges(starts * SEGMENT_WORDS, texts.counts)] = texts.ids
        vectors = np.pad(self.embeddings[texts.buckets.T].sum(axis=0), [(0, 1), (0, 0)])
        sequence = vectors.take(padded, axis=0).ravel()
        windows = sliding_window_view(sequence, _MAX_FILTER_WIDTH * EMBEDDING_DIM)[
            ::EMBEDDING_DIM
        ].copy()

        feature_maps = (w["filters"] @ windows.T).reshape(
            len(w["filters"]), -1, SEGMENT_WORDS
        )
        max_indices = feature_maps.argmax(axis=2)
        max_values = np.take_along_axis(feature_maps, max_indices[..., None], axis=2)[
            ..., 0
        ]
        activations = np.maximum(max_values.T + w["filter_bias"], 0)
        means = np.add.reduceat(activations, starts) / segment_counts[:, None]
        pooled = np.hstack([np.maximum.reduceat(activations, starts), means])
        return {
            "segments": segment_counts,
            "padded": padded,
            "windows": windows,
            "peaks": max_indices.T
            + SEGMENT_WORDS * np.arange(len(activations))[:, None],
            "active": activations,
            "pooled": pooled,
            "score": sigmoid(pooled @ w["output"] + w["output_bias"]),
        }

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return gradients of the mean cross-entropy loss for the weights and word embeddings."""
        w = self.weights
        segment_counts, padded, windows, max_indices, activations, pooled, score = (
            self.forward(texts).values()
        )
        d_logit = (score - labels) / len(labels)
        d_max, d_mean = np.hsplit(np.outer(d_logit, w["output"]), 2)
        text_indices = np.repeat(np.arange(len(labels)), segment_counts)
        starts = offsets(segment_counts)[:-1]
        is_max = activations == pooled[text_indices, : activations.shape[1]]
        d_max = d_max / np.add.reduceat(is_max, starts)
        d_mean = d_mean / segment_counts[:, None]
        d_conv = (activations > 0) * (
            is_max * d_max[text_indices] + d_mean[text_indices]
        )

        d_windows = (d_conv[..., None] * w["filters"]).reshape(-1, EMBEDDING_DIM)
        word_ids = padded[max_indices[..., None] + np.arange(_MAX_FILTER_WIDTH)].ravel()
        d_vectors = [
            np.bincount(word_ids, grad, len(texts.buckets) + 1)[:-1]
            for grad in d_windows.T
        ]
        d_weights = {
            "filters": np.einsum("sf,sfw->fw", d_conv, windows[max_indices])
            * _FILTER_MASK,
            "filter_bias": d_conv.sum(axis=0),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }
        return d_weights, np.column_stack(d_vectors)


def hash_texts(texts: pa.Array) -> HashedTexts:
    words = split_words(texts)
    normalised = normalise_words(words.vocabulary)
    keys = [
        normalised,
        *(pc.utf8_slice_codeunits(normalised, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = [
        combine_hashes(hash_strings(key), np.uint64(salt))
        for salt, key in enumerate(keys)
    ]
    buckets = np.column_stack(hashes) % NUM_BUCKETS
    return HashedTexts(buckets.astype(np.int32), words.ids, words.counts)


def fit(
    sample: LabelledTexts, steps: int = 400, batch_size: int = 48, seed: int = 0
) -> TextCnn:
    """Train the classifier on class-balanced mini-batches."""
    if len(set(sample.labels)) < 2:
        return TextCnn(constant=float(sample.labels.any()))
    texts = _concat_hashed_texts(
        [hash_texts(chunk) for chunk in iter_chunks(sample.texts)]
    )
    rng = np.random.default_rng(seed)
    model = _init_model(_evidence(texts, sample.labels), rng)
    optimiser = Adam(model.weights, rate=0.01)
    for _ in range(steps):
        batch_indices = sample_balanced_batch(sample.labels, batch_size, rng)
        batch_texts = texts.take(batch_indices)
        d_weights, d_vectors = model.gradients(
            batch_texts, sample.labels[batch_indices]
        )
        optimiser.step(d_weights)
        has_gradient = d_vectors.any(axis=1)
        update = (EMBEDDING_LEARNING_RATE * d_vectors[has_gradient, None]).astype(
            np.float32
        )
        np.subtract.at(model.embeddings, batch_texts.buckets[has_gradient], update)
    return model


def _concat_hashed_texts(parts: list[HashedTexts]) -> HashedTexts:
    combined = HashedTexts(*map(np.concatenate, zip(*parts)))
    id_offsets = offsets(np.array([len(part.buckets) for part in parts]))
    for ids, offset in zip(
        np.split(combined.ids, np.cumsum([len(p.ids) for p in parts])), id_offsets
    ):
        ids += offset
    return combined


def _evidence(
    texts: HashedTexts, labels: np.ndarray, smoothing: float = 2.0
) -> np.ndarray:
    """Return each bucket's smoothed log ratio of positive to negative document frequency."""
    doc_freq = np.zeros((2, NUM_BUCKETS))
    for label, ids in zip(labels, np.split(texts.ids, texts.counts.cumsum())):
        # Fancy indexing increments duplicate indices only once, so a bucket counts once per text.
        doc_freq[label][texts.buckets[ids]] += 1
    expected = doc_freq[0] * doc_freq[1].sum() / doc_freq[0].sum()
    return np.maximum(np.log((doc_freq[1] + smoothing) / (expected + smoothing)), 0)


def _init_model(log_ratios: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """Initialise weights randomly, except for one embedding dimension set from `log_ratios`.

    Max pooling backpropagates to only one window per filter and segment. With fully random
    initialisation, that window would rarely be the informative one and the model would overfit.
    """
    embeddings = rng.standard_normal((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings *= 0.01
    embeddings[:, 0] = log_ratios / (1 + len(STEM_LENGTHS))
    filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32) * _FILTER_MASK
    filters[:, 0] = 1
    weights = {
        "filters": filters,
        "filter_bias": -rng.uniform(0, log_ratios.max() / 2, len(filters)),
        "output": np.full(2 * len(filters), 0.1),
        "output_bias": np.full(1, -2.0),
    }
    return TextCnn(embeddings, weights)
