"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages, and each passage is encoded from its surface statistics, word
lengths and hashed words. The encodings are pooled with gated attention and the result is scored
(Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbline.llm.chunks import iter_chunks, with_text_columns
from kerbline.llm.training import (
    Adam,
    LabelledTexts,
    SampleLimits,
    sample_balanced_batch,
    sample_labelled_texts,
    sigmoid,
)
from kerbline.llm.words import (
    TokenizedTexts,
    hash_strings,
    offsets,
    concat_ranges,
    split_words,
)

# Documents scoring below this are rejected. Dropping good text costs more than keeping some junk.
KEEP_THRESHOLD = 0.3
PASSAGE_WORDS = 64
WORD_BUCKETS = 128
MAX_COUNTED_WORD_LENGTH = 16
# Scale up the few surface features so that, on small training sets, the model relies on them
# instead of overfitting to the many word count features.
SURFACE_WEIGHT = 4
# Match words that end a sentence, contain a comma, (semi)colon, digit or symbol, or lack letters.
_WORD_SHAPE_PATTERNS = (
    r"[\pL\pN][.!?。]$",
    r"[,;:]",
    r"\pN",
    r"[\pS#*%&@_/\\]|\pP\pP",
    r"^\PL*$",
)


class Bags(NamedTuple):
    """Passage `features` for a batch of texts, concatenated, with passage `counts` per text."""

    features: np.ndarray
    counts: np.ndarray

    def take(self, text_indices: np.ndarray) -> "Bags":
        passage_indices = concat_ranges(
            offsets(self.counts)[text_indices], self.counts[text_indices]
        )
        return Bags(self.features[passage_indices], self.counts[text_indices])

    def sums(self, per_passage: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_passage, offsets(self.counts)[:-1])

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        return np.repeat(per_text, self.counts, axis=0)


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention classifier.

    If trained on fewer than two classes, it has no `weights` and predicts `constant`.
    """

    weights: dict[str, np.ndarray] | None
    constant: float = 1.0

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        bags = extract_passage_features(texts)
        non_empty = bags.counts > 0
        scores = np.where(non_empty, self.constant, 0.0)
        attention = 1 / bags.spread(bags.counts)
        if self.weights and non_empty.any():
            activations = self.forward(Bags(bags.features, bags.counts[non_empty]))
            scores[non_empty], attention = (
                activations["score"],
                activations["attention"],
            )
        attention_lists = pa.ListArray.from_arrays(
            offsets(bags.counts), attention.astype(np.float32)
        )
        return {"score": scores, "attention": attention_lists}

    def forward(self, bags: Bags) -> dict[str, np.ndarray]:
        """Run the forward pass and return each layer's activations. All bags must be non-empty."""
        w = self.weights
        encoded = np.tanh(bags.features @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        exp_logits = np.exp((content * gate) @ w["attention"])
        attention = exp_logits / bags.spread(bags.sums(exp_logits))
        pooled = bags.sums(attention[:, None] * encoded)
        return {
            "encoded": encoded,
            "content": content,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "score": sigmoid(pooled @ w["output"] + w["output_bias"]),
        }

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        w = self.weights
        encoded, content, gate, attention, pooled, score = self.forward(bags).values()
        d_logit = (score - labels) / len(labels)
        d_pooled = bags.spread(np.outer(d_logit, w["output"]))
        d_attn_logits = attention * ((encoded - bags.spread(pooled)) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_attn_logits, w["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_attn = d_content @ w["content"].T + d_gate @ w["gate"].T
        d_input = (attention[:, None] * d_pooled + d_encoded_attn) * (1 - encoded**2)
        return {
            "encoder": bags.features.T @ d_input,
            "encoder_bias": d_input.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> AttentionModel:
    """Train on a sample of labelled documents, limited by `bound`. `label` is 1 (good) or 0 (bad).

    If all examples share one label, the model always predicts it. With no examples, it predicts 1.
    """
    return fit(sample_labelled_texts(docs, labels, bound), seed=seed)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 and per-passage `attention` weights for the full text.

    Null texts and texts without words have no passages and score 0. Rows are scored independently:
    duplicates get the same score, and empty input gives empty output. Existing columns with the
    output names are overwritten, and all others pass through without being read.
    """
    return with_text_columns(docs, "score double, attention array<float>", model.score)


def fit(
    sample: LabelledTexts,
    hidden_dim: int = 24,
    steps: int = 500,
    batch_size: int = 64,
    seed: int = 0,
) -> AttentionModel:
    if len(set(sample.labels)) < 2:
        return AttentionModel(None, float(sample.labels.all()))
    chunk_bags = [
        extract_passage_features(texts) for texts in iter_chunks(sample.texts)
    ]
    bags = Bags(*map(np.concatenate, zip(*chunk_bags)))
    rng = np.random.default_rng(seed)
    shapes = {
        "encoder": (bags.features.shape[1], hidden_dim),
        "content": (hidden_dim, hidden_dim // 2),
        "gate": (hidden_dim, hidden_dim // 2),
        "attention": (hidden_dim // 2,),
        "output": (hidden_dim,),
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    model = AttentionModel(
        weights | {"encoder_bias": np.zeros(hidden_dim), "output_bias": np.zeros(1)}
    )
    optimiser = Adam(model.weights, rate=0.01, decay=0.1)
    for _ in range(steps):
        batch_indices = sample_balanced_batch(sample.labels, batch_size, rng)
        optimiser.step(
            model.gradients(bags.take(batch_indices), sample.labels[batch_indices])
        )
    return model


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split texts evenly into passages of at most `PASSAGE_WORDS` and build frequency features."""
    words = split_words(texts)
    counts = -(-words.counts // PASSAGE_WORDS)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    positions = concat_ranges(0 * counts, counts)
    starts = (
        words.starts[text_indices]
        + positions * words.counts[text_indices] // counts[text_indices]
    )
    passages = TokenizedTexts(
        words.vocabulary, words.ids, np.append(starts, len(words.ids))
    )
    passage_indices = passages.owners

    def histogram(vocab_buckets: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = (
            passage_indices * num_buckets + vocab_buckets.astype(np.int64)[words.ids]
        )
        return np.bincount(flat_indices, minlength=len(starts) * num_buckets).reshape(
            -1, num_buckets
        )

    shape_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    shape_masks += [
        predicate(words.vocabulary)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_title)
    ]
    lengths = np.clip(
        pc.utf8_length(words.vocabulary).to_numpy(), 1, MAX_COUNTED_WORD_LENGTH
    )
    repeats_previous = np.diff(words.ids, prepend=-1) == 0
    repeats_previous[starts] = False
    surface_counts = [
        *[
            passages.totals(mask.to_numpy(zero_copy_only=False)[words.ids])
            for mask in shape_masks
        ],
        passages.totals(repeats_previous),
        passages.counts - np.bincount(passages.bags()[0], minlength=len(starts)),
    ]
    feature_counts = np.hstack(
        [
            SURFACE_WEIGHT * np.column_stack(surface_counts),
            histogram(lengths - 1, MAX_COUNTED_WORD_LENGTH),
            histogram(
                hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_BUCKETS,
                WORD_BUCKETS,
            ),
        ]
    )
    # Frequencies from very short passages are noisy, so shrink them towards 0.
    denominators = np.maximum(passages.counts, PASSAGE_WORDS // 4)
    return Bags((feature_counts / denominators[:, None]).astype(np.float32), counts)
