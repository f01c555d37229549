"""Shared training utilities for the small neural classifiers: bounded sampling and an optimiser."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from kerbline.llm.columns import WORD_PATTERN
from kerbline.storage.scratch import cached


class SampleLimits(NamedTuple):
    """Maximum number of documents and bytes of text in a training sample."""

    rows: int = 12_000
    bytes: int = 24_000_000


class LabelledTexts(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> LabelledTexts:
    """Sample full texts with their 0/1 `label`, capping each class at half of `limits`.

    Sampling is hash-based, so it doesn't depend on partitioning. Examples are deduplicated by text
    and label. Texts with no words and rows with no ID or label are excluded.
    """
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limits.rows // 2)
        for label in (0, 1)
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .select(
            xxhash64("text", "label").alias("key"),
            when(col("text").rlike(WORD_PATTERN), octet_length("text")).alias("bytes"),
            col("label").cast("int"),
            make_valid_utf8("text").alias("text"),
        )
    )
    with cached(candidates):
        remaining_bytes = [limits.bytes // 2] * 2
        keys = []
        sizes = (
            candidates.drop("text")
            .dropna()
            .distinct()
            .orderBy("key")
            .limit(limits.rows)
        )
        for key, size, label in sizes.collect():
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                keys.append(key)
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"key": pa.array(keys, pa.int64())})
        )
        sample_df = candidates.join(broadcast(keys_df), "key").dropDuplicates(["key"])
        sample = sample_df.toArrow().sort_by("key")
    return LabelledTexts(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sample_balanced_batch(
    labels: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the indices of `size` examples, half from each class."""
    return np.concatenate(
        [rng.choice(np.flatnonzero(labels == y), size // 2) for y in (0, 1)]
    )


def predicted(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(
        self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0
    ) -> None:
        self.weights = weights
        self.rate = rate
        self.decay = decay
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            update = mean / (rms + 1e-6) + self.decay * self.weights[name]
            self.weights[name] -= self.rate * update
