"""Language identification for multilingual documents, with per-language proportions.

Each language is modelled by its hashed character n-gram counts, which give every word a likelihood
under every language. Expectation-maximisation (EM) then estimates the mixture proportions that best
explain a document's words. Languages are added greedily for as long as each one's log-likelihood
gain exceeds a penalty (Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from kerbline.llm.chunks import CHUNK_BYTES, iter_chunks, with_text_columns
from kerbline.llm.words import combine_hashes, offsets, split_words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 1 << 16
# The model has `NUM_BUCKETS` values per language, so this bounds the data collected to the driver
# and sent to executors.
MAX_LANGUAGES = 500
EM_STEPS = 8
# Probability that a word, such as a name, is foreign to its text. Caps any one word's influence.
NOISE_PROBABILITY = 1e-3


class _Evidence(NamedTuple):
    """Distinct words of a batch, grouped by text, with one row of `likelihoods` per language."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def where(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.counts)
        return _Evidence(
            self.likelihoods[:, word_mask],
            self.weights[word_mask],
            self.counts[text_mask],
        )

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_word, offsets(self.counts)[:-1], axis=-1)

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's `allowed` languages; return proportions and log-likelihoods."""
        proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(EM_STEPS):
            joint = self.likelihoods * np.repeat(proportions, self.counts, axis=1)
            marginal = joint.sum(axis=0)
            expected_counts = self.sums(joint * (self.weights / marginal))
            proportions = expected_counts / expected_counts.sum(axis=0)
        return proportions, self.sums(self.weights * np.log(marginal))


@dataclass(frozen=True)
class LanguageModel:
    """N-gram mixture model for language identification.

    Each additional language must raise the log-likelihood by more than `penalty` times the log of
    the text length.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    penalty: float = 4.0

    def identify(self, texts: pa.Array) -> dict[str, object]:
        proportions = np.zeros((len(self.languages) + 1, len(texts)))
        scores = np.zeros(len(texts))
        if self.languages and (evidence := self._evidence(texts)).counts.any():
            has_letters = evidence.counts > 0
            proportions[1:, has_letters], scores[has_letters] = self._select(
                evidence.where(has_letters)
            )
        labels = np.array([UNDETERMINED, *self.languages], object)
        text_ids, lang_ids = np.nonzero(proportions.T)
        starts = offsets(np.count_nonzero(proportions, axis=0))
        return {
            "lang_pred": labels[proportions.argmax(axis=0)],
            "score": scores,
            "languages": pa.ListArray.from_arrays(
                starts, pa.array(labels[lang_ids], pa.string())
            ),
            "proportions": pa.ListArray.from_arrays(
                starts, proportions[lang_ids, text_ids]
            ),
        }

    def _evidence(self, texts: pa.Array) -> _Evidence:
        words = split_words(texts)
        ngram_word_ids, buckets = _hash_ngrams(words.vocabulary)
        ngram_counts = np.bincount(ngram_word_ids, minlength=len(words.vocabulary))
        log_probs = [
            np.bincount(ngram_word_ids, row[buckets], len(ngram_counts))
            for row in self.log_chances
        ]
        # Each letter appears in n-grams of every length, so rescale to avoid overcounting it.
        likelihoods = (
            np.exp((log_probs - np.max(log_probs, axis=0)) / MAX_NGRAM_LENGTH)
            + NOISE_PROBABILITY
        )
        text_ids, word_ids, term_freqs = words.bags()
        has_letters = ngram_counts[word_ids] > 0
        text_ids = text_ids[has_letters]
        word_ids = word_ids[has_letters]
        term_freqs = term_freqs[has_letters]
        # Weight a long run of letters as several words, to handle scripts without spaces.
        weights = term_freqs * np.maximum(
            ngram_counts[word_ids] / (10 * MAX_NGRAM_LENGTH), 1
        )
        return _Evidence(
            likelihoods.astype(np.float32).take(word_ids, axis=1),
            weights.astype(np.float32),
            np.bincount(text_ids, minlength=len(texts)),
        )

    def _select(self, evidence: _Evidence) -> tuple[np.ndarray, np.ndarray]:
        """Greedily select each text's languages.

        Return their proportions, and the primary language's proportion in the all-language fit.
        """
        text_ids = np.arange(len(evidence.counts))
        full_mixture, max_loglik = evidence.fit(
            np.ones((len(self.languages), len(text_ids)))
        )
        monolingual_loglik = evidence.sums(
            evidence.weights * np.log(evidence.likelihoods)
        )
        proportions = np.zeros(monolingual_loglik.shape)
        best_loglik = monolingual_loglik.max(axis=0)
        proportions[monolingual_loglik.argmax(axis=0), text_ids] = 1
        min_gain = self.penalty * np.log1p(evidence.sums(evidence.weights))
        active = np.ones(len(text_ids), bool)
        for _ in self.languages[1:]:
            # The all-language fit is an upper bound on the likelihood of any subset.
            active &= max_loglik - best_loglik > min_gain
            if not active.any():
                break
            allowed = proportions > 0
            allowed[np.where(allowed, -1, full_mixture).argmax(axis=0), text_ids] = True
            candidate, loglik = evidence.where(active).fit(allowed[:, active])
            accepted = loglik - best_loglik[active] > min_gain[active]
            active[active] = accepted
            proportions[:, active], best_loglik[active] = (
                candidate[:, accepted],
                loglik[accepted],
            )
        return proportions, full_mixture[proportions.argmax(axis=0), text_ids]


def train_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train on the n-gram counts of documents with non-null `text` and `lang`, excluding `und`.

    `smoothing` is the fraction of each language's probability mass spread uniformly over all
    n-grams. Languages whose texts contain no letters are omitted from the model.
    """
    labelled_docs = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    counts = (
        labelled_docs.where(col("lang") != UNDETERMINED)
        .mapInArrow(_count_ngrams, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .limit(MAX_LANGUAGES * NUM_BUCKETS + 1)
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    freqs = np.zeros((len(languages), NUM_BUCKETS))
    lang_ids = pc.index_in(counts["lang"], languages).to_numpy()
    freqs[lang_ids, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    probs = (1 - smoothing) * freqs / freqs.sum(
        axis=1, keepdims=True
    ) + smoothing / NUM_BUCKETS
    return LanguageModel(tuple(languages.to_pylist()), np.log(probs).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `languages`, `proportions`, `lang_pred` and `score`, computed from each full text.

    `lang_pred` is the primary language, with ties broken by name. `score` is its proportion when
    all languages are allowed. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows get identical results, and empty input
    yields empty output. Existing output columns are overwritten; all others pass through unread.
    """
    schema = "lang_pred string, score double, languages array<string>, proportions array<double>"
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 32)
    return with_text_columns(docs, schema, model.identify, chunk_bytes)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            totals = np.zeros(NUM_BUCKETS)
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = split_words(texts)
                ngram_word_ids, buckets = _hash_ngrams(words.vocabulary)
                term_freqs = np.bincount(words.ids, minlength=len(words.vocabulary))
                totals += np.bincount(buckets, term_freqs[ngram_word_ids], NUM_BUCKETS)
            nonzero = np.flatnonzero(totals)
            columns = [
                pa.repeat(lang, len(nonzero)),
                nonzero,
                totals[nonzero].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["lang", "bucket", "n"])


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and bucket of each letter n-gram in the lowercased, space-padded words."""
    lowered = pc.utf8_lower(vocabulary)
    joined = (
        " ".join(["", *lowered.to_numpy(zero_copy_only=False)]) + " " * MAX_NGRAM_LENGTH
    )
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_alpha = np.strings.isalpha(codepoints.view("<U1"))
    codepoints = (codepoints * is_alpha).astype(np.uint64)
    char_word_ids = np.repeat(
        np.arange(len(lowered)), pc.utf8_length(lowered).to_numpy() + 1
    )

    size = len(char_word_ids)
    hashes = np.zeros(size, np.uint64)
    ngram_word_ids = []
    buckets = []
    for last in range(MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, codepoints[last : last + size] + np.uint64(1))
        inner = [is_alpha[i : i + size] for i in range(1, last)]
        valid = (
            np.all(inner, axis=0)
            if inner
            else is_alpha[:size] | is_alpha[last : last + size]
        )
        ngram_word_ids.append(char_word_ids[valid])
        buckets.append(hashes[valid].astype(np.int64) & (NUM_BUCKETS - 1))
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)
