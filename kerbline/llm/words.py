"""The words of many texts as flat arrays, for work inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Text `t` consists of the words `vocabulary[ids[starts[t]:starts[t + 1]]]`.

    Whatever depends only on a word's spelling is computed once, on the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum for each text of one whole number per word."""
        return np.diff(offsets(values)[self.starts])

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the id and the count of each text's different words, ordered by text."""
        size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(self.owners * size + self.ids, return_counts=True)
        return pairs // size, pairs % size, counts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, a hash of the `length` words from it on, and whether there are so many.

        A window that would reach past the end of its text holds the words that there are.
        """
        codes = np.append(
            hash_strings(self.vocabulary)[self.ids], np.zeros(length, np.uint64)
        )
        left = np.repeat(self.starts[1:], self.counts) - np.arange(len(self.ids))
        hashes = np.zeros(len(self.ids), np.uint64)
        for step in range(length):
            hashes = combine_hashes(
                hashes, codes[step : step + len(hashes)] * (left > step)
            )
        return hashes, left >= length


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return TokenizedTexts(
        encoded.dictionary, ids[filled], offsets(filled)[pieces.offsets.to_numpy()]
    )


def normalise_words(words: pa.Array) -> pa.Array:
    """Words in lower case, with only their letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(hashes: np.ndarray, values: np.ndarray | np.uint64) -> np.ndarray:
    """Extend each 64-bit hash by one more value; their order matters."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The `counts[i]` numbers from each `starts[i]` on, one range after the other."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())
