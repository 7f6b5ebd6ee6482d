"""Vectorized word operations on batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from slaterank.llm.batches import lengths_to_offsets, offsets_to_segment_ids

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


@dataclass(frozen=True)
class Words:
    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # all words in order, as vocabulary indices
    offsets: (
        np.ndarray
    )  # start offset of each text in ``codes``, plus the final end offset

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= empty_indices.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text. Expects one value per element of ``codes``."""
        return np.bincount(
            offsets_to_segment_ids(self.offsets), values, len(self.counts)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the window starting at each word, and a mask of full windows.

        Each window spans ``width`` words and is truncated at the end of its text.
        """
        word_hashes = self.vocabulary_hashes()[self.codes]
        n_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes.copy()
        for step in range(1, width):
            extended_hashes = hashes[:-step] * ODD_MULTIPLIER + word_hashes[step:]
            np.copyto(hashes[:-step], extended_hashes, where=n_remaining[:-step] > step)
        return hashes, n_remaining >= width


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of ``values``, returning the new values and offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1]) + 1
    duplicate_indices = duplicate_indices[~np.isin(duplicate_indices, offsets)]
    return np.delete(
        values, duplicate_indices
    ), offsets - duplicate_indices.searchsorted(offsets)
