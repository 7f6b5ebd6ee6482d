"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a selector in its top four bits that splits the 60-bit payload into equal-width
slots. Words never cross the boundary of a block of ``BLOCK_VALUES`` values, so encoding is
vectorized across blocks and each block can be decoded independently from its offset.

A single large id would widen every slot in its word. Ids at or above the escape value are therefore
stored as that value, and the excess is written to a second stream.
"""

from dataclasses import dataclass

import numpy as np

from slaterank.llm.batches import lengths_to_offsets

# Values per word and bits per value for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_VALUES = 1024
NO_ESCAPE = 2**32

_PAYLOAD_BITS = np.uint64(60)
_ESCAPE_CANDIDATES = [NO_ESCAPE, *(2**bits - 1 for bits in (20, 15, 12, 10, 8, 4))]
_TRIAL_SAMPLE_SIZE = 8 * BLOCK_VALUES


@dataclass(frozen=True)
class PackedIds:
    escape: int
    words: np.ndarray
    block_offsets: (
        np.ndarray
    )  # word offset of each block, followed by the total word count
    excess_words: np.ndarray
    excess_block_offsets: np.ndarray
    escapes_before: (
        np.ndarray
    )  # number of escaped ids before each block, followed by the total

    @classmethod
    def of(cls, ids: np.ndarray, escape: int | None = None) -> "PackedIds":
        """Pack uint32 ids. The default escape is the one that best compresses the first blocks."""
        if escape is None:
            sample = ids[:_TRIAL_SAMPLE_SIZE]
            escape = min(
                _ESCAPE_CANDIDATES, key=lambda value: cls.of(sample, value).n_words
            )
        escaped_positions = np.flatnonzero(ids >= escape)
        capped = np.minimum(ids, min(escape, NO_ESCAPE - 1))
        words, block_offsets = pack(capped)
        escapes_before = escaped_positions.searchsorted(
            np.arange(len(block_offsets)) * BLOCK_VALUES
        )
        excess = ids[escaped_positions] - capped[escaped_positions]
        return cls(escape, words, block_offsets, *pack(excess), escapes_before)

    @property
    def n_words(self) -> int:
        return len(self.words) + len(self.excess_words)

    def decode(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode the ids in blocks ``[first_block, end_block)``, or in all blocks by default."""
        end_block = len(self.block_offsets) - 1 if end_block is None else end_block
        ids = unpack(
            self.words[self.block_offsets[first_block] : self.block_offsets[end_block]]
        )
        start, stop = self.escapes_before[[first_block, end_block]].tolist()
        low, high = self.excess_block_offsets[
            [start // BLOCK_VALUES, -(-stop // BLOCK_VALUES)]
        ]
        excess = unpack(self.excess_words[low:high])[start % BLOCK_VALUES :]
        ids[ids == self.escape] += excess[: stop - start]
        return ids


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack uint32 values into 64-bit words and return the words and block offsets."""
    selectors = _choose_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_VALUES > 0]
        positions = positions[positions < len(values)]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, slots, shifts, _ in _iter_layouts(selectors):
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts, axis=0
        )
    return words, np.append(starts.searchsorted(block_starts), len(words))


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], "<u4")
    for word_indices, slots, shifts, mask in _iter_layouts(selectors):
        values[offsets[word_indices] + slots] = (words[word_indices] >> shifts) & mask
    return values


def _iter_layouts(selectors: np.ndarray):
    """Yield word indices, a column vector of slots, bit shifts and a mask per selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        slots = np.arange(COUNTS[selector])[:, None]
        width = int(WIDTHS[selector])
        shifts = (slots * width).astype(np.uint64)
        yield np.flatnonzero(selectors == selector), slots, shifts, np.uint64(
            2**width - 1
        )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    widths = np.frexp(values)[1].astype(np.uint8)
    # Bit width needed to add each value to a word. The sentinel 255 never fits, so words stop at
    # block boundaries and at the end of the input.
    lookahead_widths = np.concatenate([widths, np.full(COUNTS[0], 255, np.uint8)])
    lookahead_widths[::BLOCK_VALUES] = 255
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    prev_count = 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        for step in range(prev_count, count):
            np.maximum(widths, lookahead_widths[step : step + len(values)], out=widths)
        fits, prev_count = widths <= width, count
        if not fits.any():
            break
        selectors -= fits
    return selectors
