"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

For each register, every set element is hashed to an exponentially distributed sample. The register
stores only the quantized logarithm of the minimum sample. The probability that two sets match in a
register approximates their Jaccard similarity, and the sketch of a union is the register-wise
maximum.
"""

import math

import numpy as np

NUM_REGISTERS = 240
REGISTER_TYPE = np.dtype("<u2")

# The paper's parameters for two-byte registers: the logarithm base and the exponential rate.
_BASE = 1.001
_RATE = 20

_MULTIPLIERS = (
    np.random.default_rng(2021).integers(
        2**32, size=(NUM_REGISTERS, 1), dtype=np.uint32
    )
    | 1
)
_ELEMENTS_PER_BATCH = 1 << 15
_SEARCH_STEPS = 30


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per segment of 64-bit hashes. Empty segments yield all zeros."""
    sketches = np.zeros((len(offsets) - 1, NUM_REGISTERS), REGISTER_TYPE)
    seeds = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    for start in range(0, len(seeds), _ELEMENTS_PER_BATCH):
        batch = seeds[start : start + _ELEMENTS_PER_BATCH]
        batch_offsets = np.clip(offsets - start, 0, len(batch))
        set_ids = np.flatnonzero(np.diff(batch_offsets))
        starts = batch_offsets[set_ids]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(batch * multiplier, starts)
                for multiplier in _MULTIPLIERS
            ],
            axis=1,
        )
        samples = -np.log1p(min_hashes / -(2.0**32)) / _RATE
        registers = np.floor(1 - np.log(samples) / math.log(_BASE))
        sketches[set_ids] = merge_sketches(
            sketches[set_ids], np.clip(registers, 0, np.iinfo(REGISTER_TYPE).max)
        )
    return sketches


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketches of the pairwise set unions."""
    return np.maximum(first, second)


class JointEstimate:
    """Row-wise Jaccard similarity estimator for two arrays of sketches with known set sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._above = (first > second).sum(axis=1)
        self._below = (first < second).sum(axis=1)
        self._share = first_sizes / (first_sizes + second_sizes)
        self._ceiling = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_register_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(
                _BASE
            )

        p_above = prob_register_greater(self._share)
        p_below = prob_register_greater(1 - self._share)
        n_equal = NUM_REGISTERS - self._above - self._below
        unequal_log_likelihood = self._above * np.log(p_above) + self._below * np.log(
            p_below
        )
        return unequal_log_likelihood + n_equal * np.log1p(-p_above - p_below)

    def similarity(self) -> np.ndarray:
        """Estimate Jaccard similarity by maximizing the concave log-likelihood (ternary search)."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, sigmas: float = 5) -> np.ndarray:
        """Return False where set sizes or a likelihood-ratio test rule out reaching ``threshold``.

        ``sigmas`` is the test's rejection cutoff in standard deviations.
        """
        mle = self.similarity()
        constrained_mle = np.maximum(mle, threshold)
        deviance = 2 * (self.log_likelihood(mle) - self.log_likelihood(constrained_mle))
        return (self._ceiling >= threshold) & (deviance <= sigmas**2)
