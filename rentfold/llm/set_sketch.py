"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum of a set's exponentially distributed hash values, quantised to a
power of `BASE` to fit in 16 bits. The register-wise maximum of two sketches is the sketch of the
union, and the probability that two registers are equal approximates the Jaccard similarity.
"""

from functools import reduce

import numpy as np

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20
ELEMENT_BATCH_SIZE = 256
HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 2**32, NUM_REGISTERS, np.uint32) | 1
)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of 64-bit hashes. The empty set gives all zeros."""
    if not len(elements):
        return np.zeros(NUM_REGISTERS, np.uint16)
    odd_hashes = (elements >> np.uint64(32)).astype(np.uint32)[:, None] | 1
    batches = (
        odd_hashes[i : i + ELEMENT_BATCH_SIZE]
        for i in range(0, len(odd_hashes), ELEMENT_BATCH_SIZE)
    )
    min_hashes = reduce(
        np.minimum, ((batch * HASH_MULTIPLIERS).min(axis=0) for batch in batches)
    )
    exponential = np.log1p(min_hashes / -(2.0**32)) / -RATE
    return np.clip(1 - np.log(exponential) / np.log(BASE), 0, 2**16 - 1).astype(
        np.uint16
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the row-wise maximum-likelihood Jaccard estimate for two matrices of sketches of non-empty sets.

    The likelihood models the counts of greater, smaller and equal registers, given both set sizes.
    It is concave, so bisection on its slope finds the maximum.
    """
    num_greater = (left > right).sum(axis=1)
    num_smaller = (left < right).sum(axis=1)
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u

    def log_likelihood(jaccard: np.ndarray) -> np.ndarray:
        p_greater, p_smaller = (
            np.log1p(diff_fraction * (1 / BASE - 1)) / -np.log(BASE)
            for diff_fraction in (u - v * jaccard, v - u * jaccard)
        )
        return (
            num_greater * np.log(p_greater)
            + num_smaller * np.log(p_smaller)
            + (NUM_REGISTERS - num_greater - num_smaller)
            * np.log1p(-p_greater - p_smaller)
        )

    low = np.zeros(len(u))
    width = np.minimum(u / v, v / u)
    for _ in range(9):
        width = width / 2
        low += width * (
            log_likelihood(low + 1.01 * width) > log_likelihood(low + width)
        )
    return low + width / 2
