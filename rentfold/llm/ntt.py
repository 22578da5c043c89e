"""Number-theoretic transforms (NTT) for exact, batched integer convolution."""

import numpy as np

# Maps each prime to a primitive root. All primes are below 2**31, with a large power of two dividing p - 1.
GENERATORS = {15 * 2**27 + 1: 31, 27 * 2**26 + 1: 13, 7 * 2**26 + 1: 3}
PRIMES = tuple(GENERATORS)


class Convolution:
    """Column-wise cyclic convolution modulo `prime`. The transform `size` must be a power of two.

    The forward transform produces values in bit-reversed order and the inverse consumes them in
    that order, so no reordering is needed.
    """

    def __init__(self, size: int, prime: int):
        if (prime - 1) % size:
            raise ValueError(f"{prime} has no root of unity of order {size}")
        root = pow(GENERATORS[prime], (prime - 1) // size, prime)
        self.size = size
        self._prime = np.uint64(prime)
        self._scale = np.uint64(pow(size, -1, prime))
        self._roots, self._inverse_roots = self._powers(root), self._powers(
            pow(root, -1, prime)
        )

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Convolve each column of residues in `a` with the matching column of `b`, zero-padding both to `size`."""
        spectrum = self.reduced(self._forward(a) * self._forward(b))
        return self.reduced(self._inverse(spectrum) * self._scale)

    def reduced(self, values: np.ndarray) -> np.ndarray:
        """Reduce `values` modulo the prime, in place. Division by a constant is several times faster than `%`."""
        values -= values // self._prime * self._prime
        return values

    def _powers(self, root: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while 2 * len(powers) < self.size:
            multiplier = np.uint64(pow(root, len(powers), int(self._prime)))
            powers = np.concatenate([powers, self.reduced(powers * multiplier)])
        return powers

    def _forward(self, columns: np.ndarray) -> np.ndarray:
        values = np.zeros((self.size, columns.shape[1]), np.uint64)
        values[: len(columns)] = columns
        for level in range(self.size.bit_length() - 1):
            low, high = self._halves(values, level)
            total = low + high
            difference = low + self._prime - high
            np.minimum(total, total - self._prime, out=low)
            difference *= self._roots[:: 1 << level, None]
            high[...] = self.reduced(difference)
        return values

    def _inverse(self, values: np.ndarray) -> np.ndarray:
        for level in reversed(range(self.size.bit_length() - 1)):
            low, high = self._halves(values, level)
            twiddled = self.reduced(high * self._inverse_roots[:: 1 << level, None])
            total, difference = low + twiddled, low - twiddled
            np.minimum(total, total - self._prime, out=low)
            np.minimum(difference, difference + self._prime, out=high)
        return values

    @staticmethod
    def _halves(values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        groups = values.reshape(1 << level, 2, -1, values.shape[1])
        return groups[:, 0], groups[:, 1]
