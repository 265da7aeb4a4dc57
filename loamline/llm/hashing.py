"""Vectorised hashing of short integer sequences and their single-edit variants.

A sequence's hash is the sum of its values times pseudorandom per-position weights, modulo 2^64.
An edit shifts later values by at most one position, so cumulative sums give each variant in O(1).
"""

import numpy as np


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing step (Steele, Lea and Flood, 2014) to each integer."""
    mixed = numbers.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class SequenceHasher:
    """Hashes non-empty sequences concatenated in ``values``. Trailing zeros do not affect a hash.

    The edit methods return one hash per value: that of its sequence after an edit at its position.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values.astype(np.uint64)
        self.lengths = lengths
        self.places = positions_within_runs(lengths)
        self.factors = splitmix64(np.arange(lengths.max(initial=0) + 2))
        suffix_hashes = self.tails(0)
        self.hashes = suffix_hashes[self.places == 0]
        self.heads = np.repeat(self.hashes, lengths) - suffix_hashes

    def terms(self, values: np.ndarray | int, shift: int) -> np.ndarray:
        return self.factors[self.places + (1 + shift)] * values

    def tails(self, shift: int) -> np.ndarray:
        """Return the hash contribution of each suffix when shifted by ``shift`` positions."""
        terms = self.terms(self.values, shift)
        sums = np.cumsum(terms)
        return np.repeat(sums[np.cumsum(self.lengths) - 1], self.lengths) - sums + terms

    def opens_run(self) -> np.ndarray:
        """Flag the start of each run of equal values; all deletions in a run are equivalent."""
        return (self.places == 0) | (self.values != np.roll(self.values, 1))

    def deleted(self) -> np.ndarray:
        return self.heads + self.tails(-1) - self.terms(self.values, -1)

    def replaced(self, value: int) -> np.ndarray:
        return np.repeat(self.hashes, self.lengths) + self.terms(value - self.values, 0)

    def inserted(self, value: int) -> np.ndarray:
        return self.heads + self.terms(value, 0) + self.tails(1)
