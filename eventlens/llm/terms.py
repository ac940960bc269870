"""Hash the words and symbols of a text without allocating a Python object per token."""

import unicodedata

import numpy as np

SPACE, WORD, SYMBOL = range(3)

# Character classes for the Basic Multilingual Plane. Higher code points, mostly emoji, clip to the last entry (SYMBOL).
_CHAR_CLASSES = np.array(
    [
        (
            SPACE
            if character.isspace()
            else WORD if unicodedata.category(character)[0] in "LMN" else SYMBOL
        )
        for character in map(chr, range(1 << 16))
    ],
    np.int8,
)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class TokenRuns:
    """Runs of word characters or symbols in a text. Run `i` has class `kinds[i]` and spans `starts[i]` to `ends[i]`."""

    def __init__(self, text: str) -> None:
        self.points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        char_classes = _CHAR_CLASSES.take(self.points, mode="clip")
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        token_indices = np.flatnonzero(char_classes[boundaries] != SPACE)
        self.starts = boundaries[token_indices]
        self.ends = boundaries[token_indices + 1]
        self.kinds = char_classes[self.starts]
        self._sums = np.cumsum(
            self.points * np.full(len(char_classes), _HASH_BASE, np.uint64).cumprod()
        )
        self._inverse_powers = np.full(
            len(char_classes), _INVERSE_HASH_BASE, np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the polynomial hash of each span from prefix sums. Equal substrings hash the same in any text."""
        return (self._sums[ends - 1] - self._sums[starts - 1]) * self._inverse_powers[
            starts
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_buckets(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of 2 ** `n_bits` buckets."""
    return ((hashes ^ hashes >> 32) * _HASH_BASE >> (64 - n_bits)).astype(np.int32)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. Much faster than `np.unique` on short arrays."""
    values, is_boundary = np.sort(values), np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
