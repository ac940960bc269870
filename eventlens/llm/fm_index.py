"""A bidirectional FM-index over word ids (Ferragina and Manzini, 2000; Lam et al., 2009), for enumerating n-grams.

A phrase is represented by two suffix array intervals of equal size, one for the text and one for the reversed text.
The Burrows-Wheeler transform (BWT) holds the preceding words in the first interval and the following words in the
second. Each such word gives the intervals of an extended phrase, whose size is its count, with no further comparisons.

Suffixes are sorted only to the depth the longest phrase needs, and all phrases of one length are extended in one step.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

# Separator id that no phrase may span. Every text ends with it.
BREAK = 0


class PhraseIntervals(NamedTuple):
    """Distinct phrases of one length: `words[k]` holds the k-th id of each, and `counts` their interval sizes."""

    words: list[np.ndarray]
    counts: np.ndarray
    starts: np.ndarray
    reversed_starts: np.ndarray

    def mirrored(self) -> Self:
        """Return the same phrases as they appear in the reversed text."""
        return PhraseIntervals(
            self.words[::-1], self.counts, self.reversed_starts, self.starts
        )


class BidirectionalIndex:
    """An index over one text of fewer than two billion `ids`, for phrases of up to `max_words` words."""

    def __init__(self, ids: np.ndarray, max_words: int) -> None:
        self._size, self._max_words = len(ids), max_words
        self._forward = _DirectionalIndex(ids, max_words - 1)
        self._backward = _DirectionalIndex(ids[::-1], max_words - 1)

    def ngrams(self) -> Iterator[PhraseIntervals]:
        """Yield all phrases by increasing length, alternating left and right extension so each is generated once."""
        phrases = PhraseIntervals([], *np.array([[self._size], [0], [0]], np.int32))
        for length in range(self._max_words):
            phrases = (
                self.extend_right(phrases) if length % 2 else self.extend_left(phrases)
            )
            yield phrases

    def extend_left(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Return every one-word left extension of `phrases` that occurs in the text."""
        return self._forward.prepend(phrases)

    def extend_right(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Return every one-word right extension of `phrases` that occurs in the text."""
        return self._backward.prepend(phrases.mirrored()).mirrored()


class _DirectionalIndex:
    """One direction of the index: the first id of each sorted suffix, and the row of the suffix that follows it."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        # Last-to-first (LF) mapping: equal ids have the same relative order in the BWT and in the first column.
        self._first_ids, self._next_rows = _sort_with_indices(
            burrows_wheeler(ids, depth)
        )

    def prepend(self, phrases: PhraseIntervals) -> PhraseIntervals:
        """Run one backward search step for every interval and every id in its BWT range."""
        interval_ids = _map_rows_to_intervals(
            phrases.starts, phrases.counts, len(self._next_rows)
        )[self._next_rows]
        is_boundary = (interval_ids[1:] != interval_ids[:-1]) | (
            self._first_ids[1:] != self._first_ids[:-1]
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], is_boundary, [True]])
        ).astype(np.int32)
        runs = np.flatnonzero(interval_ids[boundaries[:-1]] >= 0)
        starts = boundaries[runs]
        counts = boundaries[runs + 1] - boundaries[runs]
        parents, ids = interval_ids[starts], self._first_ids[starts]

        # In the opposite direction, a phrase's extensions partition its interval in the order of their new ids.
        sorted_parents, order = _sort_with_indices(parents)
        offsets = np.empty_like(starts)
        offsets[order] = (
            _exclusive_prefix_sum(counts[order])
            - _exclusive_prefix_sum(phrases.counts)[sorted_parents]
        )
        valid = np.flatnonzero(ids != BREAK)
        parents = parents[valid]
        words = [ids[valid], *(column[parents] for column in phrases.words)]
        return PhraseIntervals(
            words,
            counts[valid],
            starts[valid],
            phrases.reversed_starts[parents] + offsets[valid],
        )


def burrows_wheeler(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the id preceding each suffix of the circular text, with suffixes sorted by their first `depth` ids."""
    keys = np.zeros(len(ids), np.int64)
    n_keys = 1
    n_ids = int(ids.max()) + 1
    for offset in (*range(depth), -1):
        if n_keys * n_ids >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
            n_keys = len(ids)
        keys = keys * n_ids + np.roll(ids, -offset)
        n_keys = n_keys * n_ids
    keys.sort()
    return keys % n_ids


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted values and their original indices. Sorting packed pairs is much faster than `np.argsort`."""
    packed = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _map_rows_to_intervals(
    starts: np.ndarray, counts: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the index of the interval containing each row, or -1 if there is none. Intervals must be disjoint."""
    deltas = np.zeros(n_rows + 1, np.int32)
    labels = np.arange(1, len(starts) + 1, dtype=np.int32)
    deltas[starts] = labels
    deltas[starts + counts] -= labels
    return np.cumsum(deltas[:-1], dtype=np.int32) - 1


def _exclusive_prefix_sum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts, dtype=np.int32) - counts
