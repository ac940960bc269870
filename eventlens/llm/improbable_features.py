"""Select statistically improbable byte windows as text features (Roussev, 2010).

Each window is assigned a class by its Shannon entropy, and rarer classes take precedence. Each run of consecutive
windows votes for its rarest window, and windows with enough votes become the text's features. Selection depends only
on nearby bytes, so a passage has the same features regardless of its position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.batches import flatten_bytes
from eventlens.llm.terms import mix64

N_CLASSES = 1001

# Never occurs in valid UTF-8. Separates texts and pads those shorter than a window.
_PADDING_BYTE = b"\xff"
# Windows per chunk: small enough to fit in the CPU cache and for each index to fit in `_PLACE_BITS` bits.
_STRIP, _PLACE_BITS = 1 << 16, 22
# Entropies are summed in fixed point so that rounding error from earlier bytes cannot affect a window's class.
_UNITS_PER_BIT = 1 << 16


class Windows:
    """Sliding windows of `width` bytes over a batch of texts. Shorter texts have one window; empty texts have none."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        # Separate texts with three window widths of padding so that no run of windows spans two texts.
        padding = (
            pa.scalar(_PADDING_BYTE * size, texts.type)
            for size in (width, 2 * width, 0)
        )
        self._data, offsets = flatten_bytes(
            pc.binary_join_element_wise(next(padding), texts, *padding)
        )
        self._width = width
        self._starts = offsets[:-1] + width
        sizes = np.diff(offsets) - 3 * width
        edges = np.column_stack(
            [
                self._starts,
                self._starts + np.where(sizes > 0, np.maximum(1, sizes - width + 1), 0),
            ]
        )
        run_lengths = np.diff(edges.ravel(), prepend=0, append=len(self._data))
        self._is_window = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)

    def class_counts(self) -> np.ndarray:
        """Count the windows in each entropy class."""
        counts = np.zeros(N_CLASSES, np.int64)
        for _, classes in self._strips(overlap=0):
            counts += np.bincount(classes, minlength=N_CLASSES)[:N_CLASSES]
        return counts

    def features(self, precedence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each selected window, in order. Lower `precedence` means a rarer class.

        Each run of `width` consecutive windows votes for its rarest, with ties going to the first. A feature needs a
        quarter of its possible votes. Runs may extend past the ends of a text, so its rarest window is always selected.
        """
        min_votes = self._width // 4
        positions = [np.zeros(0, np.int64)]
        ranks = np.append(precedence, N_CLASSES).astype(np.uint32) << _PLACE_BITS
        for start, classes in self._strips(overlap=self._width + min_votes):
            minima = _sliding_minimum(
                ranks[classes] | np.arange(len(classes), dtype=np.uint32), self._width
            )
            # Votes for a window are consecutive, so its run length is its vote count.
            run_bounds = np.flatnonzero(
                np.concatenate([[True], minima[1:] != minima[:-1], [True]])
            )
            candidates = minima[run_bounds[:-1][np.diff(run_bounds) >= min_votes]]
            positions.append(
                start
                + (candidates[candidates < ranks[-1]] % (1 << _PLACE_BITS)).astype(
                    np.int64
                )
            )
        selected = np.sort(np.concatenate(positions))
        selected = selected[np.diff(selected, prepend=-1) > 0]
        return np.searchsorted(self._starts, selected, "right") - 1, self._hashes(
            selected
        )

    def _strips(self, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and per-position classes, using `N_CLASSES` where no window starts."""
        for start in range(0, len(self._data) - self._width, _STRIP):
            classes = entropy_classes(
                self._data[start : start + _STRIP + overlap + self._width - 1],
                self._width,
            )
            yield start, np.where(
                self._is_window[start : start + len(classes)], classes, N_CLASSES
            )

    def _hashes(self, positions: np.ndarray) -> np.ndarray:
        words = np.ndarray(max(0, len(self._data) - 7), "<u8", self._data, strides=1)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self._width, 8):
            hashes = mix64(hashes ^ words[positions + offset])
        return hashes


def entropy_classes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's entropy in thousandths of the maximum for `width` bytes.

    Entropy is derived from a rolling sum of n log n over the window's byte counts. Each step updates the sum only for
    the outgoing and incoming bytes, based on how often each occurs in the rest of the window.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, width):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    counts = np.arange(width + 1)
    terms = np.rint(counts * np.log2(np.maximum(1, counts)) * _UNITS_PER_BIT).astype(
        np.int64
    )
    increments = np.diff(terms)
    deltas = increments.take(matches_before)
    deltas[width:] -= increments.take(matches_after[:-width])
    return (terms[-1] - deltas.cumsum()[width - 1 :]) * (N_CLASSES - 1) // terms[-1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` values. Each pass doubles the span that an entry covers."""
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
