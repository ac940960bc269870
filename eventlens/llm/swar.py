"""Find line, word and character boundaries in UTF-8 eight bytes at a time using SWAR (SIMD within a register).

Bytes are viewed as little-endian 64-bit words. A byte is *marked* by setting its high bit with whole-word arithmetic.
Counting marks (rank) and locating the n-th one (select) then need a popcount per word and a search (Vigna, 2008).
"""

import numpy as np

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)


def as_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into 64-bit words, padding with at least one zero byte so that the end offset is addressable."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def line_ends(words: np.ndarray) -> np.ndarray:
    """Mark the line feed bytes."""
    return _equal_to(words, 0x0A)


def character_ends(words: np.ndarray) -> np.ndarray:
    """Mark each byte that is not followed by a continuation byte (10xxxxxx)."""
    return ~_shift_marks_to_previous_byte(words & ~(words << 1)) & _HIGH_BITS


def word_ends(words: np.ndarray) -> np.ndarray:
    """Mark the last byte of each ASCII whitespace run, so that a word includes its trailing whitespace."""
    whitespace = _equal_to(words, 0x20) | _less_than(words, 0x0E) & ~_less_than(
        words, 0x09
    )
    return whitespace & ~_shift_marks_to_previous_byte(whitespace)


class RankSelectIndex:
    """Rank/select index over `marks`, with additional marks at the byte offsets in `also`."""

    def __init__(self, marks: np.ndarray, also: np.ndarray) -> None:
        self._marks = marks.astype("<u8")
        self._marks.view(np.uint8)[also] = 0x80
        counts = np.bitwise_count(self._marks)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of marks before each byte offset."""
        lower_bits = (1 << (offsets % 8 * 8).astype(np.uint64)) - 1
        return self._before[offsets // 8] + np.bitwise_count(
            self._marks[offsets // 8] & lower_bits
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the byte offset of the mark at each zero-based rank."""
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        # Multiplying gives per-byte prefix counts. Bytes whose count is at most the in-word rank precede the mark.
        prefix_counts = (self._marks[word_indices] >> 7) * _LOW_BITS
        in_word_ranks = (ranks - self._before[word_indices]).astype(
            np.uint64
        ) * _LOW_BITS
        return word_indices * 8 + np.bitwise_count(
            (in_word_ranks | _HIGH_BITS) - prefix_counts & _HIGH_BITS
        )


def _less_than(words: np.ndarray, byte: int) -> np.ndarray:
    """Mark bytes less than `byte`, which must be ASCII. Setting the high bits first prevents borrows across bytes."""
    return ~((words | _HIGH_BITS) - _LOW_BITS * byte | words) & _HIGH_BITS


def _equal_to(words: np.ndarray, byte: int) -> np.ndarray:
    return _less_than(words ^ _LOW_BITS * byte, 1)


def _shift_marks_to_previous_byte(marks: np.ndarray) -> np.ndarray:
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted
