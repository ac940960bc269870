"""Linear-time BPE tokenisation using dynamic programming over prefixes instead of iterative merging.

A piece sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
Each prefix therefore has exactly one valid last piece: among the Aho-Corasick matches ending at that position, the
one that is compatible with the last piece of the preceding prefix. A forward pass fills the table of last pieces,
and backtracking through it recovers the token ids.
"""

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from eventlens.llm.piece_model import PieceModel, flatten_bytes

# The vectorised path advances all pre-tokens one byte per NumPy step. Longer pre-tokens are too rare to benefit.
_MAX_LOCKSTEP_BYTES = 128
_MEMO_SLOTS = 4_194_301


class PrefixEncoder:
    """Per-task encoder holding the Aho-Corasick automaton and the pair compatibility caches."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._build_automaton()
        self._history = lru_cache(len(model.pieces))(self._merge_history)
        self._stay_apart = lru_cache(1 << 16)(self._test_pair)
        pair_dtype = np.min_scalar_type(-(len(model.pieces) ** 2))
        self._memo_pairs = np.full(_MEMO_SLOTS, -1, pair_dtype)
        self._memo_answers = np.zeros(_MEMO_SLOTS, bool)

    def encode(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        data, offsets = flatten_bytes(pre_tokens.cast(pa.binary()))
        starts, ends = offsets[:-1], offsets[1:]
        last_pieces = np.zeros(len(data), np.int32)
        is_long = ends - starts > _MAX_LOCKSTEP_BYTES
        self._fill_together(last_pieces, data, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            last_pieces[start:end] = self._fill_alone(data[start:end].tobytes())

        is_piece_end = np.zeros(len(data), bool)
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_piece_end[ends - 1] = True
            ends = ends - self._lengths[last_pieces[ends - 1]]
        piece_ends = np.flatnonzero(is_piece_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_ends, offsets).astype(np.int32),
            last_pieces[piece_ends],
        )

    def _fill_together(
        self,
        last_pieces: np.ndarray,
        data: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Set `last_pieces[i]` to the last piece of the prefix ending at byte `i`, vectorised across pre-tokens."""
        states = np.zeros(len(cursors), np.int32)
        depth = 0
        while (active := cursors < ends).any():
            cursors = cursors[active]
            ends = ends[active]
            depth = depth + 1
            states = self._next_state[states[active], data[cursors]]
            positions, pieces = cursors, self._longest[states]
            while len(positions):
                last_pieces[positions] = pieces
                lengths = self._lengths[pieces]
                prev_pieces = np.where(
                    lengths < depth,
                    last_pieces[positions - lengths],
                    self._model.unknown_id,
                )
                incompatible = ~self._compatible(prev_pieces, pieces)
                positions = positions[incompatible]
                pieces = self._shorter[pieces[incompatible]]
            cursors = cursors + 1

    def _fill_alone(self, pre_token: bytes) -> list[int]:
        last_pieces, state = [self._model.unknown_id], 0
        for byte in pre_token:
            state = self._next_state.item(state, byte)
            piece = self._longest.item(state)
            while not self._stay_apart(last_pieces[-self._lengths.item(piece)], piece):
                piece = self._shorter.item(piece)
            last_pieces.append(piece)
        return last_pieces[1:]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate `_test_pair` over arrays of pairs, caching the results because most pairs recur."""
        pair_keys = left.astype(np.int64) * len(self._lengths) + right
        slots = pair_keys % _MEMO_SLOTS
        results = self._memo_answers[slots]
        cache_misses = np.flatnonzero(self._memo_pairs[slots] != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_results = np.array(
                [
                    self._test_pair(*divmod(key, len(self._lengths)))
                    for key in new_keys.tolist()
                ]
            )
            results[cache_misses] = new_results[inverse]
            slots, first_indices = np.unique(new_keys % _MEMO_SLOTS, return_index=True)
            self._memo_pairs[slots], self._memo_answers[slots] = (
                new_keys[first_indices],
                new_results[first_indices],
            )
        return results

    def _test_pair(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two pieces encodes to exactly those two pieces.

        Replays the merges of both pieces, highest score first with ties going to the leftmost. The pieces are
        incompatible if the two symbols at their boundary would ever be merged next. Passing the unknown id as `left`
        means that there is no left piece.
        """
        right_steps = self._history(right)
        if left == self._model.unknown_id or not right_steps:
            return bool(right_steps)
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._model.scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece from its characters.

        Returns an empty list if the piece is unreachable by merging and so cannot occur in any encoding.
        """
        symbols = list(self._model.pieces[piece_id])
        steps = []
        while len(symbols) > 1:
            scores = [
                self._model.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (symbols[0], symbols[0], -math.inf)]

    def _build_automaton(self) -> None:
        """Build the Aho-Corasick automaton, with one state per piece prefix.

        Also records the longest piece ending at each state and, for each piece, its next shorter suffix piece.
        """
        piece_bytes = self._model.spellings()
        for piece_id in self._model.byte_ids:
            if self._model.pieces[piece_id] in self._model.scores:
                piece_bytes[piece_id] = b""
        data, offsets = flatten_bytes(pa.array(piece_bytes))
        self._lengths = np.diff(offsets)
        n_states = len(
            {piece[:end] for piece in piece_bytes for end in range(len(piece) + 1)}
        )
        self._next_state = np.zeros((n_states, 256), np.min_scalar_type(n_states))
        self._longest, self._shorter = np.zeros(n_states, np.int32), np.zeros(
            len(piece_bytes), np.int32
        )

        states = np.zeros(len(piece_bytes), np.int64)
        n_built = 1
        for depth in range(self._lengths.max()):
            active = np.flatnonzero(self._lengths > depth)
            edges, edge_indices = np.unique(
                states[active] << 8 | data[offsets[active] + depth], return_inverse=True
            )
            children = np.arange(n_built, n_built + len(edges))
            n_built = n_built + len(edges)
            # Each state starts as a copy of its longest proper suffix, so an unset edge gives the child's suffix link.
            suffixes = self._next_state[edges >> 8, edges & 255]
            self._next_state[edges >> 8, edges & 255] = children
            self._next_state[children], self._longest[children] = (
                self._next_state[suffixes],
                self._longest[suffixes],
            )
            states[active] = children[edge_indices]
            completed = active[self._lengths[active] == depth + 1]
            self._shorter[completed], self._longest[states[completed]] = (
                self._longest[states[completed]],
                completed,
            )
