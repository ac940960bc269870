"""SentencePiece BPE vocabulary loading and pre-tokenization."""

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

# SentencePiece encodes spaces as this marker, and treats the marker in input text as a space.
_SPACE_MARK = "▁"
_NORMALIZATION_PROBE = " Ａﬁ  é\tb "


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text `i` is `distinct` indexed by `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model, loaded once on the driver and serialised with the tasks."""

    # Piece text by id. Special ids are empty, and fallback bytes above 127 are lone surrogates.
    pieces: list[str]
    # Scores of the pieces that BPE merges can produce. Higher scores merge first.
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    unknown_text: str
    # Whether any piece contains byte `a` immediately followed by byte `b`, indexed by `a << 8 | b`.
    joinable: np.ndarray

    @classmethod
    def load(cls, filename: str, model_dir: str | None = None) -> Self:
        """Load `filename` relative to `model_dir`, which defaults to the TOKENIZER_DIR environment variable.

        The model must use BPE with byte fallback, add a leading space, and apply no other normalisation.
        """
        path = Path(model_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
        processor = sentencepiece.SentencePieceProcessor(model_proto=path.read_bytes())
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError(f"{filename} has no byte fallback")
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{filename} normalises texts or adds no leading space")

        pieces = [""] * processor.get_piece_size()
        scores = {}
        for byte, piece_id in enumerate(byte_ids):
            pieces[piece_id] = bytes([byte]).decode(errors="surrogateescape")
        for piece_id, byte_piece in enumerate(pieces):
            if not (
                byte_piece
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            ):
                pieces[piece_id] = processor.id_to_piece(piece_id).replace(
                    _SPACE_MARK, " "
                )
                scores[pieces[piece_id]] = processor.get_score(piece_id)
        if (
            not all(map(float.is_integer, scores.values()))
            or not set("".join(scores)) <= scores.keys()
        ):
            raise ValueError(f"{filename} is not of the merge type")

        joinable = np.zeros(1 << 16, bool)
        joinable[
            [a << 8 | b for piece in scores for a, b in pairwise(piece.encode())]
        ] = True
        return cls(
            pieces,
            scores,
            byte_ids,
            processor.unk_id(),
            processor.decode([processor.unk_id()]),
            joinable,
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each piece, indexed by id."""
        return [piece.encode(errors="surrogateescape") for piece in self.pieces]

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Prepend a space to each non-empty text and split it between bytes that are not adjacent in any piece.

        Splits fall before words and around most punctuation and digits. No piece spans a split, so encoding a text is
        equivalent to concatenating the encodings of its pre-tokens.
        """
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
        )
        data, offsets = flatten_bytes(prefixed)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        encoded = segments.dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )


def flatten_bytes(
    values: pa.BinaryArray | pa.StringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the data and offset buffers, where value `i` is `data[offsets[i]:offsets[i + 1]]`."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
