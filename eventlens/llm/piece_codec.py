"""SentencePiece encoding and decoding. Encoding uses the prefix lookup table in `prefix_table`."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from eventlens.llm.batches import Batches, map_batches
from eventlens.llm.corpus import valid_utf8_or_empty
from eventlens.llm.piece_model import PieceModel, flatten_bytes
from eventlens.llm.prefix_table import PrefixEncoder

_IDS_FIELD = StructField("ids", ArrayType(IntegerType()))
_DECODED_FIELD = StructField("decoded", StringType())
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text. Adds no BOS/EOS ids and needs no shuffle.

    With `round_trip`, also returns `decoded`: the original text with U+2581 replaced by a space. Null and empty texts
    yield no token ids. Duplicate rows and null document ids are preserved, and empty input returns no rows.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), valid_utf8_or_empty(text_col).alias("text")
    )

    def encode(batches: Batches) -> Batches:
        encoder = decoder = None
        for batch in batches:
            encoder = encoder or PrefixEncoder(model)
            decoder = decoder or _Decoder(model)
            distinct, codes, bounds = model.pre_tokenize(batch["text"])
            ids_per_pre_token = encoder.encode(distinct).take(codes)
            ids = pa.ListArray.from_arrays(
                ids_per_pre_token.offsets.take(bounds), ids_per_pre_token.values
            )
            encoded = batch.select(["doc_id"]).append_column("ids", ids)
            yield (
                encoded.append_column("decoded", decoder.decode(ids))
                if round_trip
                else encoded
            )

    fields = (
        [texts.schema["doc_id"], _IDS_FIELD, _DECODED_FIELD]
        if round_trip
        else [texts.schema["doc_id"], _IDS_FIELD]
    )
    return map_batches(texts, encode, StructType(fields))


def decode_ids(
    encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, returning `doc_id` and the `decoded` text.

    Null and empty lists decode to an empty string. BOS/EOS ids are skipped, null and out-of-vocabulary ids decode as
    the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    ids_df = encoded.select(
        col(id_col).alias("doc_id"), coalesce(ids_col, array()).alias("ids")
    )

    def decode(batches: Batches) -> Batches:
        decoder = _Decoder(model)
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", decoder.decode(batch["ids"])
            )

    return map_batches(
        ids_df, decode, StructType([ids_df.schema["doc_id"], _DECODED_FIELD])
    )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        piece_bytes = model.spellings()
        piece_bytes[model.unknown_id] = model.unknown_text.encode()
        self._spellings = pa.array(piece_bytes)
        self._unknown_id = model.unknown_id
        self._is_silent = np.array([not piece for piece in piece_bytes])
        self._starts_word = np.array([piece.startswith(b" ") for piece in piece_bytes])
        self._starts_word[[*model.byte_ids, model.unknown_id]] = False

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.values.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, offsets = flatten_bytes(self._spellings.take(ids))
        texts = []
        for start, end in pairwise(id_lists.offsets.to_pylist()):
            is_control = self._is_silent[ids[start:end]]
            # A multi-byte character cannot span a BOS/EOS id, so decode each segment separately.
            bounds = offsets[[start, *start + np.flatnonzero(is_control), end]]
            text = "".join(
                _decode_utf8(data[lo:hi].tobytes()) for lo, hi in pairwise(bounds)
            )
            texts.append(
                text[1:]
                if text and self._starts_word[ids[start + is_control.argmin()]]
                else text
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
