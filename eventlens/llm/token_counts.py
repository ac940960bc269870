"""Count tokens without building token id sequences, tokenising each distinct pre-token in the corpus once.

A text's token count is the sum of frequency times piece count over its distinct pre-tokens. Word frequencies are
heavily skewed, so the join to the piece counts is split in two: common pre-tokens use a map-side broadcast join, and
only the rest are shuffled. A shuffled pre-token can be a hot key only if it is too long to broadcast, such as a
horizontal rule, and adaptive query execution splits those skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from eventlens.llm.batches import Batches, map_batches
from eventlens.llm.corpus import text_or_empty, valid_utf8_or_empty
from eventlens.llm.piece_model import PieceModel, PreTokens
from eventlens.llm.prefix_table import PrefixEncoder
from eventlens.sources.scratch import materialize

_MAX_COMMON_BYTES = 32
_FREQUENCIES_SCHEMA = (
    "common_tokens bigint, rare array<struct<pre_token binary, frequency int>>"
)


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_common: int = 1 << 18,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and full-text SentencePiece token count `n_tokens`.

    At most `max_common` pre-tokens of up to 32 bytes are broadcast; this limit affects only performance. Null and empty
    texts count as 0. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("doc_id"),
        octet_length(text_or_empty(text_col)).cast("bigint").alias("n_bytes"),
        valid_utf8_or_empty(text_col).alias("text"),
    )
    common = _with_piece_counts(
        _find_common_pre_tokens(texts, model, max_common), model
    )
    frequencies = materialize(_compute_frequencies(texts, model, common.toArrow()))

    rare = frequencies.select("row", inline("rare"))
    # Materialize the counts: Spark splits a skewed join key only if the other side comes directly from a shuffle.
    piece_counts = materialize(
        _with_piece_counts(rare.select("pre_token").distinct(), model)
    )
    rare_tokens = (
        rare.join(piece_counts.hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens"))
    )
    totals = frequencies.join(rare_tokens, "row", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _find_common_pre_tokens(
    texts: DataFrame, model: PieceModel, limit: int
) -> DataFrame:
    """Return up to `limit` of the most frequent short pre-tokens, counting only batches in which they repeat."""

    def find_candidates(batches: Batches) -> Batches:
        for batch in batches:
            distinct, codes, _ = model.pre_tokenize(batch["text"])
            counts = np.bincount(codes)
            eligible = (counts > 1) & (
                pc.binary_length(distinct).to_numpy() <= _MAX_COMMON_BYTES
            )
            yield pa.record_batch({"pre_token": distinct, "n": counts}).filter(eligible)

    candidates = map_batches(
        texts.select("text"), find_candidates, "pre_token binary, n bigint"
    )
    counts = materialize(candidates.groupBy("pre_token").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most 64 * `limit` rows can meet this threshold, which bounds the input to the top-k task.
    frequent = counts.filter(col("n") >= total / (64 * max(1, limit)))
    return frequent.orderBy(desc("n"), "pre_token").limit(limit).select("pre_token")


def _with_piece_counts(pre_tokens: DataFrame, model: PieceModel) -> DataFrame:
    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or PrefixEncoder(model)
            yield encoder.encode(batch).value_lengths()

    return pre_tokens.withColumn("n_pieces", count_pieces("pre_token"))


def _compute_frequencies(
    texts: DataFrame, model: PieceModel, common: pa.Table
) -> DataFrame:
    """Replace each text with the token count of its `common` pre-tokens and the frequencies of its rare ones."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        common.combine_chunks()
    )

    def count_pre_tokens(batches: Batches) -> Batches:
        for batch in batches:
            common_tokens, rare = _count_common_and_rare(
                model.pre_tokenize(batch["text"]), common_broadcast.value
            )
            yield batch.drop_columns("text").append_column(
                "common_tokens", common_tokens
            ).append_column("rare", rare)

    return map_batches(
        texts,
        count_pre_tokens,
        StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(_FREQUENCIES_SCHEMA)]
        ),
    )


def _count_common_and_rare(
    pre_tokens: PreTokens, common: pa.Table
) -> tuple[pa.Array, pa.ListArray]:
    distinct, codes, offsets = pre_tokens
    n_texts = len(offsets) - 1
    text_indices = np.repeat(np.arange(n_texts), np.diff(offsets))
    pairs, frequencies = np.unique(text_indices << 32 | codes, return_counts=True)
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF

    n_pieces = (
        common["n_pieces"]
        .take(pc.index_in(distinct, common["pre_token"]))
        .fill_null(0)
        .to_numpy()[codes]
    )
    common_tokens = np.bincount(text_indices, frequencies * n_pieces, n_texts).astype(
        np.int64
    )
    is_rare = n_pieces == 0
    rare = pa.StructArray.from_arrays(
        [distinct.take(codes[is_rare]), pa.array(frequencies[is_rare], pa.int32())],
        ["pre_token", "frequency"],
    )
    rare_offsets = np.searchsorted(text_indices[is_rare], np.arange(n_texts + 1))
    return pa.array(common_tokens), pa.ListArray.from_arrays(
        pa.array(rare_offsets, pa.int32()), rare
    )
