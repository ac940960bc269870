"""Similarity digests: compact fingerprints for estimating the similarity of two texts (Roussev, 2010).

A text's `improbable_features` are inserted, in order, into a chain of small Bloom filters, so each filter represents
one segment of the text. Two filters share more bits than expected by chance only if their segments share features.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from eventlens.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    apply_batch_udf,
    map_batches,
)
from eventlens.llm.corpus import text_or_empty
from eventlens.llm.improbable_features import N_CLASSES, Windows
from eventlens.llm.terms import mix64

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Minimum normalized overlap for a match, where 0 is the overlap expected by chance and 1 is the maximum possible.
_MIN_OVERLAP = 0.3
# Pairs of filters compared at once.
_PAIRS_PER_CHUNK = 1 << 12


@dataclass(frozen=True)
class RarityModel:
    """The `precedence` of each entropy class among windows of `width` bytes, where 0 is the rarest.

    Fingerprints are only comparable if they were built with the same model, so store it alongside them.
    """

    width: int
    precedence: tuple[int, ...]


def fit_rarity(docs: DataFrame, text_col: str = "text", width: int = 32) -> RarityModel:
    """Rank the entropy classes by their window counts over the full text of all documents.

    Tasks emit only per-class counts. Ties are broken by descending entropy, which also determines the order for empty
    input. Null and empty texts contribute nothing, and duplicate rows are each counted.
    """
    if width % 8 or not 8 <= width <= 256:
        raise ValueError("the width must be a multiple of 8 bytes, up to 256")

    def count_classes(batches: Batches) -> Batches:
        counts = sum(
            (Windows(batch["text"], width).class_counts() for batch in batches),
            np.zeros(N_CLASSES, np.int64),
        )
        yield pa.record_batch({"entropy": np.arange(N_CLASSES), "n": counts})

    partial_counts = map_batches(
        docs.select(_text_to_bytes(text_col).alias("text")),
        count_classes,
        "entropy bigint, n bigint",
    )
    totals = dict(partial_counts.groupBy("entropy").agg(F.sum("n")).collect())
    rarest_first = sorted(
        range(N_CLASSES), key=lambda entropy: (totals.get(entropy, 0), -entropy)
    )
    return RarityModel(width, tuple(np.argsort(rarest_first).tolist()))


def fingerprint(text_col: str, model: RarityModel) -> Column:
    """Compute a binary digest of each full text, without a shuffle. It grows with the text in 256-byte increments.

    Identical texts have identical digests, regardless of the other rows in the batch. Null and empty texts have an
    empty digest. A text shorter than a window is a single feature, and features are deduplicated within each text.
    """
    width = model.width
    precedence = np.array(model.precedence)

    def compute_digests(texts: pa.Array) -> pa.Array:
        return _build_filter_chains(
            *Windows(texts, width).features(precedence), len(texts)
        )

    return apply_batch_udf(compute_digests, "binary", _text_to_bytes(text_col))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of features that two fingerprints share, from 0 to 1, regardless of passage order.

    Each filter is paired with its best match in the other chain. The similarity is the fraction of all set bits that
    these matches share, corrected for chance. Identical fingerprints score 1, even if empty; an empty and a non-empty
    one score 0. Null is treated as empty. Runtime grows with the product of the two lengths, but memory does not.
    """

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _chain_similarity,
                _decode_filter_chains(left_digests),
                _decode_filter_chains(right_digests),
            ),
            pa.float64(),
        )

    return apply_batch_udf(
        compare, "double", *(coalesce(digest, lit(b"")) for digest in (first, second))
    )


def _text_to_bytes(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary")


def _build_filter_chains(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    _, first_indices = np.unique(
        hashes + mix64(text_ids.astype(np.uint64)), return_index=True
    )
    first_indices.sort()
    text_ids = text_ids[first_indices]
    hashes = hashes[first_indices]
    feature_offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
    filter_offsets = np.append(
        0, np.cumsum(-(-np.diff(feature_offsets) // FEATURES_PER_FILTER))
    )
    filter_ids = (
        filter_offsets[text_ids]
        + (np.arange(len(text_ids)) - feature_offsets[text_ids]) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_positions = np.divmod(hashes, FILTER_BITS)
        bits[filter_ids, bit_positions] = True
    return unflatten_bytes(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def _decode_filter_chains(digests: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decode each digest into its filters, as rows of 64-bit words, and the popcount of each filter."""
    data, offsets = flatten_bytes(digests)
    filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
    popcounts = np.bitwise_count(filters).sum(axis=1, dtype=np.float64)
    return [
        (filters[start:end], popcounts[start:end])
        for start, end in pairwise((offsets * 8 // FILTER_BITS).tolist())
    ]


def _chain_similarity(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    (left_filters, left_popcounts), (right_filters, right_popcounts) = first, second
    if not len(left_filters) or not len(right_filters):
        return float(len(left_filters) == len(right_filters))
    left_matched = 0.0
    right_matched = 0.0
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(right_filters))
    for start in range(0, len(left_filters), chunk_size):
        chunk = slice(start, start + chunk_size)
        common_bits = np.bitwise_count(left_filters[chunk, None] & right_filters).sum(
            axis=2
        )
        max_common = np.minimum(left_popcounts[chunk, None], right_popcounts)
        expected_common = left_popcounts[chunk, None] * right_popcounts / FILTER_BITS
        overlap = (common_bits - expected_common) / (max_common - expected_common)
        matched_bits = np.where(overlap >= _MIN_OVERLAP, overlap * max_common, 0)
        left_matched += matched_bits.max(axis=1).sum()
        right_matched = np.maximum(right_matched, matched_bits.max(axis=0))
    return (left_matched + right_matched.sum()) / (
        left_popcounts.sum() + right_popcounts.sum()
    )
