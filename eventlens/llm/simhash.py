"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles of equal popcount. The difference in popcount is a lower bound on Hamming
distance, so tile pairs whose popcounts differ by more than the radius are pruned. The remaining pairs are compared
exhaustively with XOR and popcount in NumPy.

Popcount pruning alone would leave about half of all pairs, so fingerprints are first assigned to locality-sensitive
hashing (LSH) buckets (the `shelf` column), and tiles are compared only within a bucket. Each fingerprint is split into
bands and bucketed once for each way of omitting `radius` bands (Manku, Jain and Das Sarma, 2007). For two fingerprints
within the radius, at least one of these omits all differing bits, so they share a bucket and no edge is missed.
The bands are independent of corpus size; only the number of buckets grows.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from eventlens.llm.batches import Batches, apply_scalar_udf, map_batches
from eventlens.llm.components import connected_components, build_spanning_stars
from eventlens.llm.corpus import identity, text_or_empty
from eventlens.llm.survivors import deduplicate_by_verdict
from eventlens.sources.scratch import materialize

_HASH_SEED = 42
# At radius 3, two of five bands give 25 bits, which keeps buckets small up to hundreds of billions of fingerprints.
_BANDS_PER_MASK = 2
# Comparisons per chunk, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Assign each row to a connected component, linking fingerprints within Hamming distance `radius`.

    Returns `doc_id`, `fingerprint` (64 bits in a bigint), `component_id` (the group's smallest id), `group_size`,
    `kept` (true for the row with that id) and `identity`. Texts with no words, including nulls, have fingerprint
    zero and are matched normally. Null ids sort last. Rows with the same id and text each count towards the group
    size and get the same result. Long texts are hashed in full. Empty input returns no rows.
    """
    text = text_or_empty(text_col).cast("binary")
    fingerprint = apply_scalar_udf(
        text, partial(simhash, shingle_words=shingle_words), pa.int64()
    )
    fingerprinted = materialize(
        docs.select(identity(id_col, text_col), fingerprint.alias("fingerprint"))
    )

    sort_key = expr("struct(identity.doc_id IS NULL AS nameless, identity)")
    fingerprint_stats = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprint_stats.select("fingerprint"), radius)
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined = df.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    groups = (
        with_root(fingerprint_stats)
        .groupBy("root")
        .agg(F.min("best").identity.alias("keeper"), F.sum("n").alias("size"))
    )
    # Both joins are against plain scans, so Spark can split partitions skewed by a large group across tasks.
    assignments = with_root(fingerprinted).join(materialize(groups), "root")
    return assignments.selectExpr(
        "identity.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "size AS group_size",
        "identity = keeper AS kept",
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` group, even when rows are identical."""
    return deduplicate_by_verdict(
        docs,
        find_near_duplicates(docs, id_col, text_col, shingle_words, radius),
        id_col,
        text_col,
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated shingles. ASCII
    letters are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 4096, shelf_size: int = 8192
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct fingerprints, with the same connectivity as all pairs within `radius` bits.

    `tile_size` and `shelf_size` are the target numbers of fingerprints per tile and per LSH bucket. They affect only
    performance.
    """
    tile_pairs = find_candidate_tile_pairs(fingerprints, radius, tile_size, shelf_size)
    return map_batches(
        tile_pairs, partial(_build_tile_edges, radius=radius), "a bigint, b bigint"
    )


def find_candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int, shelf_size: int
) -> DataFrame:
    """Return tile pairs (`left`, `right`) that share an LSH bucket and whose popcounts differ by at most `radius`."""
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    buckets = assign_lsh_buckets(
        col("fingerprint"), radius, max(1, fingerprints.count() // shelf_size)
    )
    bucketed = fingerprints.select(
        "*", bit_count("fingerprint").alias("ones"), explode(buckets).alias("shelf")
    )
    tile_counts = materialize(
        bucketed.groupBy("shelf", "ones").agg(
            ceil(count("*") / tile_size).alias("n_tiles")
        )
    )
    tiles = materialize(
        bucketed.join(tile_counts, ["shelf", "ones"])
        .groupBy(
            "shelf", "ones", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Pair each tile with itself and later tiles. Joining on the target tile spreads a skewed bucket across tasks.
    probes = (
        tiles.selectExpr("*", f"explode(sequence(0, {radius})) AS more")
        .selectExpr(
            "shelf",
            "ones + more AS ones",
            "if(more = 0, tile, 0) AS first_tile",
            "members AS left",
        )
        .join(tile_counts, ["shelf", "ones"])
        .selectExpr(
            "shelf",
            "ones",
            "explode(sequence(first_tile, n_tiles - 1)) AS tile",
            "left",
        )
    )
    return probes.join(tiles, ["shelf", "ones", "tile"]).selectExpr(
        "left", "members AS right"
    )


def assign_lsh_buckets(fingerprint: Column, radius: int, n_buckets: int) -> Column:
    """Return a fingerprint's bucket id for each mask from `build_lsh_masks`. Each mask has its own `n_buckets` ids."""
    masks = np.array(build_lsh_masks(radius), np.uint64).view(np.int64).tolist()
    return transform(
        lit(masks),
        lambda mask, index: pmod(xxhash64(fingerprint.bitwiseAND(mask)), lit(n_buckets))
        * len(masks)
        + index,
    )


def build_lsh_masks(radius: int) -> list[int]:
    """Build bitmasks such that any set of `radius` bits is fully excluded by at least one mask."""
    n_bands = radius + _BANDS_PER_MASK
    bands = [
        sum(1 << bit for bit in range(offset, 64, n_bands)) for offset in range(n_bands)
    ]
    return [
        sum(selected_bands) for selected_bands in combinations(bands, _BANDS_PER_MASK)
    ]


def _build_tile_edges(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            # Emit spanning stars instead of all pairs, so a dense group yields fewer edges than fingerprints.
            a, b = build_spanning_stars(
                *_find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
            )
            if len(a):
                yield pa.record_batch({"a": a, "b": b})


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk_size = max(1, _CELLS_PER_CHUNK // len(right))
    match_indices = []
    for start in range(0, len(left), chunk_size):
        distances = np.bitwise_count(
            (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        )
        match_indices.append(np.flatnonzero(distances <= radius) + start * len(right))
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    return left[rows], right[columns]
