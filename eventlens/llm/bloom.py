"""Bloom filters that prune most rows before a shuffle, built and probed using only DataFrame functions."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    collect_list,
    concat,
    conv,
    explode,
    flatten,
    get,
    getbit,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from eventlens.sources.scratch import materialize, release

MAX_FILTER_BYTES = 128 << 20

# Blocked Bloom filter: each page is one Spark bitmap. A key's bits share a page, so a probe is a single hash join.
_PAGE_BYTES = 4096
_BYTES_PER_KEY = 2
_BITS_SET_PER_KEY = 5

# The first-pass filters are much larger and stay distributed. They are split into segments ("sheets") of this size.
_ROWS_PER_SHEET = 1 << 18
_CELLS_PER_SHEET = 1 << 26


def split_by_membership(
    df: DataFrame, key: Column, members_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in the single-column `members_df`, and possible matches."""
    return _split_probe_results(_probe_membership(df, key, members_df, max_bytes))


def with_candidate_tags(
    df: DataFrame,
    key: Column,
    members_df: DataFrame,
    tags: Sequence[int],
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add a `_tags` column listing the `tags` that may be paired with the row's key in `members_df`.

    `members_df` needs a `key` column and an int `tag` column, and is read twice. There are no false negatives.
    `df` is not shuffled. The filter is broadcast and capped at `max_bytes`; having more than about `max_bytes`
    members only raises the false positive rate.
    """
    n_pages = max(
        1,
        min(members_df.count() * _BYTES_PER_KEY + _PAGE_BYTES - 1, max_bytes)
        // _PAGE_BYTES,
    )
    key_hash = col("_hash")
    page = pmod(key_hash, lit(n_pages))
    bit = explode(array(*_bit_positions(key_hash, col("tag"))))
    bits_df = members_df.withColumn("_hash", xxhash64("key")).select(
        page.alias("_page"), bit.alias("bit")
    )
    # Repartition before aggregating so that each task does not shuffle a nearly empty partial bitmap for every page.
    pages_df = (
        bits_df.repartition("_page")
        .groupBy("_page")
        .agg(_bitmap_to_words(bitmap_construct_agg("bit")).alias("_bitmap"))
    )

    probed_df = df.withColumn("_hash", xxhash64(key)).join(
        broadcast(pages_df), page == col("_page"), "left"
    )
    might_contain = {
        tag: reduce(and_, map(_is_bit_set, _bit_positions(key_hash, lit(tag))))
        for tag in tags
    }
    candidate_tags = concat(
        *(when(might_contain[tag], lit([tag])).otherwise(array()) for tag in tags)
    )
    return probed_df.withColumn("_tags", candidate_tags).drop(
        "_hash", "_page", "_bitmap"
    )


def split_by_uniqueness(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely unique, and candidate duplicates.

    `df` should be narrow and materialized. Its rows are not shuffled.

    The first pass runs `find_colliding_cells`. The second builds a compact filter from those cells and probes it with
    every row. The filter is range-partitioned by cell into shards of at most `max_bytes`, broadcast one at a time,
    so it never saturates and the false positive rate stays the same even with billions of duplicates.
    """
    n_cells = _CELLS_PER_SHEET * (1 + df.count() // _ROWS_PER_SHEET)
    cell = col("_cell")
    # Sorting by cell clusters each shard's rows in a few Parquet pages per file, so the reader can skip the rest.
    sorted_df = materialize(
        df.withColumn("_cell", pmod(xxhash64(key), lit(n_cells))).sortWithinPartitions(
            cell
        )
    )
    collisions_df = materialize(find_colliding_cells(sorted_df, cell).toDF("_cell"))
    n_shards = 1 + collisions_df.count() * _BYTES_PER_KEY // max(max_bytes, _PAGE_BYTES)
    shard_bounds = (n_cells * shard // n_shards for shard in range(n_shards + 1))
    shard_predicates = (
        cell.between(start, end - 1) for start, end in pairwise(shard_bounds)
    )
    probed_dfs = [
        materialize(
            _probe_membership(
                sorted_df.filter(in_shard),
                cell,
                collisions_df.filter(in_shard),
                max_bytes,
            )
        )
        for in_shard in shard_predicates
    ]
    release(sorted_df, collisions_df)
    return _split_probe_results(reduce(DataFrame.union, probed_dfs).drop("_cell"))


def find_colliding_cells(df: DataFrame, cell: Column) -> DataFrame:
    """Return each Bloom filter `cell` set by more than one row, shuffling filter segments instead of rows.

    Each partition builds a seen-once and a seen-twice filter, which are merged by segment. A cell collides if it is
    set twice in one partition or once in each of two. A partition sets few cells, so segments are stored as lists of
    set bits, and a single hash function is cheapest for such sparse filters (Sanders, Schlag and Müller, 2013).
    Even a hot key present in every row adds only two bit positions per partition to a merged segment.
    """
    bits_df = df.select(
        spark_partition_id().alias("part"), cell.alias("cell")
    ).selectExpr(
        "part",
        f"cell div {_CELLS_PER_SHEET} AS sheet",
        f"int(cell % {_CELLS_PER_SHEET}) AS bit",
    )
    hits_df = bits_df.groupBy("part", "sheet").agg(
        sort_array(collect_list("bit")).alias("hits")
    )
    duplicate_bits = (
        "array_distinct(filter(hits, (bit, place) -> bit = get(hits, place - 1)))"
    )
    filters_df = hits_df.selectExpr(
        "sheet", "array_distinct(hits) AS once", f"{duplicate_bits} AS twice"
    )
    merged_bits = sort_array(flatten(collect_list(concat("once", "twice"))))
    collisions_df = (
        filters_df.groupBy("sheet")
        .agg(merged_bits.alias("hits"))
        .selectExpr("sheet", f"explode({duplicate_bits}) AS bit")
    )
    return collisions_df.selectExpr(f"sheet * {_CELLS_PER_SHEET} + bit AS cell")


def _probe_membership(
    df: DataFrame, key: Column, members_df: DataFrame, max_bytes: int
) -> DataFrame:
    return with_candidate_tags(
        df, key, members_df.toDF("key").withColumn("tag", lit(0)), [0], max_bytes
    )


def _split_probe_results(probed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return probed_df.filter("size(_tags) = 0").drop("_tags"), probed_df.filter(
        "size(_tags) > 0"
    ).drop("_tags")


def _bit_positions(key_hash: Column, tag: Column) -> list[Column]:
    return [
        F.hash(key_hash, tag, lit(hash_index)).bitwiseAND(8 * _PAGE_BYTES - 1)
        for hash_index in range(_BITS_SET_PER_KEY)
    ]


def _bitmap_to_words(bitmap: Column) -> Column:
    """Convert a bitmap to 64-bit words. The conversion goes through hex strings, which is too slow to do per probe."""
    hex_words = regexp_extract_all(F.hex(bitmap), lit(".{16}"), 0)
    return transform(hex_words, lambda word: conv(word, 16, -10).cast("bigint"))


def _is_bit_set(bit: Column) -> Column:
    # Words are big-endian but `getbit` counts from the least significant bit, so reverse the byte index.
    bit_offset = bit.bitwiseAND(0o77).bitwiseXOR(0o70)
    return getbit(get("_bitmap", shiftright(bit, 6)), bit_offset) == 1
