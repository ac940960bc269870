"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, length, lit, replace, sha2, unhex

from eventlens.llm.bloom import MAX_FILTER_BYTES, split_by_uniqueness
from eventlens.llm.corpus import WHITE_SPACE, identity, text_or_empty
from eventlens.llm.survivors import deduplicate_by_verdict
from eventlens.sources.scratch import materialize, release


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and report for every row which document its group keeps.

    Texts are read and hashed once. Bloom filters then identify candidate duplicates; only those rows are grouped,
    and a false positive becomes a group of one. `max_filter_bytes` therefore affects the cost but never the result.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity`. The longest original text is
    kept, with ties broken by smallest id, nulls last. Null, empty and blank texts form one group. Rows with the same
    id and text are each counted and get the same result. Very long texts are hashed in full. Empty input returns no
    rows.
    """
    text = text_or_empty(text_col)
    digest = unhex(sha2(_remove_whitespace(text), 256)).alias("digest")
    hashed = materialize(
        docs.select(identity(id_col, text_col), digest, length(text).alias("length"))
    )
    unique, candidates = split_by_uniqueness(hashed, col("digest"), max_filter_bytes)
    release(hashed)

    survivor = expr("min(struct(-length, identity.doc_id IS NULL, identity)).identity")
    groups = candidates.groupBy("digest").agg(
        survivor.alias("keeper"), count("*").alias("group_size")
    )
    # Materialize the groups so the join reads a plain scan, which lets Spark split skewed groups across tasks.
    candidate_results = candidates.join(materialize(groups), "digest")
    unique_results = unique.withColumns(
        {"keeper": col("identity"), "group_size": lit(1).cast("bigint")}
    )
    return unique_results.unionByName(candidate_results).selectExpr(
        "identity.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "identity = keeper AS kept",
        "lower(hex(digest)) AS text_sha256",
        "identity",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row of `docs` per `find_exact_duplicates` group, even when entire rows are duplicated."""
    return deduplicate_by_verdict(
        docs, find_exact_duplicates(docs, id_col, text_col), id_col, text_col
    )


def _remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text
