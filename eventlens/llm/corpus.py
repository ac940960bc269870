"""Corpus table schemas and the definitions of text, words and document identity shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. It may be a file or a directory, with at least the `SCHEMAS` columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for callers that decode the text."""
    return make_valid_utf8(text_or_empty(column))


def identity(id_col: str, text_col: str) -> Column:
    """Build a key for joining results back to their source rows, even if ids are null or duplicated.

    The key is a struct of `doc_id` and a hash of the text. Rows that match on both are the same document.
    """
    return struct(
        col(id_col).alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ).alias("identity")


def uniform(*keys: Column) -> Column:
    """Hash `keys` to a pseudorandom number in [0, 1) that is deterministic across retries and reruns."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
