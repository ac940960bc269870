"""Pipeline from raw documents to token ids: toxicity filter, exact and near deduplication, source mixing, encoding.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last return
rows of `docs` with every column preserved, regardless of column names. Long texts are never truncated or handled
specially, and empty input produces empty output. When deduplicating rows with the same id and text, ties are broken
by the remaining columns, so the result does not depend on row order.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.corpus import read_table
from eventlens.llm.exact_dedup import drop_exact_duplicates
from eventlens.llm.mixing import apply_mix, plan_mix
from eventlens.llm.piece_codec import encode_texts
from eventlens.llm.piece_model import PieceModel
from eventlens.llm.queries import SOURCE_WEIGHTS, TOKENIZER, toxicity_model
from eventlens.llm.simhash import drop_near_duplicates
from eventlens.llm.toxicity import drop_toxic
from eventlens.sources.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`.

    Null texts are treated as empty. Duplicates are kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source, including null, reaches its target weight.

    Upsampled rows keep the original document id. Texts with no words contribute nothing to the mix and are dropped.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` per row, including duplicates. Null or empty text has no tokens."""
    return encode_texts(docs, PieceModel.load(TOKENIZER)).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
