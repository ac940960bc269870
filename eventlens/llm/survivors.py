"""Apply deduplication or data mixing verdicts to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from eventlens.llm.bloom import split_by_membership
from eventlens.llm.corpus import identity
from eventlens.sources.scratch import materialize


def deduplicate_by_verdict(
    docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of `docs` per duplicate group. `verdicts` must have `identity`, `group_size` and `kept`.

    Only documents that a Bloom filter flags as possible duplicates are shuffled.
    """
    duplicate_verdicts = materialize(
        verdicts.filter("group_size > 1").select("identity", "kept").distinct()
    )
    keyed_docs = docs.select(identity(id_col, text_col), struct("*").alias("document"))
    unique_docs, candidates = split_by_membership(
        keyed_docs, col("identity"), duplicate_verdicts.select("identity")
    )
    deduplicated = collapse_and_attach_verdict(
        candidates, duplicate_verdicts, "identity", "kept"
    ).filter("kept IS NOT FALSE")
    return unique_docs.unionByName(deduplicated.drop("kept")).select("document.*")


def collapse_and_attach_verdict(
    documents: DataFrame, verdicts: DataFrame, key_col: str, verdict_col: str
) -> DataFrame:
    """Deduplicate `documents` by `key_col` and attach each key's `verdict_col`, or null if it has none.

    A single aggregation over the union does both steps; joining after deduplication would shuffle the texts twice.
    When documents share a key but differ in other columns, the one with the smallest JSON hash is kept, so the result
    does not depend on row order.
    """
    combined = documents.unionByName(verdicts, allowMissingColumns=True)
    canonical_doc = expr(
        "min_by(document, xxhash64(to_json(document))) FILTER (WHERE document IS NOT NULL)"
    )
    deduplicated = combined.groupBy(key_col).agg(
        canonical_doc.alias("document"), F.max(verdict_col).alias(verdict_col)
    )
    return deduplicated.filter("document IS NOT NULL")
