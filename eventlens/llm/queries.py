"""Report queries that each run an operator with its production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length, lower, lpad, sha2, size

from eventlens.llm.collocations import mine_collocations
from eventlens.llm.corpus import read_table
from eventlens.llm.exact_dedup import find_exact_duplicates
from eventlens.llm.fill_in_middle import fill_in_middle, restore_text
from eventlens.llm.html_text import extract_main_text
from eventlens.llm.mixing import allocate_copies_per_row, plan_mix, cyclic_weights
from eventlens.llm.piece_codec import encode_texts
from eventlens.llm.piece_model import PieceModel
from eventlens.llm.quality_classifier import fit_quality, score_quality
from eventlens.llm.quality_rules import apply_quality_rules
from eventlens.llm.secret_scan import DETECTORS, scan_secrets
from eventlens.llm.simhash import find_near_duplicates
from eventlens.llm.token_counts import count_tokens
from eventlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
INFILLING_SEED = 7

_HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# DuckDB SQL equivalent of `exact_copies`, used as a cross-check.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""

# DuckDB SQL equivalent of `infilling_examples`, used as a cross-check.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
           len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS suffix,
           CASE WHEN regexp_matches(whole, '^$|<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# DuckDB SQL equivalent of `phrase_collocations`, used as a cross-check.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
           '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM pieces, unnest(range(1, len(words) + 1)) AS starts(start), range(1, 4) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), scored AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), longer AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT s.lang,
       row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, array_to_string(s.words, ' ')) AS rank,
       array_to_string(s.words, ' ') AS phrase, a, l, r, n, score
FROM scored s JOIN sizes USING (lang)
ANTI JOIN longer ON longer.lang = s.lang AND longer.words = s.words AND 100 * longer.f >= 50 * a
QUALIFY rank <= 2000
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding a 20% evaluation holdout."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), PieceModel.load(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with its source's size and target."""
    plan = allocate_copies_per_row(
        plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("identity")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts by kind and by verdict.

    Each source is treated as an owner and each distinct text as a repository, so mirrored copies of a leak do not
    cause it to be classified as an example.
    """

    def format_spans(spans_sql: str) -> Column:
        return expr(
            f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), col("text"), col("source")
    ).select(
        "doc_id",
        *(
            count_spans("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        sha2(format_spans("filter(spans, span -> span.base)"), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        *(
            count_spans("verdict", verdict)
            for verdict in ("owner_specific", "shared", "example", "placeholder")
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality cutoffs calibrated for its language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weakly supervised classifier on the corpus and return each document's quality score and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(TOKENIZER),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with digests of the output and restored text."""
    examples = fill_in_middle(
        read_table(spark, data_dir, "documents"), seed=INFILLING_SEED
    )
    restored = restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score.

    `a` is the phrase count, `l` and `r` the counts of its left and right parts, and `n` the language's word count.
    """
    phrases = mine_collocations(read_table(spark, data_dir, "documents"))
    count_exprs = ["count AS a", "left_count AS l", "right_count AS r", "n_words AS n"]
    return phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
