"""Rule-based quality filtering with a statistical bound on false rejections, using only DataFrame functions.

A policy is a set of rules plus a strictness level, which interpolates between each rule's lenient and strict cutoffs.
Candidate policies are fixed before any label is seen, so the labelled documents are a valid holdout for all of them.
Each stratum, such as a language, uses the best policy whose false rejection rate passes an exact binomial test
("Learn then Test", Angelopoulos et al., 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    get,
    getbit,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
)

from eventlens.functions.binomial import binomial_critical_value
from eventlens.functions.sql import Sql, let, literal
from eventlens.llm.corpus import WORD_PATTERN, text_or_empty
from eventlens.sources.scratch import materialize

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
MAX_STRICTNESS = 10


@dataclass(frozen=True)
class Rule:
    """Threshold rule on `measure`, a SQL expression over the columns of `compute_text_counts`.

    Rejects values above the cutoff if `lenient > strict`, and values below it otherwise. Cutoffs must be positive.
    """

    name: str
    measure: Sql
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        cutoffs = [
            self.lenient * (self.strict / self.lenient) ** (step / MAX_STRICTNESS)
            for step in range(MAX_STRICTNESS + 1)
        ]
        return get(lit([float(f"{cutoff:.3g}") for cutoff in cutoffs]), strictness)

    def broken(self, strictness: Column) -> Column:
        measure = expr(self.measure)
        cutoff = self.cutoff(strictness)
        return measure > cutoff if self.lenient > self.strict else measure < cutoff


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the rules per stratum and apply them to each row.

    Returns the columns of `compute_text_counts`, the stratum's `cutoffs`, the row's `broken_rules`, and `kept`.
    `labels` uses 1 for good documents and 0 for bad ones. See `choose_policies` for the statistical guarantee.

    Texts that fail the base rule, including null and empty ones, are always rejected. A stratum with too few good
    labels to validate any policy gets no cutoffs, so only the base rule applies. Null is treated as its own stratum.
    Calibration ignores null labels and null ids, and resolves conflicting labels as good. Duplicate rows are each
    evaluated but count once in calibration. Empty input returns no rows.
    """
    counts = materialize(compute_text_counts(docs, stratum_col, id_col, text_col))
    doc_labels = labels.groupBy(col(id_col).alias("doc_id")).agg(
        (F.max(label_col).cast("int") == 1).alias("good")
    )
    holdout = (
        counts.filter("NOT base_failed")
        .join(doc_labels.filter("good IS NOT NULL"), "doc_id")
        .distinct()
    )
    policies = materialize(
        choose_policies(holdout, rules, max_false_rejection, confidence)
    )

    strictness = col("strictness")
    rule_flags = [
        (rule, getbit("rule_set", lit(bit)) == 1) for bit, rule in enumerate(rules)
    ]
    cutoffs = array(
        *(
            when(enabled, struct(lit(rule.name), rule.cutoff(strictness)))
            for rule, enabled in rule_flags
        )
    )
    violations = array(
        *(
            when(enabled & rule.broken(strictness), rule.name)
            for rule, enabled in rule_flags
        )
    )
    return (
        counts.join(policies, counts.stratum.eqNullSafe(policies.stratum), "left")
        .select(
            counts["*"],
            map_from_entries(array_compact(cutoffs)).alias("cutoffs"),
            array_compact(violations).alias("broken_rules"),
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )


def compute_text_counts(
    docs: DataFrame, stratum_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute statistics over the full text of each row without a shuffle.

    Returns `doc_id`, `stratum`, `base_failed` and these counts:

    - `n_words` and `n_symbols`: words and symbols;
    - `word_chars`: code points in words;
    - `n_lines`: lines containing a word;
    - `n_dup_lines`: those lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    """
    text = text_or_empty(text_col)
    parsed = docs.select(
        col(id_col).alias("doc_id"),
        col(stratum_col).alias("stratum"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
    )
    counts = parsed.selectExpr(
        "doc_id",
        "stratum",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(if(size(words) < 4, 0, {_count_words_in_repeated_windows('words')})) AS n_repeat_words",
    )
    return counts.withColumn("base_failed", expr(BASE_FAILED))


def choose_policies(
    holdout: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select the valid policy that rejects the most bad documents in each `stratum`.

    `holdout` contains the text counts and a `good` label. With probability `confidence`, no stratum's policy rejects
    more than `max_false_rejection` of the good documents in the population its holdout was sampled from. A policy is
    valid if the exact (Clopper-Pearson) upper bound on its false rejection rate is within that limit. The significance
    level is Bonferroni-corrected across strata and rule sets. Within a rule set, rejections increase monotonically
    with strictness, so fixed-sequence testing applies and no further correction is needed.

    `rule_set` is a bitmask over `rules`. Ties are broken by fewer false rejections, more rules, then higher strictness.
    """
    strictness = col("strictness")
    n_rule_sets = 2 ** len(rules) - 1
    violation_mask = sum(
        when(rule.broken(strictness), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules)
    )
    outcomes = materialize(
        holdout.withColumn("strictness", explode(sequence(lit(0), lit(MAX_STRICTNESS))))
        .groupBy("stratum", "strictness", violation_mask.alias("broken"))
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    alpha = (1 - confidence) / (
        n_rule_sets * max(1, outcomes.select("stratum").distinct().count())
    )

    rejected = expr("int(broken & rule_set != 0)")
    policy_stats = (
        outcomes.withColumn("rule_set", explode(sequence(lit(1), lit(n_rule_sets))))
        .groupBy("stratum", "rule_set", "strictness")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(rejected * col("good")).alias("good_rejected"),
            F.sum(rejected * col("bad")).alias("bad_rejected"),
        )
    )
    valid_policies = policy_stats.filter(
        f"good_rejected <= {binomial_critical_value('n_good', max_false_rejection, literal(alpha))}"
    )
    rank_key = expr(
        "struct(bad_rejected, -good_rejected, bit_count(rule_set), strictness, rule_set)"
    )
    policy = struct("rule_set", "strictness", "n_good", "good_rejected", "bad_rejected")
    return (
        valid_policies.groupBy("stratum")
        .agg(max_by(policy, rank_key).alias("policy"))
        .select("stratum", "policy.*")
    )


def _count_words_in_repeated_windows(words: Sql) -> Sql:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, which keeps the cost at O(n log n) for any text length.
    """
    n_trigrams = f"size({words}) - 2"
    slices = ", ".join(f"slice({words}, {start}, {n_trigrams})" for start in (1, 2, 3))
    trigrams = f"sort_array(arrays_zip({slices}, sequence(1, {n_trigrams})))"
    equals_previous = " AND ".join(
        f"sorted[i].`{offset}` = sorted[i - 1].`{offset}`" for offset in range(3)
    )
    positions = ", ".join(
        f"sorted[{index}].`3` + {offset}"
        for index in ("i - 1", "i")
        for offset in range(3)
    )
    repeats = f"filter(sequence(1, size(sorted) - 1), i -> {equals_previous})"
    return let(
        "sorted",
        trigrams,
        f"size(array_distinct(flatten(transform({repeats}, i -> array({positions})))))",
    )
