import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from eventlens.llm.corpus import SCHEMAS
from eventlens.llm.quality_rules import (
    RULES,
    MAX_STRICTNESS,
    apply_quality_rules,
    choose_policies,
    compute_text_counts,
)
from eventlens.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_by_key, create_df, values


def compute_reference_metrics(text: str) -> tuple:
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(8)
    parts = ["a ", "b ", "c\n", "𝒜#", " ", "\n", "\r\n", " ", "<"]
    rows = [
        *((n, "".join(rng.choices(parts, k=n // 3))) for n in range(600)),
        (600, "a " * 100_000),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        compute_text_counts(make_documents(spark, rows), "lang")
        .drop("stratum")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (row[0], *compute_reference_metrics(row[1] or "")) for row in rows
    )


def test_applies_only_rules_validated_as_safe_for_each_stratum(spark):
    def generate_symbol_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "| ")

    labelled = [
        (generate_text(n), lang, 1) for lang in ("en", None) for n in range(200)
    ]
    labelled += [
        (generate_symbol_text(n), lang, 0)
        for lang in ("en", None, "rare")
        for n in range(20)
    ]
    labelled += [(generate_symbol_text(n), "tables", 1) for n in range(200)] + [
        (generate_text(n), "rare", 1) for n in range(30)
    ]
    rows = [(n, text, lang) for n, (text, lang, _) in enumerate(labelled)]
    labels = [(n, quality) for n, (*_, quality) in enumerate(labelled)] + [
        (0, 0),
        (9006, None),
        (None, 1),
    ]
    strata = ["en", None, "tables", "rare", "unseen"]
    rows += [
        (-1 - n, generate_symbol_text(1_000), lang) for n, lang in enumerate(strata)
    ] + EDGE_CASE_ROWS

    verdicts = apply_quality_rules(
        make_documents(spark, rows), create_df(spark, SCHEMAS["labels"], labels)
    )
    violations = collect_by_key(
        verdicts.filter("doc_id < 0"), "stratum", "broken_rules"
    )
    assert violations == {
        "en": ["symbols"],
        None: ["symbols"],
        "tables": [],
        "rare": [],
        "unseen": [],
    }
    assert values(
        verdicts.filter("kept AND NOT coalesce(doc_id < 9000, false)"), "doc_id"
    ) == [None, 9004, 9006]


def test_policy_acceptance_matches_bonferroni_corrected_binomial_bound(spark):
    n_good, n_strata = 400, 20
    p_values = [
        sum(math.comb(n_good, i) * 0.05**i * 0.95 ** (n_good - i) for i in range(k + 1))
        for k in range(n_strata)
    ]
    rows = [
        (k, True, 100, 1_000 if n < k else 0)
        for k in range(n_strata)
        for n in range(n_good)
    ]
    holdout = create_df(
        spark, "stratum int, good boolean, n_words int, n_symbols int", rows
    )
    safe_strata = values(
        choose_policies(holdout, RULES[:1], max_false_rejection=0.05, confidence=0.95),
        "stratum",
    )
    assert safe_strata == [k for k in range(n_strata) if p_values[k] <= 0.05 / n_strata]
    assert 0 < len(safe_strata) < sum(p_value <= 0.05 for p_value in p_values)


def test_tie_break_prefers_strictest_policy_with_most_rules(spark):
    schema = "stratum int, good boolean, n_words int, n_symbols int, n_lines int, n_dup_lines int"
    holdout = create_df(
        spark,
        schema,
        [(1, True, 100, 0, 10, 0)] * 400 + [(1, False, 100, 900, 10, 0)] * 5,
    )
    assert values(
        choose_policies(holdout, RULES[:2], 0.05, 0.95), "rule_set", "strictness"
    ) == [(0b11, MAX_STRICTNESS)]


def test_query_matches_brute_force_with_low_false_rejection_rate(spark, data_root):
    docs, labels = (
        pq.read_table(data_root / f"sf0.1/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, str(data_root / "sf0.1")).collect()
    }
    expected = {
        doc["doc_id"]: (counts := compute_reference_metrics(doc["text"]))[:3]
        + counts[4:]
        for doc in docs
    }
    assert {doc_id: row[1:7] for doc_id, row in verdicts.items()} == expected
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labelled = [(label["quality"], verdicts[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_empty_input(spark):
    assert (
        apply_quality_rules(
            make_documents(spark), create_df(spark, SCHEMAS["labels"])
        ).collect()
        == []
    )
