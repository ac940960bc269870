"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from eventlens.llm.queries import secret_spans
from eventlens.llm.secret_scan import scan_secrets
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents, sort_rows
from tests.support import collect_by_key

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "token",
    "API_key",
    "Secret",
    "ſecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "ZZZZ11",
    "0a" * 8,
    "b" * 15,
]
FILLERS = [" ", "𝒜", "\n"]


def build_reference_report(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(REFERENCE_RULES))
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(6)
    texts = ["".join(rng.choices(FRAGMENTS + FILLERS, k=60)) for _ in range(1_500)]
    texts += [
        "token=secret: madeup1234 passwd=madeup1234",
        LONG_TEXT + " token=madeup1234",
    ]
    texts.append("é token=madeup1234" * 20_000)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "token=madeup1234"),
        (None, "token=madeup1234"),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_spans(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        (row[0], *build_reference_report(row[1] or "")) for row in rows
    )


def test_ownership_distinguishes_examples_from_leaks(spark):
    tutorial = "Bearer madeUpTutorial0987 and password=madeUpCommon1"
    rows = [(n, tutorial, None, f"owner {n % 3}") for n in range(5)]
    rows += [(10 + n, "Bearer madeUpInHouse09876", None, None) for n in range(9)]
    rows += [
        (20, "db://me:madeUp77@host", None, "a"),
        (21, "db://you:madeUp77@host", None, "b"),
    ]
    rows += [(30, "Bearer YOUR_TOKEN_goes_here_0 secret=changeme", None, "a")]
    rows += [
        (
            31,
            "ghp_madeUpForThisTest0 eyJmadeUp00.madeUp00.madeUp00 " + "madeUp90" * 4,
            None,
            "a",
        )
    ]
    rows += [
        (
            32,
            "-----BEGIN PRIVATE KEY-----\n"
            + "made+Up/9\n" * 4
            + "-----END PRIVATE KEY-----",
            None,
            "a",
        )
    ]
    spans = collect_by_key(
        scan_secrets(make_documents(spark, rows), col("doc_id"), col("source")),
        "doc_id",
        "spans",
    )

    def get_findings(doc_id: int) -> list[tuple]:
        return [
            (span["kind"], span["n_repositories"], span["n_owners"], span["verdict"])
            for span in spans[doc_id]
        ]

    assert get_findings(0) == [("assign", 5, 3, "example")]
    assert get_findings(10) == [("bearer", 9, 1, "owner_specific")]
    assert get_findings(20) == [("url_password", 2, 2, "shared")]
    assert get_findings(30) == [("assign", 1, 1, "placeholder")]
    assert [kind for kind, *_ in get_findings(31) + get_findings(32)] == [
        "prefixed",
        "jwt",
        "opaque",
        "private_key",
    ]


def test_ownership_counts_match_brute_force(spark):
    rng = random.Random(6)
    secrets = [f"madeUp{n}Secret" for n in range(150)]
    secrets_by_doc = {
        n: rng.choices(secrets, [1 / (1 + rank) for rank in range(150)], k=n % 4)
        for n in range(400)
    }
    owners = {n: rng.choice(["a", "b", "c", "d", None]) for n in secrets_by_doc}
    rows = [
        (
            n,
            " ".join(f"token={secret}" for secret in secrets_by_doc[n]),
            None,
            owners[n],
        )
        for n in secrets_by_doc
    ]
    scanned = scan_secrets(
        make_documents(spark, rows), col("doc_id") % 50, col("source")
    )

    def count_repos_and_owners(secret: str) -> tuple[int, int]:
        doc_ids = [n for n in secrets_by_doc if secret in secrets_by_doc[n]]
        return len({n % 50 for n in doc_ids}), len({owners[n] for n in doc_ids})

    for n, spans in collect_by_key(scanned, "doc_id", "spans").items():
        assert [(span["n_repositories"], span["n_owners"]) for span in spans] == list(
            map(count_repos_and_owners, secrets_by_doc[n])
        )


def test_empty_input(spark):
    assert (
        scan_secrets(make_documents(spark), col("doc_id"), col("source")).collect()
        == []
    )
