import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from eventlens.llm.fingerprints import (
    RarityModel,
    fingerprint,
    fit_rarity,
    fingerprint_similarity,
)
from eventlens.llm.improbable_features import N_CLASSES, entropy_classes
from eventlens.llm.terms import mix64
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
)
from tests.support import collect_by_key, create_df

WINDOW_WIDTH = 32
ROWS = [
    *enumerate(
        [
            *(generate_text(n, 3**n) for n in range(10)),
            "x" * 31,
            "x" * 32,
            "x" * 500,
            "ab" * 99,
        ]
    ),
    *EDGE_CASE_ROWS[:-1],
]


@pytest.fixture(scope="module")
def rarity(spark) -> RarityModel:
    return fit_rarity(make_documents(spark, ROWS), width=WINDOW_WIDTH)


def extract_windows(text: str | None) -> tuple[list[bytes], list[int]]:
    if not text:
        return [], []
    data = text.encode().ljust(WINDOW_WIDTH, b"\xff")
    classes = entropy_classes(np.frombuffer(data, np.uint8), WINDOW_WIDTH).tolist()
    return [
        data[start : start + WINDOW_WIDTH] for start in range(len(classes))
    ], classes


def compute_reference_digest(text: str | None, rarity: RarityModel) -> bytes:
    windows, classes = extract_windows(text)
    ranks = [
        (rarity.precedence[entropy], offset) for offset, entropy in enumerate(classes)
    ]
    rank_windows = (
        ranks[max(0, start) : start + WINDOW_WIDTH]
        for start in range(1 - WINDOW_WIDTH, len(ranks))
    )
    votes = Counter(min(rank_window)[1] for rank_window in rank_windows if rank_window)
    features = list(
        dict.fromkeys(
            windows[offset]
            for offset in sorted(votes)
            if votes[offset] >= WINDOW_WIDTH // 4
        )
    )
    bits = np.zeros((-(-len(features) // 160), 2048), bool)
    for index, feature in enumerate(features):
        hashed = np.zeros(1, np.uint64)
        for word in np.frombuffer(feature, "<u8"):
            hashed = mix64(hashed ^ word)
        bits[
            index // 160, [int(hashed[0]) >> 11 * probe & 2047 for probe in range(5)]
        ] = True
    return np.packbits(bits).tobytes()


def compute_similarities(
    spark, rarity: RarityModel, pairs: dict[str, tuple]
) -> dict[str, float]:
    texts = create_df(
        spark,
        "name string, first string, second string",
        [(name, *pair) for name, pair in pairs.items()],
    )
    first = fingerprint("first", rarity)
    second = fingerprint("second", rarity)
    scored = texts.select(
        "name",
        fingerprint_similarity(first, second).alias("there"),
        fingerprint_similarity(second, first).alias("back"),
    )
    similarities = collect_by_key(scored, "name", "there", "back")
    assert all(
        forward == pytest.approx(reverse) for forward, reverse in similarities.values()
    )
    return {name: forward for name, (forward, _) in similarities.items()}


def test_rolling_entropy_matches_per_window_entropy():
    for window, actual in zip(
        *extract_windows(
            generate_text(1, 300) + "x" * 40 + "".join(map(chr, range(128)))
        ),
        strict=True,
    ):
        entropy = -sum(
            n / WINDOW_WIDTH * math.log2(n / WINDOW_WIDTH)
            for n in Counter(window).values()
        )
        assert -0.01 < 1000 * entropy / math.log2(WINDOW_WIDTH) - actual < 1.01


def test_rarer_classes_take_precedence(rarity):
    counts = Counter(
        entropy for _, text, *_ in ROWS for entropy in extract_windows(text)[1]
    )
    assert np.argsort(rarity.precedence).tolist() == sorted(
        range(N_CLASSES), key=lambda n: (counts[n], -n)
    )


def test_fingerprints_match_reference_implementation(spark, rarity):
    expected = sort_rows(
        (doc_id, compute_reference_digest(text, rarity)) for doc_id, text, *_ in ROWS
    )
    for docs in (
        make_documents(spark, ROWS).coalesce(1),
        make_documents(spark, ROWS[::-1]).repartition(5),
    ):
        assert (
            sort_rows(docs.select("doc_id", fingerprint("text", rarity)).collect())
            == expected
        )


def test_similarity_approximates_text_overlap(spark, rarity):
    short = generate_text(1, 400)
    long = generate_text(2, 20_000)
    other = generate_text(3, 20_000)
    pairs = {
        "equal": (LONG_TEXT, LONG_TEXT),
        "another last quarter": (
            short,
            short[: len(short) * 3 // 4] + other[: len(short) // 4],
        ),
        "another second half": (long, long[: len(long) // 2] + other[: len(long) // 2]),
        "unrelated": (long, other),
        "a few words against a book": (generate_text(4, 8), LONG_TEXT),
        "empty and null": ("", None),
        "empty and not": ("", "x"),
        "equal and tiny": ("x", "x"),
        "unequal and tiny": ("x", "y"),
    }
    expected = dict(zip(pairs, [1, 0.75, 0.5, 0, 0, 1, 0, 1, 0], strict=True))
    assert compute_similarities(spark, rarity, pairs) == pytest.approx(
        expected, abs=0.06
    )


def test_similarity_detects_moved_and_appended_passages_in_long_text(spark, rarity):
    pairs = {
        "moved": (LONG_TEXT, LONG_TEXT[333_333:] + LONG_TEXT[:333_333]),
        "end": (LONG_TEXT, LONG_TEXT + generate_text(1)),
    }
    similarities = compute_similarities(spark, rarity, pairs)
    assert similarities["moved"] > 0.5
    assert 0.99 < similarities["end"] < 1


def test_null_fingerprint_is_treated_as_empty(spark):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(None).cast("binary"), lit(b"")))
        .first()[0]
        == 1
    )


def test_empty_input(spark):
    rarity = fit_rarity(make_documents(spark))
    assert rarity.precedence == tuple(reversed(range(N_CLASSES)))
    assert make_documents(spark).select(fingerprint("text", rarity)).collect() == []
