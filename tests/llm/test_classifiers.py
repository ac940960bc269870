"""Tests for the toxicity and quality classifiers. The insults, group names and junk text here are synthetic."""

import math
import random
import shutil
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm import queries, weak_labels
from eventlens.llm.corpus import SCHEMAS
from eventlens.llm.quality_classifier import fit_quality, score_quality
from eventlens.llm.terms import SYMBOL, WORD, TokenRuns
from eventlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    hash_word_terms,
)
from eventlens.llm.weak_labels import fit_label_model
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_by_key, create_df, values


@pytest.fixture(scope="module")
def truth(data_root) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(data_root) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.1/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def sample_model(spark, data_root) -> ToxicityModel:
    return queries.toxicity_model(spark, str(data_root / "sf0.1"))


def make_toxic_labels(spark, labels_by_id: dict[int | None, bool | None]):
    rows = [
        {"doc_id": doc_id, "toxic": None if label is None else int(label)}
        for doc_id, label in labels_by_id.items()
    ]
    return create_df(spark, SCHEMAS["labels"], rows)


def test_token_run_hashes_are_position_independent():
    first = TokenRuns("né, né😀")
    second = TokenRuns("\tother né")
    assert first.kinds.tolist() == [WORD, SYMBOL, WORD, SYMBOL]
    hashes = [
        *first.hashes(first.starts, first.ends),
        *second.hashes(second.starts, second.ends),
    ]
    assert hashes[0] == hashes[2] == hashes[5]
    assert len(set(hashes)) == 4


@pytest.mark.parametrize(("rank", "least", "most"), [(8, 0.97, 1.0), (0, 0.0, 0.8)])
def test_context_dependent_toxicity_requires_pairwise_interactions(
    spark, rank, least, most
):
    phrases = {
        "rotten zorbians": True,
        "tasty zorbians": False,
        "rotten apples": False,
        "tasty apples": True,
    }
    examples = [
        (doc_id, f"{generate_text(doc_id, 6)} {phrase}", phrases[phrase])
        for doc_id, phrase in enumerate(list(phrases) * 400)
    ]
    train_set = examples[:1_200]
    test_set = examples[1_200:]
    labels = make_toxic_labels(
        spark, {doc_id: is_toxic for doc_id, _, is_toxic in train_set}
    )
    model = fit_toxicity(
        make_documents(spark, [example[:2] for example in train_set]), labels, rank=rank
    )
    assert (
        least
        <= np.mean(
            [(model.score(text) >= 0.5) == is_toxic for _, text, is_toxic in test_set]
        )
        <= most
    )


def test_detects_toxicity_at_end_of_long_text_among_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 20 + n) + " You blorty snerk." * (n % 5 == 0))
        for n in range(300)
    ]
    edge_case_labels = {9001: False, 9004: False, 9002: None, None: True}
    labels = make_toxic_labels(
        spark, {n: n % 5 == 0 for n in range(300)} | edge_case_labels
    )
    model = fit_toxicity(make_documents(spark, rows + EDGE_CASE_ROWS), labels)
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT + " You blorty snerk.")]
    )
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.dtypes == docs.dtypes
    assert values(clean_docs, "doc_id") == [
        None,
        9001,
        9002,
        9003,
        9004,
        9004,
        9004,
        9006,
    ]
    assert all(
        0 <= score <= 1 for score in values(score_toxicity(docs, model), "score")
    )


def test_weakly_correlated_term_has_low_evidence_despite_many_examples(spark):
    labels_by_id = {n: n % 2 == 0 for n in range(6_000)}
    rows = [
        (n, "rather " * (n % 20 < 9 + 2 * label) + "snerk" * label)
        for n, label in labels_by_id.items()
    ]
    model = fit_toxicity(
        make_documents(spark, rows),
        make_toxic_labels(spark, labels_by_id),
        calibration_share=0,
    )
    assert sorted(set(model.leanings.evidence)) == pytest.approx([0.2, 1])


def test_single_class_training_data_gives_zero_toxicity_scores(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assert set(
        values(
            score_toxicity(
                docs, fit_toxicity(docs, make_toxic_labels(spark, {9004: True}))
            ),
            "score",
        )
    ) == {0}


def test_toxicity_on_held_out_documents(spark, data_root, truth):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    predictions = collect_by_key(scores.filter("held_out"), "doc_id", "predicted")
    recall, false_positive_rate = (
        np.mean(
            [
                prediction
                for doc_id, prediction in predictions.items()
                if doc_id in truth and truth[doc_id]["toxic"] == label
            ]
        )
        for label in (1, 0)
    )
    assert recall > 0.85
    assert false_positive_rate < 0.01


def test_score_matches_explicit_sum_over_terms_and_pairs(sample_model, texts, truth):
    short_ids = [doc_id for doc_id in truth if len(texts[doc_id]) < 300]
    for doc_id in [
        *short_ids[:5],
        *[doc_id for doc_id in short_ids if truth[doc_id]["toxic"]][:5],
    ]:
        buckets = np.unique(terms := hash_word_terms(texts[doc_id]))
        weights = sample_model.table[buckets % len(sample_model.table)].astype(float)
        features = list(
            zip(sample_model.leanings.inputs(buckets, len(terms)), weights, strict=True)
        )
        logit = sample_model.bias + sum(x * w[0] for x, w in features)
        logit += sum(
            x_i * x_j * (w_i[1:] @ w_j[1:])
            for (x_i, w_i), (x_j, w_j) in combinations(features, 2)
        )
        assert sample_model.score(texts[doc_id]) == pytest.approx(
            1 / (1 + math.exp(-logit)), abs=1e-5
        )


def test_book_length_text_is_flagged_only_with_toxic_passage(
    sample_model, texts, truth
):
    rng = random.Random(1)
    clean_texts = [texts[doc_id] for doc_id in truth if not truth[doc_id]["toxic"]]
    toxic_passages = [
        texts[doc_id]
        for doc_id in truth
        if truth[doc_id]["toxic"] and len(texts[doc_id]) > 2_000
    ]
    for passage in toxic_passages[:5]:
        chapters = rng.sample(clean_texts, 900)
        assert len(" ".join(chapters).split()) > 300_000
        assert sample_model.score("\n".join(chapters)) < 0.5
        assert (
            sample_model.score("\n".join([*chapters[:400], passage, *chapters[400:]]))
            > 0.5
        )


def test_learns_insults_with_rare_group_names_in_typical_length_texts(
    spark, texts, truth
):
    rng = random.Random(2)
    group_names, neutral_nouns = (
        [f"{consonant}{vowel}qians" for consonant in "zxkv" for vowel in vowels]
        for vowels in ("uoi", "aey")
    )
    phrases = [
        (adjective, noun)
        for adjective in ("rotten", "tasty")
        for noun in group_names + neutral_nouns
    ]
    base_texts = [
        texts[doc_id]
        for doc_id in truth
        if not truth[doc_id]["toxic"] and 600 < len(texts[doc_id]) < 5_000
    ]
    texts_with_phrases = [(text, *rng.choice(phrases)) for text in base_texts]
    examples = [
        (f"{text} {adjective} {noun}", adjective == "rotten" and noun in group_names)
        for text, adjective, noun in texts_with_phrases
    ]
    train_set = dict(enumerate(examples[:-400]))
    test_set = examples[-400:]
    labels = make_toxic_labels(
        spark, {doc_id: is_toxic for doc_id, (_, is_toxic) in train_set.items()}
    )
    model = fit_toxicity(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in train_set.items()]
        ),
        labels,
    )
    assert (
        np.mean([(model.score(text) >= 0.5) == is_toxic for text, is_toxic in test_set])
        > 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    flipped = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped[::-1]), tmp_path / "labels.parquet")
    shutil.copyfile(
        data_root / "sf0.01/documents.parquet", tmp_path / "documents.parquet"
    )
    before, after = (
        queries.toxicity_scores(spark, str(folder))
        for folder in (data_root / "sf0.01", tmp_path)
    )
    assert collect_by_key(before, "doc_id", "score") == collect_by_key(
        after, "doc_id", "score"
    )


def test_label_model_matches_row_wise_expectation_maximisation(spark):
    def estimate_smoothed_accuracy(
        weights: list[float], is_correct: list[bool], has_voted: list[bool]
    ) -> float:
        hits, trials = (
            sum(weight for weight, included in zip(weights, mask) if included)
            for mask in (is_correct, has_voted)
        )
        return (hits + weak_labels._PRIOR_RIGHT) / (trials + weak_labels._PRIOR_VOTES)

    def estimate_accuracies(weights: list[float], label: int) -> list[float]:
        return [
            estimate_smoothed_accuracy(
                weights, [vote == label for vote in votes], votes
            )
            for votes in zip(*rows)
        ]

    def compute_likelihood(
        row: list[int], accuracies: list[float], label: int
    ) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    rng = random.Random(9)
    rows = [
        rng.choices([label, -label, 0], [7, 1, 2], k=4)
        for label in [1] * 200 + [-1] * 100
    ]
    posteriors = [float(row.count(-1) < 2) for row in rows]
    for _ in range(200):
        prior = (sum(posteriors) + weak_labels._PRIOR_RIGHT) / (
            len(rows) + weak_labels._PRIOR_VOTES
        )
        accuracies_on_good, accuracies_on_bad = estimate_accuracies(
            posteriors, 1
        ), estimate_accuracies([1 - p for p in posteriors], -1)
        joint_probs = [
            (
                prior * compute_likelihood(row, accuracies_on_good, 1),
                (1 - prior) * compute_likelihood(row, accuracies_on_bad, -1),
            )
            for row in rows
        ]
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint_probs]
    model = fit_label_model(create_df(spark, "votes array<int>", zip(rows)), 4)
    assert [
        model.share_good,
        *model.right_on_good,
        *model.right_on_bad,
    ] == pytest.approx([prior, *accuracies_on_good, *accuracies_on_bad])


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    classes = np.where(rng.random((30_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, classes, -classes)
    votes *= rng.random((30_000, 5)) < 0.8
    model = fit_label_model(
        create_df(spark, "votes array<int>", zip(votes.tolist())), 5
    )
    assert model.share_good == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.04)


def test_quality_classifier_matches_unseen_labels(spark, data_root, truth):
    predictions = collect_by_key(
        queries.quality_scores(spark, str(data_root / "sf0.1")), "doc_id", "kept"
    )
    recall, false_positive_rate = (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, row in truth.items()
                if row["quality"] == label
            ]
        )
        for label in (1, 0)
    )
    assert recall > 0.99
    assert false_positive_rate < 0.05


def test_quality_classifier_trained_on_small_sample_handles_edge_case_rows(spark):
    junk_rows = [
        (-1 - n, generate_text(n).upper().replace(" ", "!! ")) for n in range(60)
    ]
    docs = make_documents(
        spark,
        [*((n, generate_text(n)) for n in range(300)), *junk_rows, *EDGE_CASE_ROWS],
    )
    scores = score_quality(
        docs, fit_quality(docs, max_examples=200, max_example_chars=80_000)
    )
    assert values(scores.filter("NOT kept"), "doc_id") == [
        *range(-60, 0),
        9001,
        9002,
        9003,
    ]


def test_quality_classifier_handles_empty_input(spark):
    assert (
        score_quality(
            make_documents(spark), fit_quality(make_documents(spark))
        ).collect()
        == []
    )
