"""Weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document, and a label model converts the votes into probabilistic labels.
These train a logistic regression on hashed terms, which generalises to texts where the heuristics abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, length

from eventlens.llm.batches import apply_scalar_udf
from eventlens.llm.corpus import identity, valid_utf8_or_empty
from eventlens.llm.learning import bounded_sample, minimize_adam, sigmoid
from eventlens.llm.terms import TokenRuns, distinct, to_buckets
from eventlens.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    cast_votes,
    fit_label_model,
)
from eventlens.sources.scratch import materialize

_HASH_BITS = 18
_CAPITALS, _REPEATED_PHRASES, _N_WEIGHTS = range(1 << _HASH_BITS, (1 << _HASH_BITS) + 3)
_FEATURES_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_BATCH_SIZE = 256
_STEPS = 400
_LEARNING_RATE = 0.3
_PENALTY = 0.02


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    bias: float
    weights: np.ndarray

    def score(self, text: str) -> float:
        buckets, values = _extract_features(text)
        return (
            float(
                sigmoid(self.bias + self.weights[buckets] @ values.astype(np.float64))
            )
            if len(buckets)
            else 0.0
        )


def fit_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = 20_000,
    max_example_chars: int = 64_000_000,
) -> QualityModel:
    """Fit the label model on all documents' votes, then train the classifier on a sample labelled with its posteriors.

    The sample is independent of row order and limited to `max_examples` untruncated texts and `max_example_chars`
    characters in total, which bounds the data collected to the driver. Texts on which all labelling functions abstain,
    such as null and empty ones, are excluded from the sample. Duplicate rows each contribute votes but form a single
    training example. Without training examples, the classifier falls back to the label model's prior.
    """
    texts = docs.select(
        identity(id_col, text_col), valid_utf8_or_empty(text_col).alias("text")
    )
    votes = apply_scalar_udf(
        col("text"), partial(cast_votes, labellers=labellers), pa.list_(pa.int8())
    )
    doc_votes = materialize(
        texts.select("identity", length("text").alias("n_chars"), votes.alias("votes"))
    )
    label_model = fit_label_model(doc_votes, len(labellers))

    eligible = doc_votes.filter(
        exists("votes", lambda vote: vote != 0) & (col("n_chars") <= max_example_chars)
    )
    sample = (
        bounded_sample(eligible.distinct(), "identity", max_examples)
        .withColumn("chars_so_far", F.sum("n_chars").over(Window.orderBy("draw")))
        .filter(col("chars_so_far") <= max_example_chars)
        .select(
            "identity", "draw", label_model.posterior(col("votes")).alias("posterior")
        )
    )
    examples = (
        texts.join(broadcast(materialize(sample)), "identity")
        .dropDuplicates(["identity"])
        .select(
            "draw",
            "posterior",
            apply_scalar_udf(col("text"), _extract_features, _FEATURES_TYPE).alias(
                "features"
            ),
        )
        .select("draw", "posterior", "features.*")
    )
    return QualityModel(
        label_model,
        *_train(examples.toArrow().sort_by("draw"), label_model.log_odds()[0]),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score the full text of each row without a shuffle.

    Returns `doc_id`, `score` from 0 (lowest quality) to 1, and `kept`, which is true when `score >= threshold`.
    Null, empty and blank texts score 0. There is one output row per input row, including duplicates and null ids.
    """
    score = apply_scalar_udf(valid_utf8_or_empty(text_col), model.score, pa.float64())
    scored = docs.select(col(id_col).alias("doc_id"), score.alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of words and symbol runs, and the square roots of their relative frequencies.

    Two extra buckets capture signals that the term hashes miss: uppercase words and repeated trigrams.
    """
    runs = TokenRuns(text)
    buckets, counts = distinct(
        to_buckets(runs.hashes(runs.starts, runs.ends), _HASH_BITS)
    )
    if len(buckets):
        second_letters = runs.points[runs.starts[runs.ends - runs.starts > 1] + 1]
        n_uppercase = np.count_nonzero(np.strings.isupper(second_letters.view("U1")))
        _, trigram_counts = distinct(runs.hashes(runs.starts[:-2], runs.ends[2:]))
        buckets = np.concatenate(
            [buckets, [_CAPITALS, _REPEATED_PHRASES]], dtype=np.int32
        )
        counts = np.concatenate(
            [counts, [n_uppercase, trigram_counts.sum() - len(trigram_counts)]]
        )
    return buckets, np.sqrt(counts / max(1, len(runs.starts)), dtype=np.float32)


def _train(examples: pa.Table, prior_log_odds: float) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by minimising L2-regularised cross-entropy against the posteriors."""
    buckets, values, posteriors = (
        examples[name].to_numpy() for name in ("buckets", "values", "posterior")
    )
    rng, params = np.random.default_rng(0), np.append(
        np.zeros(_N_WEIGHTS), prior_log_odds
    ).astype(np.float32)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        batch = rng.integers(len(posteriors), size=_BATCH_SIZE)
        columns = np.concatenate(buckets[batch])
        inputs = np.concatenate(values[batch])
        rows = np.repeat(np.arange(_BATCH_SIZE), list(map(len, buckets[batch])))
        errors = (
            sigmoid(params[-1] + np.bincount(rows, params[columns] * inputs))
            - posteriors[batch]
        ) / _BATCH_SIZE
        gradient = np.bincount(columns, errors[rows] * inputs, len(params)).astype(
            np.float32
        )
        gradient += _PENALTY / len(posteriors) * params
        gradient[-1] = errors.sum()
        return gradient

    if len(posteriors):
        params = minimize_adam(compute_gradient, params, _STEPS, _LEARNING_RATE)
    return float(params[-1]), params[:-1]
