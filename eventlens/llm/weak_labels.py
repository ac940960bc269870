"""Heuristic labeling functions for text quality, and a label model that learns their accuracy from their agreement."""

import math
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

from eventlens.llm.learning import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

_SYMBOL = re.compile(r"[#*$%&|<>{}\\^~]|!!")
_PUNCTUATION = "\"'(),.:;?«»“”„…"
_SENTENCE_ENDS = tuple('.?"”»。？！')

# Prior pseudo-counts: each labeling function starts with 8 correct votes out of 10 per class. This also breaks the
# symmetry between the good and bad classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class LabelingFunction:
    """Votes by thresholding `measure(text, words)`: GOOD at or beyond `good`, BAD at or beyond `bad`.

    Abstains between the two thresholds and on texts shorter than `min_words`, which must be at least 1.
    """

    name: str
    measure: Callable[[str, list[str]], float]
    good: float
    bad: float
    min_words: int = 5

    def vote(self, text: str, words: list[str]) -> int:
        if len(words) < self.min_words:
            return ABSTAIN
        scaled_score = (self.measure(text, words) - self.good) / (self.bad - self.good)
        return GOOD if scaled_score <= 0 else BAD if scaled_score >= 1 else ABSTAIN


def _symbols_per_word(text: str, words: list[str]) -> float:
    return len(_SYMBOL.findall(text)) / len(words)


def _alphabetic_word_ratio(text: str, words: list[str]) -> float:
    return sum(map(str.isalpha, map(str.strip, words, repeat(_PUNCTUATION)))) / len(
        words
    )


def _uppercase_word_ratio(text: str, words: list[str]) -> float:
    return sum(map(str.isupper, words)) / len(words)


def _unique_trigram_ratio(text: str, words: list[str]) -> float:
    return len(set(zip(words, words[1:], words[2:], strict=False))) / (len(words) - 2)


def _vocabulary_growth(text: str, words: list[str]) -> float:
    return math.log(len(set(words))) / math.log(len(words))


def _compression_ratio(text: str, words: list[str]) -> float:
    data = text.encode()
    return len(zlib.compress(data, 1)) / len(data)


def _terminated_line_ratio(text: str, words: list[str]) -> float:
    lines = [line for line in map(str.rstrip, text.splitlines()) if line]
    return sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines)


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", _symbols_per_word, good=0.05, bad=0.15),
    LabelingFunction(
        "plain_words", _alphabetic_word_ratio, good=0.85, bad=0.7, min_words=10
    ),
    LabelingFunction("shouting", _uppercase_word_ratio, good=0.2, bad=0.5),
    LabelingFunction(
        "fresh_phrases", _unique_trigram_ratio, good=0.8, bad=0.55, min_words=20
    ),
    LabelingFunction(
        "vocabulary", _vocabulary_growth, good=0.82, bad=0.75, min_words=20
    ),
    LabelingFunction(
        "compression", _compression_ratio, good=0.35, bad=0.28, min_words=20
    ),
    LabelingFunction("finished_lines", _terminated_line_ratio, good=0.6, bad=0.3),
)


def cast_votes(text: str, labellers: Sequence[LabelingFunction]) -> list[int]:
    words = text.split()
    return [labeller.vote(text, words) for labeller in labellers]


@dataclass(frozen=True)
class LabelModel:
    """Class prior and per-class accuracy of each labeling function, excluding abstentions (Dawid and Skene, 1979)."""

    share_good: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and the log-likelihood ratios of each GOOD and BAD vote."""
        return (
            math.log(self.share_good / (1 - self.share_good)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = lit(prior)
        for index, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
        ):
            logit += (
                when(votes[index] == GOOD, good_weight)
                .when(votes[index] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def fit_label_model(
    doc_votes: DataFrame, n_labellers: int, max_steps: int = 500
) -> LabelModel:
    """Fit a label model to the `votes` of all rows using expectation-maximisation.

    The model depends only on vote patterns, so only the counts of up to 3 ** `n_labellers` patterns are collected.
    """
    patterns = sorted(doc_votes.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_labellers)
    counts = np.array([count for _, count in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    has_vote = votes != ABSTAIN

    # Majority vote is a poor initialisation: each type of low-quality text triggers only a few labeling functions.
    prob_good = np.where(voted_bad.sum(axis=1) > 1, 0.0, 1.0)
    for _ in range(max_steps):
        good_counts = counts * prob_good
        bad_counts = counts * (1 - prob_good)
        model = LabelModel(
            (good_counts.sum() + _PRIOR_RIGHT) / (counts.sum() + _PRIOR_VOTES),
            (good_counts @ voted_good + _PRIOR_RIGHT)
            / (good_counts @ has_vote + _PRIOR_VOTES),
            (bad_counts @ voted_bad + _PRIOR_RIGHT)
            / (bad_counts @ has_vote + _PRIOR_VOTES),
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_prob_good = prob_good
        prob_good = sigmoid(prior + voted_good @ good_weights + voted_bad @ bad_weights)
        if np.allclose(prev_prob_good, prob_good, rtol=0, atol=1e-9):
            break
    return model
