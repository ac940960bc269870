"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector in a fixed-size table, and each pair of terms in a passage adds the
dot product of their vectors. This captures interactions that a linear model cannot, such as an insult and a group
name that are toxic only in combination.

A term's feature value is its evidence of toxicity, from 0 to 1, times the probability that a non-toxic passage of the
same length would not contain it. All other terms get a smaller baseline value as context. A text is scored in
overlapping windows, using the maximum logit minus the maximum that as many non-toxic windows would reach by chance.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
)

from eventlens.llm.batches import apply_scalar_udf
from eventlens.llm.corpus import uniform, valid_utf8_or_empty
from eventlens.llm.learning import bounded_sample, minimize_sparse_rmsprop, sigmoid
from eventlens.llm.terms import WORD, TokenRuns, distinct, to_buckets
from eventlens.sources.scratch import materialize

WINDOW_WORDS, OVERLAP_WORDS = 512, 32

# Term hashes use more bits than the row index, so terms that collide on a table row still have separate evidence.
_HASH_BITS, _N_ROWS = 30, 1 << 18
_TERMS_TYPE = pa.struct({"buckets": pa.list_(pa.int32()), "n_words": pa.int64()})
# Word prefixes are also terms, so the model generalises to word forms not seen in training.
_STEM_LENGTHS = (4, 6)

_N_PARTS = 8
_BATCH_SIZE = 64
_EPOCHS = 2
_MIN_STEPS = 400
_LEARNING_RATE = 0.2
# The weight penalty shrinks as the training set grows, but the factor penalty does not: a text has so many term pairs
# that even slight noise in the vectors of ordinary words would add up to false positives.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.3, 0.0001
# Fraction of terms dropped at each step, so that predictions do not rely on recognising every toxic term in a text.
_DROPOUT = 0.15
# Number of top non-toxic windows used to fit the tail, and the target false positive rate on long texts.
_TAIL_WINDOWS, _FALSE_ALARMS = 30, 0.01


@dataclass(frozen=True)
class ToxicTermStats:
    """Sorted hash buckets associated with toxic texts, with each one's evidence and background rate per word."""

    buckets: np.ndarray
    evidence: np.ndarray
    chance_rates: np.ndarray

    def inputs(self, buckets: np.ndarray, n_words: int) -> np.ndarray:
        """Return the feature value for each distinct bucket in a passage."""
        features = np.full(len(buckets), max(1, n_words) ** -0.5, np.float32)
        if len(self.buckets):
            indices = np.searchsorted(self.buckets[:-1], buckets)
            matched = np.flatnonzero(self.buckets[indices] == buckets)
            adjusted_evidence = self.evidence[indices[matched]] * np.exp(
                -self.chance_rates[indices[matched]] * n_words
            )
            features[matched] = np.maximum(features[matched], adjusted_evidence)
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine in which each row of `table` holds a linear weight followed by a latent vector.
    Logits of a non-toxic text with n windows rarely exceed `chance_level` + `chance_growth` * log(n).
    """

    leanings: ToxicTermStats
    bias: float
    table: np.ndarray
    chance_level: float = 0.0
    chance_growth: float = 1.0

    def score(self, text: str) -> float:
        logits = self.window_logits(text)
        length_correction = min(0.0, self.chance_level) + self.chance_growth * math.log(
            len(logits)
        )
        return float(sigmoid(max(logits) - max(0.0, length_correction)))

    def window_logits(self, text: str) -> list[float]:
        """Split the full text into evenly sized, overlapping windows and return the logit of each."""
        terms = hash_word_terms(text)
        n_windows = max(1, math.ceil(len(terms) / WINDOW_WORDS))
        logits = []
        for window in range(n_windows):
            start, end = (
                len(terms) * index // n_windows for index in (window, window + 1)
            )
            buckets, n_words = _to_bag_of_terms(terms[start : end + OVERLAP_WORDS])
            scaled = (
                self.table.take(buckets % _N_ROWS, axis=0)
                * self.leanings.inputs(buckets, n_words)[:, None]
            )
            ones = np.ones(len(scaled), np.float32)
            logits.append(
                self.bias + float(_logits(ones @ scaled, ones @ np.square(scaled)))
            )
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 30_000,
    rank: int = 8,
    calibration_share: float = 0.2,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of the documents that `labels` marks toxic (1) or non-toxic (0).

    Training samples at most `max_examples` labelled documents, up to half that per class, independently of row order.
    Only their distinct hashed terms are collected to the driver. A `rank` of 0 gives a linear model. A
    `calibration_share` fraction of the non-toxic sample is held out to calibrate scores on unseen non-toxic windows.

    Null ids and labels are ignored, duplicate rows count once, and conflicting labels resolve to toxic. If either
    class has no examples, as with empty input, the model scores every text as non-toxic.
    """
    doc_labels = labels.groupBy(col(id_col).alias("doc_id")).agg(
        (F.max(label_col).cast("int") == 1).alias("toxic")
    )
    texts = docs.select(
        col(id_col).alias("doc_id"), valid_utf8_or_empty(text_col).alias("text")
    )
    doc_labels = materialize(doc_labels.join(texts, "doc_id", "left_semi"))
    toxic, non_toxic = (
        bounded_sample(doc_labels.filter(condition), "doc_id", max_examples // 2)
        for condition in ("toxic", "!toxic")
    )
    sampled_texts = texts.join(broadcast(toxic.unionByName(non_toxic)), "doc_id")
    sample = materialize(
        sampled_texts.groupBy("draw", "toxic").agg(F.max("text").alias("text"))
    )
    is_holdout = ~col("toxic") & (uniform(col("draw")) < calibration_share)
    bags = apply_scalar_udf(
        col("text"), lambda text: _to_bag_of_terms(hash_word_terms(text)), _TERMS_TYPE
    ).alias("bag")
    examples = materialize(
        sample.filter(~is_holdout)
        .select("draw", "toxic", bags)
        .select("draw", "toxic", "bag.*")
    )
    n_examples, n_toxic, n_words = examples.agg(
        count("*"), count_if("toxic"), F.sum("n_words")
    ).first()
    if not 0 < n_toxic < n_examples:
        return ToxicityModel(
            ToxicTermStats(*np.zeros((3, 0))),
            -math.inf,
            np.zeros((_N_ROWS, 1), np.float32),
        )

    term_stats = _compute_toxic_term_stats(examples, n_examples, n_toxic, n_words)
    # Collect in chunks so that the full sample is never on the driver heap at once.
    chunks = (
        examples.filter(f"pmod(xxhash64(draw), {_N_PARTS}) = {chunk}").toArrow()
        for chunk in range(_N_PARTS)
    )
    return _calibrate(
        _train(term_stats, pa.concat_tables(chunks), rank), sample.filter(is_holdout)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1 for its untruncated text, without a shuffle.

    Null and empty texts are scored from the bias alone. Duplicate rows and null ids are preserved, and empty input
    gives empty output.
    """
    return docs.select(
        col(id_col).alias("doc_id"), _score_column(model, text_col).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` whose toxicity score is strictly below `threshold`, without a shuffle.

    Null, empty, very long and duplicate texts are scored as in `score_toxicity`. Empty input gives empty output.
    """
    return docs.filter(_score_column(model, text_col) < threshold)


def hash_word_terms(text: str) -> np.ndarray:
    """Return one row per word with the hash buckets of the word and its stems. Short words serve as their own stems."""
    runs = TokenRuns(text.casefold())
    starts = runs.starts[runs.kinds == WORD, None]
    ends = runs.ends[runs.kinds == WORD, None]
    term_ends = np.minimum(ends, starts + (len(runs.points), *_STEM_LENGTHS))
    # Offset stem hashes so that they do not collide with whole words of the same spelling.
    return to_buckets(
        runs.hashes(starts, term_ends) + ((term_ends < ends).astype(np.uint64) << 40),
        _HASH_BITS,
    )


def _to_bag_of_terms(terms: np.ndarray) -> tuple[np.ndarray, int]:
    return distinct(terms.ravel())[0], len(terms)


def _score_column(model: ToxicityModel, text_col: str) -> Column:
    return apply_scalar_udf(valid_utf8_or_empty(text_col), model.score, pa.float64())


def _logits(sums: np.ndarray, sums_of_squares: np.ndarray) -> np.ndarray:
    """Return the linear term plus the pairwise interactions, computed as (square of sum - sum of squares) / 2."""
    return sums[..., 0] + (np.square(sums) - sums_of_squares)[..., 1:].sum(axis=-1) / 2


def _compute_toxic_term_stats(
    examples: DataFrame, n_examples: int, n_toxic: int, n_words: int
) -> ToxicTermStats:
    def log_likelihood(hits: Column, trials: Column) -> Column:
        hits_term, misses_term, trials_term = (
            n * log(greatest(n, lit(1))) for n in (hits, trials - hits, trials)
        )
        return hits_term + misses_term - trials_term

    doc_freq = col("texts")
    toxic_doc_freq = col("toxic_texts")
    terms = examples.select("toxic", explode("buckets").alias("bucket"))
    counts = terms.groupBy("bucket").agg(
        count("*").alias("texts"), count_if("toxic").alias("toxic_texts")
    )
    counts = materialize(counts.filter(doc_freq > 1))
    gain = log_likelihood(toxic_doc_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_doc_freq, n_examples - doc_freq
    )
    gain -= log_likelihood(lit(n_toxic), lit(n_examples))
    # The best of n unrelated terms gains about log(n) by chance, so confidence saturates there. In a large sample even
    # a weak association is significant, so scale by effect size: how far the term raises the toxic rate towards 1.
    confidence = least(lit(1), gain / math.log(2 + counts.count())) ** 2
    evidence = (
        confidence
        * (toxic_doc_freq / doc_freq * n_examples - n_toxic)
        / (n_examples - n_toxic)
    )
    scored_terms = counts.select(
        "bucket",
        evidence.alias("evidence"),
        (doc_freq - evidence * toxic_doc_freq) / max(1, n_words),
    )
    # Evidence below this threshold never exceeds the baseline feature value that every term gets.
    toxic_terms = scored_terms.filter(
        col("evidence") > (WINDOW_WORDS + OVERLAP_WORDS) ** -0.5
    )
    return ToxicTermStats(
        *(
            column.to_numpy()
            for column in toxic_terms.toArrow().sort_by("bucket").columns
        )
    )


def _train(term_stats: ToxicTermStats, examples: pa.Table, rank: int) -> ToxicityModel:
    """Minimise the L2-regularised logistic loss. The bias is the weight of an extra row shared by all examples."""
    order = np.argsort(examples["draw"].to_numpy())
    buckets, n_words, toxic = (
        examples[name].to_numpy()[order] for name in ("buckets", "n_words", "toxic")
    )
    # Oversample the minority class by the square root of the class imbalance ratio.
    sample_weights = np.where(toxic, math.sqrt((~toxic).sum() / toxic.sum()), 1)
    rng = np.random.default_rng(0)
    penalties = np.float32([_WEIGHT_PENALTY / len(order), *[_FACTOR_PENALTY] * rank])

    def compute_batch_gradient(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch = rng.choice(
            len(order), _BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        row_indices, gradients = [], []
        for example in batch:
            term_ids = buckets[example][rng.random(len(buckets[example])) >= _DROPOUT]
            features = term_stats.inputs(term_ids, n_words[example])
            term_ids = term_ids % _N_ROWS
            gradient, error = _compute_gradients(
                table.take(term_ids, axis=0),
                features,
                table[_N_ROWS, 0],
                toxic[example],
            )
            row_indices += [term_ids, [_N_ROWS]]
            gradients += [gradient, np.eye(1, 1 + rank) * error]
        active_rows, inverse_indices = np.unique(
            np.concatenate(row_indices), return_inverse=True
        )
        sums = np.column_stack(
            [
                np.bincount(inverse_indices, column)
                for column in np.concatenate(gradients).T
            ]
        )
        return active_rows, sums.astype(
            np.float32
        ) / _BATCH_SIZE + penalties * table.take(active_rows, axis=0)

    table = rng.standard_normal((_N_ROWS + 1, 1 + rank), np.float32) * np.float32(
        [0, *[0.05] * rank]
    )
    minimize_sparse_rmsprop(
        compute_batch_gradient,
        table,
        max(_MIN_STEPS, _EPOCHS * len(order) // _BATCH_SIZE),
        _LEARNING_RATE,
    )
    return ToxicityModel(term_stats, float(table[_N_ROWS, 0]), table[:_N_ROWS])


def _compute_gradients(
    rows: np.ndarray, features: np.ndarray, bias: float, toxic: bool
) -> tuple[np.ndarray, float]:
    """Return the gradients of one example's loss with respect to its table rows and the bias."""
    scaled = rows * features[:, None]
    sums = features @ rows
    error = sigmoid(bias + _logits(sums, np.square(features) @ np.square(rows))) - toxic
    # Each latent vector interacts with the sum of all the others.
    leave_one_out_sums = sums - scaled
    leave_one_out_sums[:, 0] = 1
    return leave_one_out_sums * (error * features)[:, None], error


def _calibrate(model: ToxicityModel, holdout: DataFrame) -> ToxicityModel:
    """Fit an exponential tail to the top held-out non-toxic logits. With too few, keep the conservative defaults."""
    window_logits = apply_scalar_udf(
        col("text"), model.window_logits, pa.list_(pa.float64())
    )
    logits = np.sort(holdout.select(explode(window_logits)).toArrow()[0].to_numpy())
    if len(logits) <= _TAIL_WINDOWS:
        return model
    tail_threshold = logits[-_TAIL_WINDOWS - 1]
    tail_scale = logits[-_TAIL_WINDOWS:].mean() - tail_threshold
    tail_quantile = tail_threshold + tail_scale * math.log(
        _TAIL_WINDOWS / len(logits) / _FALSE_ALARMS
    )
    return replace(
        model, chance_level=float(tail_quantile), chance_growth=float(tail_scale)
    )
