"""Text quality classifier trained without negative labels, using positive-unlabelled (PU) learning.

If a fraction ``prior`` of the corpus is positive (high quality), the loss on the negatives equals
the loss on the whole corpus minus ``prior`` times the loss on trusted positives. This estimate is
unbiased, but overfitting can drive it negative, so it is clamped at zero (Kiryo et al., 2017):

    risk = prior * E_trusted[loss(+1)] + max(0, E_all[loss(-1)] - prior * E_trusted[loss(-1)])

For a linear model with logistic loss the risk is convex, and Newton's method converges in a few
passes. The class prior is estimated from the top-scoring texts (Garg et al., 2021). Texts are read
once; each pass scans the full feature set, and only aggregates are collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import (
    Columns,
    select_keyed_texts,
    map_batches,
    map_texts,
    exclude_documents,
)
from wardpulse.llm.shuffles import materialize
from wardpulse.llm.words import to_list_array, hash_ngrams, sorted_unique, tokenize

# Byte classes whose relative frequencies are features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&",
    b"|",
    b"<>{}[]=_\\/",
    b"'\"()-",
)
_WORD_FEATURES = 7
N_FEATURES = 1 + len(_BYTE_CLASSES) + 1 + _WORD_FEATURES

_MAX_PASSES = 25
_SCORE_BINS = 2000
_ROWS_PER_TASK = 500_000

# Trusted texts are split in half: one role trains the ranking model and the other estimates the
# prior. Unlabelled texts have role 0.
_RANKING, _GAUGING = 1, 2

# Applies a function to each batch's features and roles, and sums the results over the corpus.
Aggregator = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with feature ``weights`` and the estimated positive class ``prior``."""

    weights: tuple[float, ...]
    prior: float

    def score(self) -> Column:
        """Return the positive class probability, computed from the ``features`` column."""
        logit = " + ".join(
            f"features[{i}] * {weight!r}D" for i, weight in enumerate(self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Train on and score all documents, using the ``doc_id`` values in ``trusted`` as positives.

    Returns ``doc_id``, ``text_hash``, ``score`` and ``predicted`` (1 if the score is at least 0.5).
    Scores depend only on the text, and null or empty texts are scored too. There is one output row
    per input row, including duplicates and null ids. With no trusted documents every score is 0.5.
    """
    trusted_flags = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features_df = materialize(
        extract_text_features(docs)
        .join(trusted_flags, "doc_id", "left")
        .fillna({"trusted": False})
    )
    return (
        features_df.withColumn("score", fit_quality_model(features_df).score())
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("features", "trusted")
    )


def filter_by_classifier(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the documents that ``score_quality`` classifies as positive, with all their columns."""
    return exclude_documents(docs, score_quality(docs, trusted).filter("predicted = 0"))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and language-independent surface ``features`` per text."""

    def featurize(texts: pa.Array) -> Columns:
        values = build_feature_matrix(texts).ravel()
        return {
            "features": to_list_array(values, np.arange(len(texts) + 1) * N_FEATURES)
        }

    return map_texts(select_keyed_texts(docs), featurize, "features array<float>")


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row per text: an intercept, then the square roots of byte and word frequencies.

    The square root amplifies features that are rare in prose.
    """
    byte_to_class = bytearray([len(_BYTE_CLASSES)] * 256)
    for class_id, codes in enumerate(_BYTE_CLASSES):
        for code in codes:
            byte_to_class[code] = class_id
    words = tokenize(texts)
    classes_by_text = np.split(
        np.frombuffer(words.data.translate(byte_to_class), np.uint8),
        words.origins[1:-1],
    )
    byte_counts = np.array(
        [
            np.bincount(classes, minlength=len(_BYTE_CLASSES) + 1)
            for classes in classes_by_text
        ]
    )

    def count_duplicates(ngram_hashes: np.ndarray, n_incomplete: int) -> list[int]:
        complete_ngrams = (
            ngrams[: max(len(ngrams) - n_incomplete, 0)]
            for ngrams in words.by_text(ngram_hashes)
        )
        return [len(ngrams) - len(sorted_unique(ngrams)) for ngrams in complete_ngrams]

    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = words.owners
    is_adjacent_repeat = (hashes == np.roll(hashes, -1)) & (words.room() > 1)
    masks = (is_adjacent_repeat, lengths <= 3, lengths >= 20)
    word_counts = np.column_stack(
        [
            *(np.bincount(text_indices[mask], minlength=len(texts)) for mask in masks),
            count_duplicates(hashes, 0),
            count_duplicates(hash_ngrams(hashes, 2), 1),
            count_duplicates(hash_ngrams(hashes, 4), 3),
            np.ones(len(texts)),
        ]
    )
    # Smooth the denominators so that very short texts do not get extreme frequencies.
    frequencies = (
        np.ones((len(texts), 1)),
        byte_counts / (np.diff(words.origins)[:, None] + 20),
        word_counts / (words.counts[:, None] + 3),
    )
    return np.sqrt(np.hstack(frequencies)).astype(np.float32)


def fit_quality_model(features_df: DataFrame) -> QualityModel:
    """Fit the model on the output of ``extract_text_features`` plus a boolean ``trusted`` column."""
    n_total, n_trusted = features_df.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_trusted:
        return QualityModel((0.0,) * N_FEATURES, 1.0)

    role = F.expr(f"if(trusted, if(text_hash < 0, {_RANKING}, {_GAUGING}), 0) AS role")
    n_partitions = max(
        features_df.sparkSession.sparkContext.defaultParallelism,
        n_total // _ROWS_PER_TASK,
    )
    return fit_positive_unlabelled(
        partial(_total, features_df.select("features", role).coalesce(n_partitions)),
        n_total,
    )


def fit_positive_unlabelled(aggregate: Aggregator, n_total: int) -> QualityModel:
    """Fit a ranker on half the trusted texts, estimate the prior on the rest, then refit on all."""

    def compute_moments(x: np.ndarray, roles: np.ndarray) -> np.ndarray:
        splits = (x[roles == role] for role in (_RANKING, _GAUGING))
        return np.array([np.einsum("ri,rj->ij", split, split) for split in splits])

    ranking_moments, holdout_moments = aggregate(compute_moments)
    weights, prior = np.zeros(N_FEATURES), 1.0
    if ranking_moments.any() and holdout_moments.any():
        ranking_weights = _minimise(
            aggregate, weights, 0.5, [_RANKING], ranking_moments, n_total
        )
        histograms = aggregate(
            lambda x, roles: _score_histograms(x @ ranking_weights, roles == _GAUGING)
        )
        weights = ranking_weights
        prior = estimate_prior(*histograms)
    weights = _minimise(
        aggregate,
        weights,
        prior,
        [_RANKING, _GAUGING],
        ranking_moments + holdout_moments,
        n_total,
    )
    return QualityModel(tuple(weights.tolist()), prior)


def estimate_prior(corpus_hist: np.ndarray, trusted_hist: np.ndarray) -> float:
    """Estimate the positive class prior from two histograms in ascending score order.

    Above any threshold, the ratio of the corpus tail fraction to the trusted tail fraction is at
    least the prior, with equality once no negatives remain. The threshold with the lowest upper
    confidence bound is used. The estimate is reduced by one standard error, because overestimating
    the prior causes false positives.
    """
    corpus_tail, trusted_tail = (
        hist[::-1].cumsum() / hist.sum() for hist in (corpus_hist, trusted_hist)
    )
    corpus_tail = corpus_tail[trusted_tail > 0]
    trusted_tail = trusted_tail[trusted_tail > 0]
    margin = sum(
        math.sqrt(math.log(40) / (2 * hist.sum()))
        for hist in (corpus_hist, trusted_hist)
    )
    best_index = np.argmin((corpus_tail + margin) / trusted_tail)
    prior = min(corpus_tail[best_index] / trusted_tail[best_index], 1)
    return float(prior * (1 - 0.5 / math.sqrt(trusted_hist.sum() + 1)))


def _total(
    rows: DataFrame, work: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``work`` to each batch and sum element-wise, first within and then across partitions."""
    zero_value = work(np.empty((0, N_FEATURES)), np.empty(0)).astype(float)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sums = zero_value
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
            partial_sums = partial_sums + work(
                features.astype(float), batch["role"].to_numpy()
            )
        yield {"place": np.arange(partial_sums.size), "value": partial_sums.ravel()}

    sums = (
        map_batches(rows, sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return (
        sums.toArrow().sort_by("place").column(1).to_numpy().reshape(zero_value.shape)
    )


def _score_histograms(logits: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
    bins = ((logits / (4 + np.abs(logits)) + 1) / 2 * _SCORE_BINS).astype(int)
    return np.array(
        [
            np.bincount(subset, minlength=_SCORE_BINS + 1)
            for subset in (bins, bins[is_trusted])
        ]
    )


def _loss_sums(features: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the summed logistic loss, gradient and Hessian for label +1 or -1 as one vector."""
    losses = np.logaddexp(0, -label * (features @ weights))
    error_probs = -np.expm1(-losses)
    hessian = np.einsum(
        "ri,rj->ij", features * (error_probs * (1 - error_probs))[:, None], features
    )
    return np.concatenate(
        [[losses.sum()], -label * (error_probs @ features), hessian.ravel()]
    )


def _minimise(
    aggregate: Aggregator,
    weights: np.ndarray,
    prior: float,
    trusted_roles: list[int],
    moments: np.ndarray,
    n_total: int,
) -> np.ndarray:
    """Minimise the non-negative PU risk by Newton's method, halving steps that do not reduce it.

    Trusted texts differ from other positives through sampling noise, mostly in high-variance
    features. Weights are regularised by that variance, derived from the features' second
    ``moments``, so that the model does not mistake noise for evidence of low quality.
    """
    n_trusted = moments[0, 0]
    means = moments[0] / moments[0, 0]
    covariance = moments / n_trusted - np.outer(means, means)
    penalty = 3 * covariance / math.sqrt(n_trusted) + np.eye(N_FEATURES) * (
        1e-6 + 2e-3 / n_trusted
    )

    def compute_risk_terms(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def sum_batch_losses(x: np.ndarray, roles: np.ndarray) -> np.ndarray:
            trusted = x[np.isin(roles, trusted_roles)]
            cases = ((trusted, 1), (trusted, -1), (x, -1))
            return np.array([_loss_sums(rows, w, label) for rows, label in cases])

        trusted_pos_loss, trusted_neg_loss, corpus_neg_loss = aggregate(
            sum_batch_losses
        ) / [[n_trusted], [n_trusted], [n_total]]
        ridge = np.concatenate([[w @ penalty @ w / 2], penalty @ w, penalty.ravel()])
        return (
            prior * trusted_pos_loss + ridge,
            corpus_neg_loss - prior * trusted_neg_loss,
        )

    best_risk, step = math.inf, np.zeros(N_FEATURES)
    for _ in range(_MAX_PASSES):
        pos_risk, neg_risk = compute_risk_terms(weights + step)
        risk = pos_risk[0] + max(neg_risk[0], 0)
        if risk >= best_risk:
            step = step / 2
            continue
        weights, best_risk = weights + step, risk
        step, expected_decrease = _newton_step(pos_risk, neg_risk)
        if expected_decrease < 1e-3:
            break
    return weights


def _newton_step(
    pos_risk: np.ndarray, neg_risk: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the clamped risk's quadratic model, and the expected decrease.

    ``multiplier`` weights the negative-class risk: 1 when that risk is above zero, 0 when it is
    below, and at the clamp boundary the value that keeps it at zero.
    """
    grad_slice = slice(1, N_FEATURES + 1)
    hessian_slice = slice(N_FEATURES + 1, None)
    multiplier = 1.0
    for _ in range(5):
        hessian = (pos_risk + multiplier * neg_risk)[hessian_slice].reshape(
            N_FEATURES, N_FEATURES
        )
        pos_direction, neg_direction = (
            np.linalg.solve(hessian, term[grad_slice]) for term in (pos_risk, neg_risk)
        )
        sensitivity = max(neg_risk[grad_slice] @ neg_direction, 1e-12)
        multiplier = np.clip(
            (neg_risk[0] - neg_risk[grad_slice] @ pos_direction) / sensitivity, 0, 1
        )
    step = -pos_direction - multiplier * neg_direction
    expected_decrease = (
        -pos_risk[grad_slice] @ step
        + max(neg_risk[0], 0)
        - max(neg_risk[0] + neg_risk[grad_slice] @ step, 0)
    )
    return step, expected_decrease
