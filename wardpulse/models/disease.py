"""Predict the disease label from the five vitals with Gaussian naive Bayes.

Training is a single aggregation, and scoring is a single pass with no shuffle. Missing or
implausible vitals are excluded from a row's likelihood, so no imputation is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardpulse.functions.values import (
    PLAUSIBLE_RANGES,
    plausible_or_null,
    normalize_label,
)
from wardpulse.sources.schemas import VITALS

# The model stores a profile for every training label, so this row limit also bounds model size.
TRAINING_ROWS = 200_000


class LabelProfile(NamedTuple):
    """The row count and per-vital means and variances for one label."""

    label: str
    rows: int
    means: np.ndarray
    variances: np.ndarray

    def log_likelihood(self, vitals: np.ndarray) -> np.ndarray:
        """Return each row's joint log-likelihood for this label, up to a constant, ignoring NaN."""
        nll_terms = (vitals - self.means) ** 2 / self.variances + np.log(self.variances)
        return np.log(self.rows) - np.nansum(nll_terms, axis=1) / 2


def classify_spreadsheet(
    sheet: DataFrame, held_out: Column, max_training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Train on labelled rows that are not held out, and predict a label for every row.

    Training uses at most ``max_training_rows`` rows, sampled by a hash of ``row_no``.
    """
    cleaned = sheet.select(
        "row_no",
        held_out.alias("held_out"),
        normalize_label("predicted_disease").alias("actual_label"),
        *(plausible_or_null(vital).alias(vital) for vital in VITALS),
    )
    labelled = cleaned.where("NOT held_out AND actual_label IS NOT NULL")
    profiles = train(
        labelled.orderBy(F.xxhash64("row_no")).limit(max_training_rows), "actual_label"
    )
    return cleaned.withColumn("predicted_label", predict(profiles)).drop(*VITALS)


def train(df: DataFrame, label_col: str) -> list[LabelProfile]:
    """Return one profile per label, most frequent first. The input must be bounded in size."""
    summaries = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(
            F.count("*").alias("rows"),
            *(F.struct(F.count(v), F.avg(v), F.var_pop(v)).alias(v) for v in VITALS),
        )
        .orderBy(F.desc("rows"), label_col)
        .collect()
    )
    return [
        LabelProfile(
            row[label_col],
            row["rows"],
            *np.transpose([_smoothed_moments(v, row[v]) for v in VITALS]),
        )
        for row in summaries
    ]


def predict(profiles: list[LabelProfile]) -> Column:
    """Return a column with the most likely label, or null if there are no profiles."""
    if not profiles:
        return F.lit(None).cast("string")
    labels = np.array([profile.label for profile in profiles], dtype=object)

    @F.pandas_udf("string")
    def predict_label(batch: pd.DataFrame) -> pd.Series:
        vitals = batch.to_numpy(dtype=float)
        best_scores = np.full(len(batch), -np.inf)
        best_indices = np.zeros(len(batch), int)
        for index, profile in enumerate(profiles):
            scores = profile.log_likelihood(vitals)
            best_indices[scores > best_scores], best_scores = index, np.maximum(
                best_scores, scores
            )
        return pd.Series(labels[best_indices])

    return predict_label(F.struct(*VITALS))


def _smoothed_moments(vital: str, summary: Row) -> tuple[float, float]:
    """Return the mean and smoothed variance of a vital.

    Smoothing adds one pseudo-observation with the variance of a uniform prior over the plausible
    range, which prevents overconfidence for rare labels.
    """
    count, mean, variance = summary
    low, high = PLAUSIBLE_RANGES[vital]
    prior_variance = (high - low) ** 2 / 12
    if not count:
        return (low + high) / 2, prior_variance
    return mean, (count * variance + prior_variance) / (count + 1)
