"""Validate baselines and models against brute-force implementations or on holdout data."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timezone
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    WINDOW,
    at,
    make_reading,
    make_reading_series,
    table,
    to_sorted_tuples,
    make_usable_df,
)
from tests.compare import to_pandas, connect_duckdb, load_reference_frame
from wardpulse.models import clusters, disease, outlook
from wardpulse.operators.baseline import compute_resting_baselines
from wardpulse.plans import modelling
from wardpulse.plans.inputs import load_valid_readings
from wardpulse.sources.schemas import VITALS
from wardpulse.sources.sheet import read_sheet

HOLDOUT_START = pd.Timestamp("2025-03-02")


def windows_by_key(data_dir):
    windows = load_reference_frame(data_dir, "windows").itertuples()
    return {(window.patient_id, window.window_start): window for window in windows}


def sigma_clip(rates):
    counts, passes = Counter(rates), 0
    while True:
        mean = Fraction(sum(counts.elements()), counts.total())
        variance = (
            sum(n * (rate - mean) ** 2 for rate, n in counts.items()) / counts.total()
        )
        inliers = Counter(
            {r: n for r, n in counts.items() if (r - mean) ** 2 <= 9 * variance}
        )
        if inliers == counts:
            return (
                float(mean),
                math.sqrt(variance),
                counts.total(),
                len(rates) - counts.total(),
                passes,
            )
        counts, passes = inliers, passes + 1


def test_baselines_match_exact_sigma_clipping(spark, data_dir):
    rates_by_patient = load_reference_frame(data_dir).groupby("patient_id").heart_rate
    actual = {
        row[0]: row[1:] for row in modelling.resting_baseline(spark, data_dir).collect()
    }
    assert len(actual) == rates_by_patient.ngroups
    for patient, rates in rates_by_patient:
        assert actual[patient] == pytest.approx(
            sigma_clip(rates.tolist()), rel=1e-12
        ), patient


def test_value_at_exactly_three_sigma_is_not_clipped(spark):
    outliers = {"small": 77, "huge": 2**31 - 1}
    readings = [
        make_reading(patient, at(0), r)
        for patient, outlier in outliers.items()
        for r in [70] * 9 + [outlier]
    ]
    assert to_sorted_tuples(
        compute_resting_baselines(make_usable_df(spark, readings)), "kept_count"
    ) == [(10,), (10,)]


def test_band_risks_match_markov_chain_iteration(spark, data_dir):
    def get_state(window):
        if window is None:
            return "silence"
        band = min(max(math.ceil(window.avg_heart_rate / 5) * 5, 50), 150)
        return "alert" if window.is_alert else band

    windows = windows_by_key(data_dir)
    transitions = defaultdict(Counter)
    for (patient, start), window in windows.items():
        if not window.is_alert:
            transitions[get_state(window)][
                get_state(windows.get((patient, start + WINDOW)))
            ] += 1

    def compute_risk(num_steps):
        risk = {}
        for _ in range(num_steps):
            successor_risk = {**risk, "alert": 1}
            risk = {
                band: sum(
                    n * successor_risk.get(target, 0) for target, n in counts.items()
                )
                / counts.total()
                for band, counts in transitions.items()
            }
        return risk

    short_term = compute_risk(5)
    eventual = compute_risk(3_000)
    expected = [
        (band, counts.total(), short_term[band], eventual[band])
        for band, counts in sorted(transitions.items())
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(modelling.alert_risk_by_band(spark, data_dir)), expected
    )


def test_clustering_uses_exact_medians_and_converges(spark, data_dir):
    patients = (
        load_reference_frame(data_dir)
        .replace([np.inf, -np.inf], np.nan)
        .groupby("patient_id")
    )
    medians = patients[list(VITALS)].median()[patients.size() >= 12].dropna()
    actual = to_pandas(modelling.patient_clusters(spark, data_dir)).set_index(
        "patient_id"
    )
    assert sorted(actual.index) == list(medians.index)
    labels = actual.pop("cluster_no").loc[medians.index].to_numpy()
    np.testing.assert_allclose(actual.loc[medians.index], medians)

    points = ((medians - medians.mean()) / medians.std(ddof=0)).fillna(0)
    centroids = points.groupby(labels).mean()
    distances = ((points.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert list(centroids.index) == list(range(6))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= (points.to_numpy() ** 2).sum() / 2


def test_few_distinct_points_form_separate_clusters(spark):
    df = table(spark, [(1.0, 5.0)] * 9 + [(2.0, 5.0), (3.0, 5.0)], "x double, y double")
    clustered_df = clusters.cluster_rows(df, ["x", "y"]).distinct()
    assert to_sorted_tuples(clustered_df, "x", "cluster_no") == [(1, 0), (2, 1), (3, 2)]


def test_classifier_predicts_each_of_many_balanced_classes(spark):
    rows = [
        (n, 30 + 10 * (n % 20), 97, 120, 80, 36.6, f"kind {n % 20}")
        for n in range(4_000)
    ]
    vitals_schema = ", ".join(f"{vital} double" for vital in VITALS)
    sheet_df = table(
        spark, rows, f"row_no bigint, {vitals_schema}, predicted_disease string"
    )
    actual = to_pandas(disease.classify_spreadsheet(sheet_df, F.col("row_no") >= 3_800))
    assert actual.predicted_label.nunique() == 20
    assert (actual.predicted_label == actual.actual_label).all()


def test_classifier_scores_every_row_with_a_training_label(spark, data_dir):
    actual = to_pandas(modelling.disease_classifier(spark, data_dir))
    assert sorted(actual.row_no) == sorted(
        connect_duckdb(data_dir).sql("FROM vitals_sheet").df().row_no
    )
    assert set(actual.predicted_label) <= set(
        actual.actual_label[~actual.held_out].dropna()
    )


def test_classifier_is_accurate_without_holdout_label_leakage(spark, medium_dir):
    predictions_df = modelling.disease_classifier(spark, medium_dir)
    holdout = to_pandas(predictions_df).query("held_out").dropna()
    assert len(holdout) >= 1_000
    assert (holdout.actual_label == holdout.predicted_label).mean() >= 0.74

    is_holdout = F.col("row_no") % 5 == 0
    relabelled_df = read_sheet(spark, f"{medium_dir}/vitals_sheet.parquet").withColumn(
        "predicted_disease",
        F.when(is_holdout, "other").otherwise(F.col("predicted_disease")),
    )
    rescored_df = disease.classify_spreadsheet(relabelled_df, is_holdout)
    assert to_sorted_tuples(
        rescored_df, "row_no", "predicted_label"
    ) == to_sorted_tuples(predictions_df, "row_no", "predicted_label")


def test_early_warning_scores_each_non_elevated_window(spark, data_dir):
    windows = windows_by_key(data_dir)
    alerts = {key for key, window in windows.items() if window.is_alert}
    actual = modelling.alert_early_warning(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == [
        (patient, start, start >= HOLDOUT_START, not alerts.isdisjoint(horizon_keys))
        for patient, start in sorted(
            key for key, window in windows.items() if not window.elevated
        )
        for horizon_keys in [
            [(patient, start + offset * WINDOW) for offset in range(1, 6)]
        ]
    ]
    assert all(0 <= row.risk_score <= 1 for row in actual)


def test_early_warning_meets_minimum_auc_on_holdout(spark, medium_dir):
    holdout = to_pandas(modelling.alert_early_warning(spark, medium_dir)).query(
        "held_out"
    )
    ranks = holdout.risk_score.rank()[holdout.alert_follows]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(holdout) - len(ranks))
    assert auc >= 0.68


def test_forecast_covers_each_window_that_has_a_successor(spark, data_dir):
    means = {
        key: window.avg_heart_rate for key, window in windows_by_key(data_dir).items()
    }
    actual = modelling.next_window_forecast(spark, data_dir).collect()
    assert sorted(row[:5] for row in actual) == [
        (patient, start, start >= HOLDOUT_START, mean, means[patient, start + WINDOW])
        for (patient, start), mean in sorted(means.items())
        if (patient, start + WINDOW) in means
    ]
    assert all(math.isfinite(row.forecast_bpm) for row in actual)


def test_forecast_beats_persistence_baseline_on_holdout(spark, medium_dir):
    holdout = (
        modelling.next_window_forecast(spark, medium_dir).where("held_out").collect()
    )

    def compute_mse(column):
        return statistics.fmean(
            (row[column] - row.next_avg_heart_rate) ** 2 for row in holdout
        )

    assert compute_mse("forecast_bpm") < compute_mse("avg_heart_rate")


@pytest.mark.parametrize(
    "model", [outlook.score_alert_risk, outlook.forecast_next_window]
)
def test_holdout_readings_do_not_leak_into_training_scores(spark, medium_dir, model):
    def get_training_scores(df):
        scored_df = model(df, modelling.HOLD_OUT_FROM).where("NOT held_out")
        return [
            row[-1] for row in scored_df.orderBy("patient_id", "window_start").collect()
        ]

    readings_df = load_valid_readings(spark, medium_dir)
    is_holdout = F.col("event_time") >= modelling.HOLD_OUT_FROM
    perturbed_df = readings_df.withColumn(
        "heart_rate", F.when(is_holdout, 180).otherwise(F.col("heart_rate"))
    )
    assert get_training_scores(perturbed_df) == pytest.approx(
        get_training_scores(readings_df), rel=1e-6
    )


@pytest.mark.parametrize(
    "model", [outlook.score_alert_risk, outlook.forecast_next_window]
)
@pytest.mark.parametrize("hold_out_window", [0, 99])
def test_models_handle_empty_or_constant_training_data(spark, model, hold_out_window):
    holdout_start = at(hold_out_window).replace(tzinfo=timezone.utc)
    scores = model(
        make_usable_df(spark, make_reading_series("P", [70] * 9)), holdout_start
    ).collect()
    assert scores and all(math.isfinite(row[-1]) for row in scores)
