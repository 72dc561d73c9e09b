"""Queries for approximate aggregates, baselines and machine learning models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.models import band_risk, clusters, disease, outlook, survival, thresholds
from wardpulse.operators.baseline import compute_resting_baselines
from wardpulse.operators.cleaning import filter_timestamped_readings
from wardpulse.operators.smoothing import smooth_windows
from wardpulse.plans.inputs import load_raw_readings, load_valid_readings, load_windows
from wardpulse.reports import cohorts, estimates, review
from wardpulse.sources.publish import publish_table
from wardpulse.sources.scratch import new_work_dir
from wardpulse.sources.sheet import read_sheet
from wardpulse.sources.tables import get_table_path

# Start of the holdout period, whose windows are scored but excluded from training.
HOLD_OUT_FROM = datetime(2025, 3, 2, tzinfo=timezone.utc)


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly 5th, 50th and 95th percentiles of each vital across all patients."""
    return estimates.estimate_hourly_percentiles(
        filter_timestamped_readings(load_raw_readings(spark, data_dir))
    )


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monitored and high-heart-rate patients per hour and day from stored sketches."""
    sketches = estimates.build_hourly_patient_sketches(
        load_valid_readings(spark, data_dir)
    )
    table_path = f"{new_work_dir(spark, 'sketches')}/hours"
    return estimates.estimate_active_patients(publish_table(sketches, table_path))


def resting_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's baseline heart rate, excluding spikes and sensor faults."""
    return compute_resting_baselines(load_valid_readings(spark, data_dir))


def smoothed_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average of heart rate over each patient's windows."""
    return smooth_windows(load_windows(spark, data_dir)).select(
        "patient_id",
        "window_start",
        "avg_heart_rate",
        F.col("smoothed").alias("smoothed_bpm"),
        "step_no",
    )


def alert_risk_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a subsequent alert for each heart-rate band."""
    return band_risk.estimate_risk_by_band(load_valid_readings(spark, data_dir))


def alert_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for monitored time to first alert."""
    return survival.estimate_survival_curve(
        review.find_first_alerts(load_valid_readings(spark, data_dir))
    )


def learned_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the per-patient threshold that best matches the device's High and Normal labels."""
    return thresholds.learn_thresholds(load_valid_readings(spark, data_dir))


def disease_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a disease for each spreadsheet row, holding out row numbers divisible by 5."""
    sheet = read_sheet(spark, get_table_path(data_dir, "vitals_sheet"))
    return disease.classify_spreadsheet(sheet, held_out=F.col("row_no") % 5 == 0)


def alert_early_warning(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the risk of an alert within 10 minutes for each non-elevated window."""
    return outlook.score_alert_risk(load_valid_readings(spark, data_dir), hold_out_from)


def next_window_forecast(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each patient's mean heart rate in the next window."""
    return outlook.forecast_next_window(
        load_valid_readings(spark, data_dir), hold_out_from
    )


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into six clusters by their median vitals."""
    medians = cohorts.compute_median_vitals(load_valid_readings(spark, data_dir))
    return clusters.cluster_rows(medians, medians.drop("patient_id").columns)
