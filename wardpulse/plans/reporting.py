"""Reports on the stored readings, for alert tuning, clinical review and staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.plans.inputs import load_valid_readings
from wardpulse.reports import cohorts, review, tuning, workload
from wardpulse.sources.tables import read_table


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts, episodes and alerted patients for each threshold and run length."""
    return tuning.sweep_thresholds(load_valid_readings(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sparsity and alert counts across window lengths."""
    return tuning.sweep_window_lengths(load_valid_readings(spark, data_dir))


def sliding_only_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's sliding-window alerts that have no matching tumbling-window alert."""
    return tuning.compare_sliding_windows(load_valid_readings(spark, data_dir))


def suppressed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with high readings that the sustained-alert rule suppressed."""
    return tuning.find_suppressed_spikes(load_valid_readings(spark, data_dir))


def alert_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score single-reading, single-window and sustained detection against the device's label."""
    return tuning.score_detectors(load_valid_readings(spark, data_dir))


def limit_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staff-entered patient limit and count the alerts it added or suppressed."""
    limits = read_table(spark, data_dir, "patient_limits")
    return tuning.audit_limits(load_valid_readings(spark, data_dir), limits)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of sustained high heart rate, with their duration, peak and end reason."""
    return review.find_episodes(load_valid_readings(spark, data_dir))


def time_to_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each patient was monitored before their first alert, if any."""
    return review.find_first_alerts(load_valid_readings(spark, data_dir))


def episode_onset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all five vitals over the 10 minutes before and after episode onset."""
    return review.profile_episode_onsets(load_valid_readings(spark, data_dir))


def alert_evidence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to the four minutes of readings that triggered it."""
    reading_columns = ("arrival_id", "event_time", "heart_rate", "spo2")
    evidence = review.find_alert_evidence(load_valid_readings(spark, data_dir))
    return evidence.select(
        "patient_id", "window_start", *reading_columns, "window_role"
    )


def falls_after_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the heart-rate alerts that preceded each detected fall."""
    return review.find_alerts_before_falls(load_valid_readings(spark, data_dir))


def patient_daily_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monitored time, elevated heart rate time and alerts per patient and date."""
    return workload.compute_daily_burden(load_valid_readings(spark, data_dir))


def top_alerting_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by alert count for each date."""
    return workload.rank_patients_by_alerts(load_valid_readings(spark, data_dir))


def alert_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored, elevated and alerting patients in each 2-minute window."""
    return workload.census(load_valid_readings(spark, data_dir))


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each patient's windows to hourly and daily grain."""
    return workload.roll_up(load_valid_readings(spark, data_dir))


def alerts_by_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates for patients grouped by their predicted disease."""
    return cohorts.alert_rates_by_disease(load_valid_readings(spark, data_dir))
