"""Batch queries that compute windows and alerts over all stored data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import DAY_SECONDS
from wardpulse.jobs.backfill import backfill_alerts, backfill_windows
from wardpulse.operators.cleaning import (
    filter_timestamped_readings,
    filter_valid_measurements,
)
from wardpulse.operators.cooldown import apply_cooldown
from wardpulse.operators.deterioration import (
    detect_sudden_rises,
    detect_warning_score_alerts,
)
from wardpulse.operators.limits import apply_limits
from wardpulse.operators.rules import apply_rules, load_rules
from wardpulse.operators.sustained import (
    FLAG_COLUMNS,
    flag_gap_tolerant,
    flag_sustained,
    find_sustained_windows,
)
from wardpulse.operators.windows import (
    aggregate_vital_windows,
    window_columns,
    aggregate_windows,
)
from wardpulse.plans.inputs import (
    WINDOW_KEY,
    load_raw_readings,
    load_valid_readings,
    load_windows,
)
from wardpulse.settings import HIGH_HEART_RATE, IDLE_SECONDS, TOLERANCE, Condition
from wardpulse.sources.scratch import new_work_dir
from wardpulse.sources.tables import read_table

HIGH_DAILY_VALUE = Condition(
    entity="user_id",
    metric="value",
    threshold=50,
    window_seconds=DAY_SECONDS,
    tolerance=TOLERANCE,
)


def window_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 2-minute window table, partitioned by date, from all stored readings."""
    table_path = f"{new_work_dir(spark, 'backfill')}/windows"
    return backfill_windows(load_raw_readings(spark, data_dir), table_path)


def all_vitals_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2-minute window statistics for all five vitals."""
    return aggregate_vital_windows(
        filter_timestamped_readings(load_raw_readings(spark, data_dir))
    )


def flagged_windows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all stored windows using the strict rule, where an empty period breaks the run."""
    return flag_sustained(load_windows(spark, data_dir)).select(
        *window_columns(), *FLAG_COLUMNS
    )


def alert_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full CSV alert feed from the stored readings."""
    output_path = f"{new_work_dir(spark, 'backfill')}/alerts"
    return backfill_alerts(load_raw_readings(spark, data_dir), output_path)


def sustained_three_windows(
    spark: SparkSession, data_dir: str, run_windows: int = 3
) -> DataFrame:
    """Return less noisy alerts that require ``run_windows`` consecutive elevated windows."""
    condition = replace(HIGH_HEART_RATE, run_windows=run_windows)
    return find_sustained_windows(load_windows(spark, data_dir), condition).select(
        *WINDOW_KEY,
        "run_start",
        "run_avg_heart_rate",
        "run_reading_count",
        "run_max_heart_rate",
    )


def gap_bridged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that fire only when a gap is allowed between the two elevated windows."""
    gap = F.col("gap_seconds")
    flagged = flag_gap_tolerant(load_windows(spark, data_dir))
    return flagged.filter(F.col("sustained_alert") & (gap > 0)).select(
        "patient_id",
        "window_start",
        "prev_window_start",
        "avg_heart_rate",
        "prev_avg_heart_rate",
        gap,
        (gap >= IDLE_SECONDS).alias("past_idle_limit"),
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every valid rule in ``monitor_rules`` to all stored readings."""
    rules = load_rules(read_table(spark, data_dir, "monitor_rules"))
    return apply_rules(
        filter_timestamped_readings(load_raw_readings(spark, data_dir)), rules
    )


def patient_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sustained alerts using the patient-specific limit in effect as of each window."""
    limits = read_table(spark, data_dir, "patient_limits")
    alerts = find_sustained_windows(apply_limits(load_windows(spark, data_dir), limits))
    return alerts.select(
        *WINDOW_KEY, "avg_heart_rate", "reading_count", "hr_limit", "limit_id"
    )


def alert_cooldown_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to at most one notification per patient every 10 minutes."""
    return apply_cooldown(load_windows(spark, data_dir))


def sudden_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on two consecutive windows more than 20 bpm above the patient's baseline.

    The baseline is the mean of the preceding hour. Alerts can fire even below the fixed threshold.
    """
    return detect_sudden_rises(load_valid_readings(spark, data_dir))


def multi_vital_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on two consecutive windows with a four-vital early-warning score of at least five."""
    return detect_warning_score_alerts(
        filter_timestamped_readings(load_raw_readings(spark, data_dir))
    )


def events_sustained_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector on ``events`` to find users averaging above 50 on two consecutive days."""
    events = filter_valid_measurements(
        read_table(spark, data_dir, "events"), "ts", HIGH_DAILY_VALUE
    )
    alerts = find_sustained_windows(
        aggregate_windows(events, HIGH_DAILY_VALUE), HIGH_DAILY_VALUE
    )
    return alerts.select(*window_columns(HIGH_DAILY_VALUE))
