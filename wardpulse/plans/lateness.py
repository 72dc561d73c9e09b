"""Measure the impact of late data and clock skew on the monitor, using stored arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators.arrival import ArrivalLog
from wardpulse.plans.inputs import load_valid_readings
from wardpulse.reports import estimates, lateness
from wardpulse.reports.state_load import compute_state_load


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a 1-minute watermark would drop as late."""
    return lateness.late_readings(ArrivalLog(load_valid_readings(spark, data_dir)))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and windows that each candidate watermark delay would drop."""
    return lateness.sweep_watermark_delays(
        ArrivalLog(load_valid_readings(spark, data_dir))
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live alert's earliest emission time and its latency from the window end."""
    return lateness.compute_alert_latency(
        ArrivalLog(load_valid_readings(spark, data_dir))
    )


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live alerts that were missed, retracted or revised because of late readings."""
    return lateness.find_alert_corrections(
        ArrivalLog(load_valid_readings(spark, data_dir))
    )


def monitor_state_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open windows and patient flags in the monitor's state after each trigger."""
    return compute_state_load(ArrivalLog(load_valid_readings(spark, data_dir)))


def clock_skew_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the skew between event time and arrival time for each patient."""
    return lateness.compute_clock_skew(load_valid_readings(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of arrival delay."""
    return estimates.estimate_arrival_delay_percentiles(
        load_valid_readings(spark, data_dir)
    )
