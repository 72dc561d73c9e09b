"""Shared input loaders for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.operators.windows import aggregate_windows
from wardpulse.sources.deliveries import Deliveries, stage_deliveries
from wardpulse.sources.tables import read_table

# Raw reading columns used by the heart-rate monitor.
MONITORED_COLUMNS = ("time_text", "patient_id", "heart_rate")

# Columns that uniquely identify a heart-rate window.
WINDOW_KEY = ("patient_id", "window_start", "window_end")


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored readings without any cleaning."""
    return read_table(spark, data_dir, "vital_readings")


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings that are valid for monitoring."""
    return filter_valid_readings(load_raw_readings(spark, data_dir))


def load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings and aggregate them into 2-minute heart-rate windows."""
    return aggregate_windows(load_valid_readings(spark, data_dir))


def stage_daily_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> Deliveries:
    """Stage all stored readings in ``work_dir`` for replay as daily deliveries."""
    return stage_deliveries(load_raw_readings(spark, data_dir), work_dir, columns)
