"""Batch jobs that rebuild outputs from stored readings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import utc_date
from wardpulse.operators.alerts import format_alert_feed
from wardpulse.operators.cleaning import filter_valid_readings, with_rejection_reasons
from wardpulse.operators.sustained import find_sustained_windows
from wardpulse.operators.windows import window_columns, aggregate_windows
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.csv_folder import publish_csv
from wardpulse.sources.publish import publish_table
from wardpulse.sources.versioned import VersionedTable

_WINDOWS_SCHEMA = """
    patient_id string, window_start timestamp, window_end timestamp, avg_heart_rate double,
    reading_count bigint, max_heart_rate int, min_heart_rate int, window_date date"""


def window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table written by ``backfill_windows``, partitioned by ``window_date``."""
    return VersionedTable(spark, path, _WINDOWS_SCHEMA, ("window_date",))


def backfill_windows(
    raw_readings: DataFrame,
    table_path: str,
    dates: Collection[date] | None = None,
    condition: Condition = HIGH_HEART_RATE,
) -> DataFrame:
    """Overwrite the window table, or only the given date partitions, and return the full table."""
    table = window_table(raw_readings.sparkSession, table_path)
    if dates is None:
        table.add(
            _build_dated_windows(raw_readings, condition), replacing=lambda _: True
        )
        return table.read()
    if not dates:
        raise ValueError("Name at least one date, or pass None to rebuild all")

    # Valid timestamp strings sort chronologically, so this filter can be pushed down to the scan.
    # The upper bound allows for a window that starts on the last date and ends after it.
    upper_bound = max(dates) + timedelta(days=2, seconds=condition.window_seconds)
    in_range = raw_readings.filter(
        F.col("time_text").between(str(min(dates)), str(upper_bound))
    )
    windows = _build_dated_windows(in_range, condition).filter(
        F.col("window_date").isin(*dates)
    )
    table.add(
        windows, replacing=lambda part: date.fromisoformat(part["window_date"]) in dates
    )
    return table.read()


def backfill_alerts(
    raw_readings: DataFrame, output_path: str, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Rebuild and return the CSV alert feed, overwriting any existing output."""
    windows = aggregate_windows(filter_valid_readings(raw_readings), condition)
    return publish_csv(
        format_alert_feed(find_sustained_windows(windows, condition), condition),
        output_path,
    )


def quarantine_rejects(raw_readings: DataFrame, table_path: str) -> DataFrame:
    """Write and return the invalid readings with their original columns and ``reasons``."""
    validated = with_rejection_reasons(raw_readings).drop("event_time")
    return publish_table(validated.filter(F.col("reasons").isNotNull()), table_path)


def _build_dated_windows(raw_readings: DataFrame, condition: Condition) -> DataFrame:
    windows = aggregate_windows(filter_valid_readings(raw_readings), condition)
    return windows.select(
        *window_columns(condition), utc_date("window_start").alias("window_date")
    )
