"""Outputs derived from a single stream of valid readings, in their published schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.values import is_fall
from wardpulse.operators.alerts import format_alert_feed
from wardpulse.operators.windows import window_columns
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.streaming.endings import detect_completed_episodes, detect_idle_entities
from wardpulse.streaming.sustained import (
    count_entities_per_period,
    detect_falls_after_alerts,
    detect_sustained_alerts_across_gaps,
    detect_sustained_alerts,
)
from wardpulse.streaming.windows import aggregate_distinct_windows, closed_windows


def window_view(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return statistics for each closed window."""
    return closed_windows(readings, condition).select(*window_columns(condition))


def distinct_window_view(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return statistics for each closed window over deduplicated readings."""
    return aggregate_distinct_windows(readings, condition).select(
        *window_columns(condition)
    )


def alerts(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Return the alert feed under the strict rule, which allows no gaps between windows."""
    return format_alert_feed(
        detect_sustained_alerts(closed_windows(readings, condition), condition),
        condition,
    )


def pause_tolerant_alerts(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return alerts that tolerate gaps under 10 minutes, with the gap length in ``gap_seconds``."""
    alerts_df = detect_sustained_alerts_across_gaps(
        closed_windows(readings, condition), condition
    )
    return alerts_df.select(*_get_summary_columns(condition), "gap_seconds")


def fall_escalations(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return windows with a fall in the 10 minutes after an alert."""
    windows = closed_windows(readings, condition, fall_count=F.count_if(is_fall()))
    escalations_df = detect_falls_after_alerts(windows, condition)
    return escalations_df.select(
        *_get_summary_columns(condition), "fall_count", "last_alert_at"
    )


def episodes(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Return one row per episode, emitted once it is known to have ended."""
    return detect_completed_episodes(closed_windows(readings, condition), condition)


def silences(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Return one notification each time an entity goes idle for 10 minutes."""
    return detect_idle_entities(closed_windows(readings, condition), condition)


def census(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Return counts of monitored, elevated and alerting patients for each closed period."""
    return count_entities_per_period(closed_windows(readings, condition), condition)


def _get_summary_columns(condition: Condition) -> list[str]:
    excluded_columns = condition.column("max"), condition.column("min")
    return [name for name in window_columns(condition) if name not in excluded_columns]
