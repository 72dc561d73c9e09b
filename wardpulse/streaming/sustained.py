"""Detect sustained conditions in a stream of closed windows using only built-in aggregations.

A *frame* is a sliding window that spans one tumbling window and a few preceding periods. It closes
with its latest window, so an alert is emitted in the same micro-batch as that window. Results are
independent of row order and micro-batch boundaries, and the watermark evicts the state of patients
who stop sending readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import slot_start
from wardpulse.operators.sustained import require_two_window_run
from wardpulse.operators.windows import with_derived_window_columns, measure_columns
from wardpulse.settings import HIGH_HEART_RATE, IDLE_SECONDS, Condition
from wardpulse.streaming.stream_time import stream_time_to_slot, build_stream_window
from wardpulse.streaming.windows import windows_to_events


def flag_sustained_alerts(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Add ``this_elevated``, ``prev_elevated`` and ``sustained_alert`` using the strict rule."""
    return _build_flagged_frames(windows, condition).drop("frame")


def count_entities_per_period(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Count the monitored, elevated and alerting entities in each closed period."""
    return (
        _build_flagged_frames(windows, condition)
        .groupBy("frame", "window_start")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if("elevated").alias("elevated_count"),
            F.count_if("sustained_alert").alias("alert_count"),
        )
        .drop("frame")
    )


def detect_sustained_alerts(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return alerts under the strict rule, with their window measures and any ``extra_columns``.

    Only elevated windows are kept in state.
    """
    run_length = condition.run_windows
    measures = {
        "is_full": F.count("*") == run_length,
        **{name: _latest_window_value(name) for name in extra_columns},
    }
    frames = _aggregate_frames(
        windows.filter("elevated"), condition, run_length, **measures
    )
    return frames.filter("is_full").drop("frame", "is_full")


def detect_falls_after_alerts(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    within_seconds: int = 600,
) -> DataFrame:
    """Return windows with falls that start less than ``within_seconds`` after an alert.

    An alert's timestamp is the end of its window; ``last_alert_at`` holds the most recent one.
    """
    run_length = condition.run_windows
    lookback_periods = condition.windows_in(within_seconds)

    def age_if_alerted(age: int) -> Column:
        in_run = F.col("elevated") & F.col("age").between(age, age + run_length - 1)
        return F.when(F.count_if(in_run) == run_length, age)

    has_falls = F.col("fall_count") > 0
    frames = _aggregate_frames(
        windows.filter(F.col("elevated") | has_falls),
        condition,
        lookback_periods + run_length,
        fall_count=_latest_window_value("fall_count"),
        alert_age=F.coalesce(
            *(age_if_alerted(age) for age in range(1, lookback_periods + 1))
        ),
    )
    last_alert_at = slot_start(
        F.col("slot") - F.col("alert_age") + 1, condition.window_seconds
    )
    return (
        frames.filter(has_falls & F.col("alert_age").isNotNull())
        .withColumn("last_alert_at", last_alert_at)
        .drop("frame", "alert_age")
    )


def detect_sustained_alerts_across_gaps(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Return alerts whose two elevated windows are separated by less than ``idle_seconds``.

    The gap, ``gap_seconds``, is measured in event time, so a replay produces the same alerts.
    """
    require_two_window_run(condition)
    earlier_age = F.nullif(F.col("age"), F.lit(0))
    frames = _aggregate_frames(
        windows,
        condition,
        condition.windows_in(idle_seconds) + 1,
        nearest=F.min(earlier_age),
        nearest_elevated=F.min(F.when(F.col("elevated"), earlier_age)),
    )
    return (
        frames.filter(
            F.col("elevated") & (F.col("nearest") == F.col("nearest_elevated"))
        )
        .withColumn("gap_seconds", (F.col("nearest") - 1) * condition.window_seconds)
        .drop("frame", "nearest", "nearest_elevated")
    )


def _build_flagged_frames(windows: DataFrame, condition: Condition) -> DataFrame:
    run_length = condition.run_windows
    elevated, age = F.col("elevated"), F.col("age")
    frames = _aggregate_frames(
        windows,
        condition,
        max(run_length, 2),
        prev_elevated=F.bool_or(elevated & (age == 1)),
        sustained_alert=F.count_if(elevated & (age < run_length)) == run_length,
    )
    return frames.withColumn("this_elevated", elevated)


def _aggregate_frames(
    windows: DataFrame, condition: Condition, periods: int, **measures: Column
) -> DataFrame:
    """Aggregate over each window's ``frame``, where ``age`` counts periods back (0 = latest)."""
    window_seconds = condition.window_seconds
    frame = build_stream_window("last_instant", window_seconds, periods)
    latest_slot = stream_time_to_slot("frame.end", window_seconds) - 1
    measures = {
        name: _latest_window_value(name) for name in measure_columns(condition)
    } | measures
    frames = (
        windows_to_events(windows)
        .select("*", frame.alias("frame"))
        .drop("last_instant")
        .withColumn("age", latest_slot - F.col("slot"))
        .groupBy("frame", condition.entity)
        .agg(*(column.alias(name) for name, column in measures.items()))
        .filter(F.col("reading_count").isNotNull())
    )
    return with_derived_window_columns(
        frames.withColumn("slot", latest_slot), condition
    )


def _latest_window_value(column: str) -> Column:
    return F.max(F.when(F.col("age") == 0, F.col(column)))
