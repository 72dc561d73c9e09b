"""Detect sustained deterioration that a fixed heart-rate threshold would miss."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot
from wardpulse.functions.values import plausible_or_null
from wardpulse.operators.sustained import is_run_end
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import aggregate_windows, with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE, TOLERANCE, Condition

# National Early Warning Score 2 points (Royal College of Physicians, 2017) for the four of its
# vital signs available in the feed, as {inclusive upper bound of a band: points}.
WARNING_POINTS = {
    "heart_rate": {40: 3, 50: 1, 90: 0, 110: 1, 130: 2, math.inf: 3},
    "spo2": {91: 3, 93: 2, 95: 1, math.inf: 0},
    "systolic_bp": {90: 3, 100: 2, 110: 1, 219: 0, math.inf: 3},
    "temperature": {35: 3, 36: 1, 38: 0, 39: 1, math.inf: 2},
}


def detect_warning_score_alerts(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE, urgent_score: int = 5
) -> DataFrame:
    """Return windows that end a run in which every total score is at least ``urgent_score``.

    Each vital is scored on the mean of its plausible values. A vital with none has null points and
    does not contribute to the total. ``condition`` sets the window and run lengths.
    """
    slot = timestamp_to_slot("event_time", condition.window_seconds).alias("slot")
    points = {f"{vital}_points": _points(vital) for vital in WARNING_POINTS}
    scored = (
        readings.groupBy(condition.entity, slot)
        .agg(
            *(F.avg(plausible_or_null(vital)).alias(vital) for vital in WARNING_POINTS)
        )
        .withColumns(points)
        .withColumn("score", sum(F.zeroifnull(name) for name in points))
    )
    timeline = Timeline(condition.entity, back=condition.run_windows - 1)
    alerts = timeline.annotate(
        scored.filter(F.col("score") >= urgent_score),
        is_alert=is_run_end(timeline, condition.run_windows, F.lit(True)),
    ).filter("is_alert")
    return with_window_bounds(alerts, condition.window_seconds).select(
        condition.entity, "window_start", "window_end", "score", *points
    )


def detect_sudden_rises(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    rise_bpm: float = 20,
    baseline_windows: int = 30,
    min_baseline_windows: int = 5,
) -> DataFrame:
    """Return windows that end a run more than ``rise_bpm`` above the patient's recent baseline.

    ``baseline_bpm`` is the mean of the readings in the ``baseline_windows`` windows before the run,
    at least ``min_baseline_windows`` of which must have data. Sensor faults are always excluded.
    ``under_threshold`` flags rises that the fixed threshold would miss.
    """
    run_windows = condition.run_windows
    mean_column = "avg_heart_rate"
    timeline = Timeline(condition.entity, back=run_windows - 1 + baseline_windows)
    run_frame = timeline.between(1 - run_windows, 0)
    baseline_frame = timeline.between(-timeline.back, -run_windows)
    windows = timeline.annotate(
        aggregate_windows(
            readings.filter(plausible_or_null("heart_rate").isNotNull()), condition
        ),
        run_lowest=F.when(
            F.count("*").over(run_frame) == run_windows,
            F.min(mean_column).over(run_frame),
        ),
        baseline_bpm=F.when(
            F.count("*").over(baseline_frame) >= min_baseline_windows,
            F.sum("sum_heart_rate").over(baseline_frame)
            / F.sum("reading_count").over(baseline_frame),
        ),
    )
    rises = windows.filter(
        F.col("run_lowest") - F.col("baseline_bpm") > rise_bpm + TOLERANCE
    )
    return with_window_bounds(rises, condition.window_seconds).select(
        condition.entity,
        "window_start",
        "window_end",
        mean_column,
        "baseline_bpm",
        (~condition.exceeded_by("run_lowest")).alias("under_threshold"),
    )


def _points(vital: str) -> Column:
    bands = WARNING_POINTS[vital].items()
    return F.coalesce(
        *(F.when(F.col(vital) <= upper + TOLERANCE, points) for upper, points in bands)
    )
