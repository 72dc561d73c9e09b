"""Sustained-condition detection over stored windows.

The *strict* rule requires consecutive elevated windows, so a period without readings breaks the
run. The *gap-tolerant* rule compares each window with the entity's previous window, regardless of
the gap between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import slot_start
from wardpulse.operators.scans import MAX, with_prefix_scan
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import aggregate_windows, with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE, Condition

FLAG_COLUMNS = ("this_elevated", "prev_elevated", "sustained_alert")


def is_run_end(
    timeline: Timeline, run_windows: int, flag: Column | str = "elevated"
) -> Column:
    """Return whether a window is the last of ``run_windows`` consecutive flagged windows."""
    return timeline.count(flag, 1 - run_windows, 0) == run_windows


def flag_sustained(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Add ``this_elevated``, ``prev_elevated`` and ``sustained_alert`` using the strict rule."""
    timeline = Timeline(condition.entity, back=max(condition.run_windows - 1, 1))
    flagged = timeline.annotate(
        windows,
        this_elevated=F.col("elevated"),
        prev_elevated=F.coalesce(timeline.at(-1, "elevated"), F.lit(False)),
        sustained_alert=is_run_end(timeline, condition.run_windows),
    )
    return with_window_bounds(flagged, condition.window_seconds)


def find_sustained_windows(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return the windows that alert under the strict rule. Only elevated windows are shuffled.

    ``run_start``, ``run_reading_count`` and the metric's ``run_avg_`` and ``run_max_`` columns
    cover all readings in the run of windows that triggered each alert.
    """
    lookback = condition.run_windows - 1
    timeline = Timeline(condition.entity, back=lookback)
    run_frame = timeline.between(-lookback, 0)
    run_count = F.sum("reading_count").over(run_frame)
    runs = timeline.annotate(
        windows.filter("elevated"),
        run_start=slot_start(timeline.at(-lookback, "slot"), condition.window_seconds),
        run_reading_count=run_count,
        **{
            condition.column("run_avg"): F.sum(condition.column("sum")).over(run_frame)
            / run_count,
            condition.column("run_max"): F.max(condition.column("max")).over(run_frame),
        },
    )
    return with_window_bounds(
        runs.filter(F.col("run_start").isNotNull()), condition.window_seconds
    )


def compare_alerts_with_exclusion(
    readings: DataFrame,
    is_excluded: Column,
    condition: Condition = HIGH_HEART_RATE,
    *,
    all_doubtful: bool = False,
) -> DataFrame:
    """Return the windows that alert under the strict rule with or without the excluded readings.

    A single pass computes ``is_alert`` from all readings, and ``is_alert_without``,
    ``count_without`` and ``avg_without`` from those that do not match ``is_excluded``. Set
    ``all_doubtful`` to also return windows that have an excluded reading but alert in neither case.
    """
    included_value = F.when(~is_excluded, F.col(condition.metric))
    windows = aggregate_windows(
        readings,
        condition,
        count_without=F.count(included_value),
        avg_without=F.try_divide(F.sum(included_value), F.count(included_value)),
    )
    elevated_without = condition.exceeded_by("avg_without")
    force_include = F.lit(all_doubtful) & (
        F.col("count_without") < F.col("reading_count")
    )
    timeline = Timeline(condition.entity, back=condition.run_windows - 1)
    alerts = timeline.annotate(
        windows.filter(F.col("elevated") | elevated_without | force_include),
        is_alert=is_run_end(timeline, condition.run_windows),
        is_alert_without=is_run_end(timeline, condition.run_windows, elevated_without),
    ).filter(F.col("is_alert") | F.col("is_alert_without") | force_include)
    return with_window_bounds(alerts, condition.window_seconds)


def flag_gap_tolerant(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Add the ``FLAG_COLUMNS`` using the gap-tolerant rule, which compares exactly two windows.

    ``prev_window_start``, ``gap_seconds`` and the metric's ``prev_avg_`` column refer to the
    previous window and are null for an entity's first window.
    """
    require_two_window_run(condition)
    avg_col = condition.column("avg")
    window_seconds = condition.window_seconds
    with_previous = with_prefix_scan(
        windows,
        "previous",
        MAX,
        F.struct("slot", avg_col),
        keys=[condition.entity],
        order="slot",
    )
    prev_elevated = F.coalesce(
        condition.exceeded_by(f"previous.{avg_col}"), F.lit(False)
    )
    flagged = with_previous.withColumns(
        {
            "prev_window_start": slot_start(F.col("previous.slot"), window_seconds),
            condition.column("prev_avg"): F.col(f"previous.{avg_col}"),
            "gap_seconds": (F.col("slot") - F.col("previous.slot") - 1)
            * window_seconds,
            "this_elevated": F.col("elevated"),
            "prev_elevated": prev_elevated,
            "sustained_alert": F.col("elevated") & prev_elevated,
        }
    )
    return with_window_bounds(flagged.drop("previous"), window_seconds)


def require_two_window_run(condition: Condition) -> None:
    """Raise ``ValueError`` unless ``condition.run_windows`` is 2."""
    if condition.run_windows != 2:
        raise ValueError("This rule compares two windows, so run_windows must be 2")
