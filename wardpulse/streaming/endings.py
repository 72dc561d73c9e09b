"""Detection of completed episodes and inactivity, even if a patient sends no further readings.

Both operators apply session windows to closed windows. A session is emitted when the watermark,
advanced by other patients' readings, reaches its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.settings import HIGH_HEART_RATE, IDLE_SECONDS, Condition
from wardpulse.streaming.windows import windows_to_events


def detect_completed_episodes(
    windows: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Emit one row per run of elevated windows long enough to alert, once the next period closes.

    An elevated window extends its session by one period. A normal window merges into the
    preceding session, marking a ``recovery``, and does not extend it.
    """
    is_elevated = F.col("elevated")
    session_window = _build_session_window(
        F.when(is_elevated, condition.window_seconds).otherwise(0)
    )
    return (
        windows_to_events(windows)
        .groupBy(condition.entity, session_window)
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max(F.when(is_elevated, F.col("window_end"))).alias("episode_end"),
            F.count_if(is_elevated).alias("window_count"),
            F.max(F.when(is_elevated, F.col(condition.column("max")))).alias(
                condition.column("peak")
            ),
            F.when(F.every(is_elevated), "no_data")
            .otherwise("recovery")
            .alias("ended_by"),
        )
        .filter(F.col("window_count") >= condition.run_windows)
        .drop("session_window")
    )


def detect_idle_entities(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Emit one row per window followed by ``idle_seconds`` of event time with no data for its entity."""
    session_window = _build_session_window(
        F.lit(condition.windows_in(idle_seconds) * condition.window_seconds)
    )
    return (
        windows_to_events(windows)
        .groupBy(condition.entity, session_window)
        .agg(
            F.max("window_end").alias("silent_since"),
            F.max_by(condition.column("avg"), "slot").alias(
                condition.column("last_avg")
            ),
        )
        .withColumn("was_elevated", condition.exceeded_by(condition.column("last_avg")))
        .drop("session_window")
    )


def _build_session_window(gap_seconds: Column) -> Column:
    """Build a session window that stays open for ``gap_seconds`` after each input window ends."""
    # Add one microsecond, the difference between ``last_instant`` and the window end.
    gap_duration = F.make_interval(
        secs=gap_seconds.cast("decimal(12, 0)") + F.expr("0.000001")
    )
    return F.session_window("last_instant", gap_duration)
