"""Reports on how late readings and clock skew affect a live monitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot
from wardpulse.functions.values import explode_named_rows
from wardpulse.operators.arrival import ArrivalLog, is_late
from wardpulse.operators.cleaning import arrival_lag_seconds
from wardpulse.operators.joins import fill_grid
from wardpulse.operators.medians import compute_median_bounds
from wardpulse.operators.sustained import (
    compare_alerts_with_exclusion,
    find_sustained_windows,
)
from wardpulse.operators.windows import aggregate_windows, with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE


def late_readings(arrivals: ArrivalLog) -> DataFrame:
    """Return readings that arrived after their window closed, with their lateness in seconds."""
    window_seconds = arrivals.condition.window_seconds
    delay = arrivals.condition.delay_seconds
    window_end = (timestamp_to_slot("event_time", window_seconds) + 1) * window_seconds
    lateness_seconds = F.col("overdue") - delay
    return (
        arrivals.readings()
        .filter(is_late(delay))
        .select(
            "arrival_id",
            arrivals.condition.entity,
            "event_time",
            F.timestamp_seconds(window_end).alias("window_end"),
            F.timestamp_seconds(window_end + lateness_seconds).alias("watermark_at"),
            lateness_seconds.alias("missed_by_seconds"),
        )
    )


def sweep_watermark_delays(
    arrivals: ArrivalLog, delays: Sequence[int] = (0, 30, 60, 120, 300, 600, 3600)
) -> DataFrame:
    """Count dropped readings and affected windows and patients for each watermark delay."""
    entity = arrivals.condition.entity
    windows = aggregate_windows(
        arrivals.readings(),
        arrivals.condition,
        **{f"late_{delay}": F.count_if(is_late(delay)) for delay in delays},
    )
    delay_rows = {delay: {"late": F.col(f"late_{delay}")} for delay in delays}
    all_readings_late = F.col("late") == F.col("reading_count")
    counts = (
        windows.select(
            entity, "reading_count", explode_named_rows("delay_seconds", delay_rows)
        )
        .filter(F.col("late") > 0)
        .groupBy("delay_seconds")
        .agg(
            F.sum("late").alias("late_readings"),
            F.count_if(~all_readings_late).alias("damaged_windows"),
            F.count_if(all_readings_late).alias("lost_windows"),
            F.count_distinct(entity).alias("patient_count"),
        )
    )
    return fill_grid(counts, {"delay_seconds": delays})


def compute_alert_latency(arrivals: ArrivalLog) -> DataFrame:
    """Compute each live alert's earliest emission time and its latency from the window end."""
    condition = arrivals.condition
    on_time_readings = arrivals.readings().filter(~is_late(condition.delay_seconds))
    alerts = find_sustained_windows(
        aggregate_windows(on_time_readings, condition), condition
    )
    timed_alerts = arrivals.with_closing_time(alerts.select(condition.entity, "slot"))
    return with_window_bounds(timed_alerts, condition.window_seconds).select(
        condition.entity,
        "window_end",
        F.col("closed_at").alias("raised_at"),
        (F.unix_seconds("closed_at") - F.unix_seconds("window_end")).alias(
            "latency_seconds"
        ),
    )


def find_alert_corrections(arrivals: ArrivalLog) -> DataFrame:
    """Find differences between live alerts and alerts computed from the full dataset.

    An alert is ``missed`` if only the full dataset raises it, ``retracted`` if only the live
    monitor does, and ``revised`` if both do but its window also has late readings.
    """
    condition = arrivals.condition
    is_late_reading = is_late(condition.delay_seconds)
    correction = (
        F.when(~F.col("is_alert_without"), "missed")
        .when(~F.col("is_alert"), "retracted")
        .when(F.col("count_without") != F.col("reading_count"), "revised")
    )
    return (
        compare_alerts_with_exclusion(arrivals.readings(), is_late_reading, condition)
        .filter(correction.isNotNull())
        .select(
            condition.entity,
            "window_start",
            correction.alias("correction"),
            F.col("count_without").alias("live_count"),
            F.col("reading_count").alias("full_count"),
            F.col("avg_without").alias("live_avg"),
            F.col(condition.column("avg")).alias("full_avg"),
        )
    )


def compute_clock_skew(
    readings: DataFrame, allowed_seconds: int = HIGH_HEART_RATE.delay_seconds
) -> DataFrame:
    """Summarise event-to-arrival lag per patient and count readings beyond the allowed skew."""
    lag_histogram = readings.groupBy(
        "patient_id", arrival_lag_seconds().alias("value")
    ).agg(F.count("*").alias("frequency"))
    lag = F.col("value")
    frequency = F.col("frequency")
    lag_stats = lag_histogram.groupBy("patient_id").agg(
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.sum(F.when(lag < -allowed_seconds, frequency).otherwise(0)).alias(
            "ahead_count"
        ),
        F.sum(F.when(lag > allowed_seconds, frequency).otherwise(0)).alias(
            "behind_count"
        ),
    )
    return lag_stats.join(
        compute_median_bounds(lag_histogram, ["patient_id"]), "patient_id"
    ).select(
        "patient_id",
        F.col("value_count").alias("reading_count"),
        "min_lag_seconds",
        F.col("lower_median").alias("median_lag_seconds"),
        "max_lag_seconds",
        "ahead_count",
        "behind_count",
    )
