"""Workload reports: reading and alert volumes per day, per patient and across the ward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    timestamp_to_slot,
    slot_start,
    utc_date,
)
from wardpulse.functions.values import explode_named_rows, percent
from wardpulse.operators.sustained import is_run_end, find_sustained_windows
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import (
    merged_measures,
    aggregate_windows,
    with_window_bounds,
    with_mean,
)
from wardpulse.settings import HIGH_HEART_RATE, Condition


def summarise_days(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return daily reading and patient counts, elevated percentage and event time range."""
    elevated_count = F.count_if(condition.exceeded_by(condition.metric))
    return readings.groupBy(utc_date("event_time").alias("reading_date")).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct(condition.entity).alias("patient_count"),
        elevated_count.alias("elevated_count"),
        percent(elevated_count, F.count("*")).alias("elevated_pct"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def compute_daily_burden(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Compute monitored time, elevated time, alerts and beats above threshold per patient and date.

    An alert may depend on windows from the previous day, but run lengths reset at midnight.
    """
    timeline = Timeline(
        condition.entity,
        back=condition.run_windows - 1,
        block_slots=_windows_per_period(DAY_SECONDS, condition),
    )
    windows = timeline.annotate(
        aggregate_windows(readings, condition),
        is_alert=is_run_end(timeline, condition.run_windows),
    )

    is_elevated = F.col("elevated")
    run_start_slot = F.when(timeline.at(-1, is_elevated), None).otherwise(F.col("slot"))
    run_length = F.col("slot") - F.max(run_start_slot).over(timeline.order) + 1
    excess = (
        (F.col(condition.column("avg")) - condition.threshold)
        * condition.window_seconds
        / 60
    )
    return (
        windows.withColumn("run_length", F.when(is_elevated, run_length).otherwise(0))
        .groupBy(condition.entity, "block")
        .agg(
            F.date_from_unix_date(F.col("block").cast("int")).alias("window_date"),
            condition.minutes(F.count("*")).alias("monitored_minutes"),
            condition.minutes(F.count_if(is_elevated)).alias("elevated_minutes"),
            F.count_if("is_alert").alias("alert_count"),
            condition.minutes(F.max("run_length")).alias("longest_run_minutes"),
            F.sum(F.when(is_elevated, excess).otherwise(0)).alias("excess_beats"),
        )
        .drop("block")
    )


def rank_patients_by_alerts(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE, top_n: int = 10
) -> DataFrame:
    """Return the top patients by alert count per date. Ties go to the higher peak, then lower ID."""
    peak_col = condition.column("peak")
    alerts = find_sustained_windows(aggregate_windows(readings, condition), condition)
    totals = alerts.groupBy(
        utc_date("window_start").alias("alert_date"), condition.entity
    ).agg(
        F.count("*").alias("alert_count"),
        F.max(condition.column("max")).alias(peak_col),
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all rows for a date.
    rank_window = Window.partitionBy("alert_date").orderBy(
        F.desc("alert_count"), F.desc(peak_col), condition.entity
    )
    return (
        totals.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("alert_date", "rank_no", condition.entity, "alert_count", peak_col)
    )


def census(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Count monitored, elevated, alerting and newly alerting patients per window.

    Also includes a rolling one-hour alert count.
    """
    run_length = condition.run_windows
    patient_timeline = Timeline(condition.entity, back=run_length)
    counts = (
        patient_timeline.annotate(
            aggregate_windows(readings, condition),
            is_alert=is_run_end(patient_timeline, run_length),
            is_repeat=is_run_end(patient_timeline, run_length + 1),
        )
        .groupBy("slot")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if("elevated").alias("elevated_count"),
            F.count_if("is_alert").alias("alert_count"),
            F.count_if(F.col("is_alert") & ~F.col("is_repeat")).alias(
                "new_alert_count"
            ),
        )
    )
    ward_timeline = Timeline(back=condition.windows_in(HOUR_SECONDS) - 1)
    rolling = ward_timeline.annotate(
        counts,
        alerts_last_hour=F.sum("alert_count").over(
            ward_timeline.between(-ward_timeline.back, 0)
        ),
    )
    return with_window_bounds(rolling, condition.window_seconds).select(
        "window_start", *counts.columns[1:], "alerts_last_hour"
    )


def roll_up(readings: DataFrame, condition: Condition = HIGH_HEART_RATE) -> DataFrame:
    """Roll up each patient's windows to hourly and daily grain, weighting all readings equally."""
    windows_per_day = _windows_per_period(HOUR_SECONDS, condition) * 24
    daily_blocks = Timeline(condition.entity, block_slots=windows_per_day).split(
        aggregate_windows(readings, condition)
    )
    grains = {
        grain: {
            "period_start": slot_start(
                timestamp_to_slot("window_start", seconds), seconds
            )
        }
        for grain, seconds in (("hour", HOUR_SECONDS), ("day", DAY_SECONDS))
    }
    periods = (
        with_window_bounds(daily_blocks, condition.window_seconds)
        .select("*", explode_named_rows("grain", grains))
        .groupBy(condition.entity, "block", "grain", "period_start")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if("elevated").alias("elevated_count"),
            *merged_measures(condition),
        )
    )
    return with_mean(periods, condition).select(
        condition.entity,
        "grain",
        "period_start",
        "window_count",
        "elevated_count",
        "reading_count",
        *(condition.column(statistic) for statistic in ("avg", "max", "min")),
    )


def _windows_per_period(seconds: int, condition: Condition) -> int:
    window_count, remainder = divmod(seconds, condition.window_seconds)
    if remainder:
        raise ValueError(f"This report needs windows that divide {seconds} seconds")
    return window_count
