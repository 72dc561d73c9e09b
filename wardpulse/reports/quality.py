"""Data quality reports on sensor faults and reading coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import (
    parse_time,
    received_time,
    timestamp_to_slot,
    slot_start,
    utc_date,
)
from wardpulse.functions.values import (
    finite_or_null,
    explode_named_rows,
    plausible_or_null,
)
from wardpulse.operators.spans import merge_spans
from wardpulse.operators.sustained import compare_alerts_with_exclusion
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import (
    SECONDS_PER_MASK,
    second_bitmasks,
    aggregate_windows,
)
from wardpulse.settings import HIGH_HEART_RATE, IDLE_SECONDS, Condition
from wardpulse.sources.schemas import VITALS


def profile_vitals(raw_readings: DataFrame) -> DataFrame:
    """Profile each vital by arrival date: missing and dead-sensor values, range and spread."""

    def build_profile(value: Column) -> Column:
        return F.struct(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.count_if(value <= 0).alias("non_positive_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("avg_value"),
            F.stddev_pop(value).alias("stddev_value"),
        )

    vital_values = raw_readings.select(
        utc_date(received_time()).alias("received_date"),
        *(finite_or_null(vital).alias(vital) for vital in VITALS),
    )
    daily_stats = vital_values.groupBy("received_date").agg(
        *(build_profile(F.col(v)).alias(v) for v in VITALS)
    )
    vital_rows = explode_named_rows(
        "metric", {vital: {"profile": F.col(vital)} for vital in VITALS}
    )
    return daily_stats.select("received_date", vital_rows).select(
        "received_date", "metric", "profile.*"
    )


def find_sessions(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Sessionise each patient's readings at gaps above ``idle_seconds`` and summarise each session.

    To avoid sorting readings, each window stores a bitmap of the seconds that have a reading.
    The bitmap gives the window's first and last reading times and its longest gap.
    """
    entity = condition.entity
    window_seconds = condition.window_seconds
    if idle_seconds < window_seconds:
        raise ValueError("idle_seconds must be at least one window")

    masks = (
        F.lpad(F.bin(mask), SECONDS_PER_MASK, "0")
        for mask in second_bitmasks(window_seconds)
    )
    windows = readings.groupBy(
        entity, timestamp_to_slot("event_time", window_seconds).alias("slot")
    ).agg(F.count("*").alias("reading_count"), F.concat(*masks).alias("seconds"))

    window_start = F.col("slot") * window_seconds
    zero = F.lit("0")
    trimmed_bitmap = F.trim("seconds", zero)
    longest_zero_run = F.length(F.array_max(F.split(trimmed_bitmap, "1")))
    spans = windows.withColumns(
        {
            "first": window_start + F.instr("seconds", "1") - 1,
            "last": window_start + F.length(F.rtrim("seconds", zero)) - 1,
            "longest_gap": F.when(trimmed_bitmap == "1", 0).otherwise(
                longest_zero_run + 1
            ),
            "window_count": F.lit(1),
        }
    )
    timeline = Timeline(entity)
    sessions = merge_spans(
        timeline.split(spans),
        [entity],
        {"reading_count": F.sum, "window_count": F.sum},
        reach=idle_seconds,
        block_size=timeline.block_slots * window_seconds,
    )
    slot_count = (
        F.floor(F.col("last") / window_seconds)
        - F.floor(F.col("first") / window_seconds)
        + 1
    )
    return sessions.select(
        entity,
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "reading_count",
        F.col("longest_gap").alias("longest_gap_seconds"),
        "window_count",
        (slot_count - F.col("window_count")).alias("empty_window_count"),
    )


def find_stuck_sensors(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    min_readings: int = 3,
    min_windows: int = 2,
) -> DataFrame:
    """Find runs of consecutive windows with a constant value and count the alerts they trigger."""
    metric = condition.metric
    window_seconds = condition.window_seconds
    min_value = F.col(condition.column("min"))
    max_value = F.col(condition.column("max"))
    constant_windows = (
        aggregate_windows(readings, condition)
        .filter((F.col("reading_count") >= min_readings) & (min_value == max_value))
        .withColumns({metric: max_value, "first": F.col("slot"), "last": F.col("slot")})
    )
    timeline = Timeline(condition.entity)
    runs = merge_spans(
        timeline.split(constant_windows),
        [condition.entity, metric],
        {"reading_count": F.sum},
        reach=1,
        block_size=timeline.block_slots,
    )
    window_count = F.col("last") - F.col("first") + 1
    alert_count = F.greatest(window_count - condition.run_windows + 1, F.lit(0))
    return runs.filter(window_count >= min_windows).select(
        condition.entity,
        slot_start(F.col("first"), window_seconds).alias("run_start"),
        slot_start(F.col("last") + 1, window_seconds).alias("run_end"),
        metric,
        window_count.alias("window_count"),
        "reading_count",
        F.when(condition.exceeded_by(metric), alert_count)
        .otherwise(0)
        .alias("suspect_alerts"),
    )


def find_repair_changes(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Find windows that gained readings or changed alert status because of timestamp repair."""
    is_repaired = parse_time(F.col("time_text")).isNull()
    return (
        compare_alerts_with_exclusion(
            readings, is_repaired, condition, all_doubtful=True
        )
        .select(
            "patient_id",
            "window_start",
            (F.col("reading_count") - F.col("count_without")).alias("repaired_count"),
            "reading_count",
            "avg_heart_rate",
            F.col("is_alert_without").alias("was_alert"),
            "is_alert",
        )
        .filter("repaired_count > 0 OR was_alert != is_alert")
    )


def find_sensor_fault_alerts(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Find alerts ``caused`` or ``hidden`` by sensor values outside the plausible range."""
    comparison = compare_alerts_with_exclusion(
        readings, plausible_or_null(condition.metric).isNull(), condition
    )
    return comparison.filter(F.col("is_alert") != F.col("is_alert_without")).select(
        condition.entity,
        "window_start",
        F.when(F.col("is_alert"), "caused").otherwise("hidden").alias("effect"),
        (F.col("reading_count") - F.col("count_without")).alias("fault_count"),
        condition.column("avg"),
        F.col("avg_without").alias(condition.column("sound_avg")),
    )
