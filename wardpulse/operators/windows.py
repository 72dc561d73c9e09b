"""Tumbling-window statistics.

This is the only step that processes every reading. Spark applies partial aggregation before the
shuffle, so even a skewed key, such as a patient with a third of all readings, shuffles only a few
partial sums per window. All downstream steps operate on windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot, slot_start
from wardpulse.functions.values import finite_or_null, explode_named_rows
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import VITALS

SECONDS_PER_MASK = 60


def aggregate_windows(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE, **extra: Column
) -> DataFrame:
    """Aggregate readings into one row per entity and non-empty window.

    The columns are the entity, ``slot``, ``window_start``, ``window_end``, ``reading_count``, the
    metric's ``sum_``, ``avg_``, ``max_`` and ``min_``, ``elevated``, and any ``extra`` aggregates.
    """
    slot = timestamp_to_slot("event_time", condition.window_seconds).alias("slot")
    windows = readings.groupBy(condition.entity, slot).agg(
        *window_measures(condition, **extra)
    )
    return with_derived_window_columns(windows, condition)


def window_measures(condition: Condition, **extra: Column) -> list[Column]:
    """Return the per-window aggregate expressions, omitting the mean as it is not mergeable."""
    return [
        F.count("*").alias("reading_count"),
        F.sum(condition.metric).alias(condition.column("sum")),
        F.max(condition.metric).alias(condition.column("max")),
        F.min(condition.metric).alias(condition.column("min")),
        *(column.alias(name) for name, column in extra.items()),
    ]


def measure_columns(condition: Condition) -> list[str]:
    """Return the column names of the standard ``window_measures`` aggregates."""
    return [
        "reading_count",
        *(condition.column(stat) for stat in ("sum", "max", "min")),
    ]


def merged_measures(condition: Condition) -> list[Column]:
    """Return aggregate expressions that merge the measures of multiple or partial windows."""
    agg_funcs = (F.sum, F.sum, F.max, F.min)
    return [
        func(name).alias(name)
        for func, name in zip(agg_funcs, measure_columns(condition))
    ]


def second_bitmasks(window_seconds: int) -> list[Column]:
    """Return bitmask aggregates marking each second of a window with a reading, earliest first.

    The masks record reading times without a sort, in a few bytes regardless of the reading count.
    """
    second = F.pmod(F.unix_seconds("event_time"), F.lit(window_seconds)).cast("int")
    masks = []
    for offset in range(0, window_seconds, SECONDS_PER_MASK):
        bit_index = offset + SECONDS_PER_MASK - 1 - second
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        masks.append(
            F.bit_or(
                F.when(bit_index.between(0, SECONDS_PER_MASK - 1), bit).otherwise(0)
            )
        )
    return masks


def with_mean(df: DataFrame, condition: Condition) -> DataFrame:
    """Add the metric's ``avg_`` column, computed from its sum and count."""
    mean = F.col(condition.column("sum")) / F.col("reading_count")
    return df.withColumn(condition.column("avg"), mean)


def with_window_bounds(df: DataFrame, window_seconds: Column | int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` from ``slot``."""
    return df.withColumns(
        {
            "window_start": slot_start(F.col("slot"), window_seconds),
            "window_end": slot_start(F.col("slot") + 1, window_seconds),
        }
    )


def with_derived_window_columns(windows: DataFrame, condition: Condition) -> DataFrame:
    """Add the mean, window bounds and ``elevated`` flag to per-slot aggregates."""
    enriched = with_window_bounds(
        with_mean(windows, condition), condition.window_seconds
    )
    return enriched.withColumn(
        "elevated", condition.exceeded_by(condition.column("avg"))
    )


def window_columns(condition: Condition = HIGH_HEART_RATE) -> list[str]:
    """Return the output column names for published windows."""
    return [
        condition.entity,
        "window_start",
        "window_end",
        condition.column("avg"),
        "reading_count",
        condition.column("max"),
        condition.column("min"),
    ]


def aggregate_vital_windows(
    readings: DataFrame,
    metrics: Sequence[str] = VITALS,
    window_seconds: int = HIGH_HEART_RATE.window_seconds,
) -> DataFrame:
    """Return one row of statistics per patient, window and metric with at least one finite value.

    All metrics are aggregated in wide format and then unpivoted, so the shuffle carries one row per
    window.
    """
    agg_funcs = dict(
        avg_value=F.avg, value_count=F.count, max_value=F.max, min_value=F.min
    )
    wide = readings.groupBy(
        "patient_id", timestamp_to_slot("event_time", window_seconds).alias("slot")
    ).agg(
        *(
            func(finite_or_null(metric)).alias(f"{metric}_{name}")
            for metric in metrics
            for name, func in agg_funcs.items()
        )
    )
    stats = {
        metric: {name: F.col(f"{metric}_{name}") for name in agg_funcs}
        for metric in metrics
    }
    return (
        with_window_bounds(wide, window_seconds)
        .select("patient_id", "window_start", explode_named_rows("metric", stats))
        .filter(F.col("value_count") > 0)
    )
