"""Tumbling windows over a stream of readings, each emitted once when it closes.

A window closes when the watermark (the stream's maximum event time minus the condition's delay)
reaches its end. Late readings for a closed window are dropped; readings for an open window are
included regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.windows import with_derived_window_columns, window_measures
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.streaming.stream_time import (
    stream_time_to_slot,
    build_stream_window,
    with_stream_watermark,
)

# These types are narrow enough to pack a value and its window offset (seconds) into a 64-bit long.
_NARROW_INT_TYPES = ("tinyint", "smallint", "int")


def closed_windows(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    **extra_measures: Column,
) -> DataFrame:
    """Return the ``aggregate_windows`` columns plus the ``window`` struct used downstream."""
    grouped = with_stream_watermark(readings, condition.delay_seconds).groupBy(
        _build_tumbling_window(condition), condition.entity
    )
    return _add_window_metadata(
        grouped.agg(*window_measures(condition, **extra_measures)), condition
    )


def aggregate_distinct_windows(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Aggregate like ``closed_windows``, deduplicating readings by entity, time and value.

    Deduplication uses an aggregation rather than ``dropDuplicates``. This combines bursts of
    duplicates before the shuffle and keeps a reading in state exactly until its window closes.
    """
    watermarked = with_stream_watermark(readings, condition.delay_seconds)
    _, metric_type = readings.select(condition.metric).dtypes[0]
    if metric_type in _NARROW_INT_TYPES:
        return _add_window_metadata(
            _aggregate_distinct_with_sets(watermarked, condition, metric_type),
            condition,
        )
    epoch_seconds = F.unix_seconds("event_time").alias("second")
    deduplicated = watermarked.groupBy(
        _build_tumbling_window(condition),
        condition.entity,
        epoch_seconds,
        condition.metric,
    ).count()
    grouped = deduplicated.groupBy("window", condition.entity)
    return _add_window_metadata(grouped.agg(*window_measures(condition)), condition)


def windows_to_events(windows: DataFrame) -> DataFrame:
    """Convert closed windows to events at ``last_instant`` in stream time, for re-aggregation."""
    return windows.withColumn("last_instant", F.window_time("window")).drop("window")


def _aggregate_distinct_with_sets(
    readings: DataFrame, condition: Condition, metric_type: str
) -> DataFrame:
    """Aggregate distinct readings using one state row per window instead of one per reading.

    Each state row holds the set of distinct (value, second) pairs, each packed into a long.
    """
    window_seconds = F.lit(condition.window_seconds)
    offset_seconds = F.pmod(F.unix_seconds("event_time"), window_seconds)
    packed_sets = readings.groupBy(
        _build_tumbling_window(condition), condition.entity
    ).agg(
        F.collect_set(
            F.col(condition.metric).cast("long") * window_seconds + offset_seconds
        ).alias("seen")
    )

    def unpack_value(packed: Column) -> Column:
        return F.call_function(
            "div", packed - F.pmod(packed, window_seconds), window_seconds
        )

    total = F.aggregate(
        "seen", F.lit(0).cast("long"), lambda acc, x: acc + unpack_value(x)
    )
    return packed_sets.select(
        "window",
        condition.entity,
        F.size("seen").cast("long").alias("reading_count"),
        total.alias(condition.column("sum")),
        unpack_value(F.array_max("seen"))
        .cast(metric_type)
        .alias(condition.column("max")),
        unpack_value(F.array_min("seen"))
        .cast(metric_type)
        .alias(condition.column("min")),
    )


def _build_tumbling_window(condition: Condition) -> Column:
    return build_stream_window("stream_time", condition.window_seconds)


def _add_window_metadata(windows: DataFrame, condition: Condition) -> DataFrame:
    slot = stream_time_to_slot("window.start", condition.window_seconds)
    return with_derived_window_columns(windows.withColumn("slot", slot), condition)
