"""Exponential smoothing of each entity's window means."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.operators.timeline import BLOCK_SLOTS, Timeline, scan_blocks
from wardpulse.operators.windows import with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE, IDLE_SECONDS, Condition

# Weights within a block are at most e to this power, well below where a double overflows.
_MAX_EXPONENT = 400


def smooth_windows(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    weight: float = 0.25,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Add the exponential moving average ``smoothed`` and its ``step_no`` to every window.

    Each step computes ``weight * mean + (1 - weight) * previous``. The series resets after
    ``idle_seconds`` of inactivity.

    The recurrence is linear, so each block is computed independently as a weighted running sum.
    The state carried over from earlier blocks is then added as a single decaying term.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    entity = condition.entity
    mean = F.col(condition.column("avg"))
    decay = 1 - weight
    max_gap_slots = condition.windows_in(idle_seconds)

    block_slots = min(BLOCK_SLOTS, int(_MAX_EXPONENT / -math.log(decay)))
    timeline = Timeline(entity, block_slots=block_slots)
    continues_series = (
        F.col("slot") - F.lag("slot").over(timeline.order) <= max_gap_slots
    )
    head_slot = F.max(F.when(continues_series, None).otherwise(F.col("slot"))).over(
        timeline.order
    )
    segment_window = Window.partitionBy(entity, "block", "head_slot").orderBy("slot")
    step_index = F.col("step_no") - 1
    weighted_term = (
        mean
        * F.when(step_index == 0, 1.0).otherwise(weight)
        * F.pow(decay, -step_index)
    )
    smoothed_blocks = (
        timeline.split(windows)
        .withColumn("head_slot", head_slot)
        .withColumn("step_no", F.row_number().over(segment_window).cast("long"))
        .withColumn("head_mean", F.first(mean).over(segment_window))
        .withColumn(
            "smoothed",
            F.sum(weighted_term).over(segment_window) * F.pow(decay, step_index),
        )
    )

    def merge_state(prev_state: Column, point: Column) -> Column:
        is_same_series = point["head_slot"] - prev_state["slot"] <= max_gap_slots
        carry_over = (prev_state["smoothed"] - point["head_mean"]) * F.pow(
            decay, point["step_no"]
        )
        return F.struct(
            point["slot"].alias("slot"),
            (point["smoothed"] + F.when(is_same_series, carry_over).otherwise(0)).alias(
                "smoothed"
            ),
            (
                point["step_no"]
                + F.when(is_same_series, prev_state["step_no"]).otherwise(0)
            ).alias("step_no"),
        )

    point = F.struct("slot", "smoothed", "step_no", "head_slot", "head_mean")
    last_points = smoothed_blocks.groupBy(entity, "block").agg(
        F.max(point).alias("summary")
    )
    initial_state = F.lit(None).cast(
        "struct<slot: bigint, smoothed: double, step_no: bigint>"
    )
    max_gap_blocks = math.ceil(max_gap_slots / block_slots)
    incoming_states = scan_blocks(
        last_points, [entity], initial_state, merge_state, max_gap_blocks
    )
    merged_state = merge_state(F.col("carried"), point)
    series = (
        smoothed_blocks.join(incoming_states, [entity, "block"])
        .withColumns(
            {"smoothed": merged_state["smoothed"], "step_no": merged_state["step_no"]}
        )
        .select(*windows.columns, "smoothed", "step_no")
    )
    return with_window_bounds(series, condition.window_seconds)
