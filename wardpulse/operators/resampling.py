"""Resample irregular readings onto a regular grid, linearly interpolating across short gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.clock import HOUR_SECONDS
from wardpulse.functions.values import finite_or_null
from wardpulse.operators.timeline import Timeline
from wardpulse.sources.schemas import VITALS
from wardpulse.sources.tables import estimate_partition_count


def resample(
    readings: DataFrame,
    metrics: Sequence[str] = VITALS,
    step_seconds: int = 10,
    longest_gap_seconds: int = 120,
) -> DataFrame:
    """Return one row per patient and epoch-aligned ``grid_time`` at which any metric has a value.

    A metric's *point* is the mean of its finite values in one second. A grid time uses the point at
    that time, or interpolates between neighbouring points at most ``longest_gap_seconds`` apart.
    Readings are aggregated to points first, and each point generates the grid times up to the next.
    """
    if step_seconds < 1 or longest_gap_seconds < 1:
        raise ValueError("step_seconds and longest_gap_seconds must be positive")
    slotted_readings = readings.withColumn("slot", F.unix_seconds("event_time"))
    if num_partitions := estimate_partition_count(readings):
        # Nearly every reading is its own group, so map-side aggregation would buffer a whole split.
        slotted_readings = slotted_readings.repartition(
            num_partitions, "patient_id", "slot"
        )
    points = slotted_readings.groupBy("patient_id", "slot").agg(
        *(F.avg(finite_or_null(metric)).alias(metric) for metric in metrics)
    )
    max_gap = longest_gap_seconds
    point_time = F.col("slot")
    timeline = Timeline(
        "patient_id",
        back=max_gap,
        ahead=max_gap,
        block_slots=2 * HOUR_SECONDS + max_gap,
    )
    running_frame = timeline.order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    neighbour_columns = {
        "until": F.least(F.lead(point_time).over(timeline.order), point_time + max_gap)
    }
    for metric in metrics:
        for name, field_sql in {
            "time": f"nvl2({metric}, slot, NULL)",
            "value": metric,
        }.items():
            last, lead = (
                F.expr(f"{func}({field_sql}) IGNORE NULLS") for func in ("last", "lead")
            )
            neighbour_columns[f"{metric}_{name}_before"] = last.over(running_frame)
            neighbour_columns[f"{metric}_{name}_after"] = lead.over(timeline.order)

    def interpolate(metric: str) -> Column:
        start = F.col(f"{metric}_time_before")
        end = F.col(f"{metric}_time_after")
        prev_value = F.col(f"{metric}_value_before")
        next_value = F.col(f"{metric}_value_after")
        interpolated = prev_value + (next_value - prev_value) * (
            (F.col("grid") - start) / (end - start)
        )
        return F.when(start == F.col("grid"), prev_value).when(
            end - start <= max_gap, interpolated
        )

    first = point_time + F.pmod(-point_time, F.lit(step_seconds))
    last = F.col("until") - 1
    grid_times = F.when(first <= last, F.sequence(first, last, F.lit(step_seconds)))
    return (
        timeline.rejoin(
            timeline.split(points, num_partitions).withColumns(neighbour_columns)
        )
        .withColumn("grid", F.explode(grid_times))
        .select(
            "patient_id",
            F.timestamp_seconds("grid").alias("grid_time"),
            *(interpolate(metric).alias(metric) for metric in metrics),
        )
        .filter(F.coalesce(*metrics).isNotNull())
    )
