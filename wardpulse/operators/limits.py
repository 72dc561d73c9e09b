"""Apply time-varying heart-rate limits that staff set for individual patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import to_epoch_seconds
from wardpulse.operators.scans import MAX, with_prefix_scan
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.scratch import materialise


def apply_limits(
    windows: DataFrame, limits: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Compare each window with the limit in effect at its start.

    Adds ``hr_limit`` and ``limit_id`` and replaces ``elevated``. The latest effective entry
    applies, with ties broken by the highest ``entered_at`` (if present), then ``limit_id``.
    Falls back to the condition's threshold if there is no entry or its limit is null.

    This as-of join is implemented as a union and a prefix scan, so the cost per patient is the sum
    of the entry and window counts rather than their product.
    """
    is_window = F.col("entry").isNull()
    combined = windows.unionByName(
        _latest_limit_entries(limits, condition), allowMissingColumns=True
    )
    events = materialise(combined).withColumn(
        "position", F.col("slot") * 2 + is_window.cast("int")
    )
    events_with_limits = with_prefix_scan(
        events, "in_force", MAX, F.col("entry"), keys=["patient_id"], order="position"
    )
    effective_limit = F.coalesce("in_force.hr_limit", F.lit(condition.threshold))
    return (
        events_with_limits.filter(is_window)
        .select(
            *windows.columns, effective_limit.alias("hr_limit"), "in_force.limit_id"
        )
        .withColumn("elevated", F.col(condition.column("avg")) > F.col("hr_limit"))
    )


def _latest_limit_entries(limits: DataFrame, condition: Condition) -> DataFrame:
    """Deduplicate limits to the latest ``entry`` per patient and first effective ``slot``."""
    just_before_effective = to_epoch_seconds(
        F.col("effective_at") - F.expr("INTERVAL 1 MICROSECOND")
    )
    first_slot = F.floor(just_before_effective / condition.window_seconds) + 1
    order_columns = [
        name for name in ("effective_at", "entered_at") if name in limits.columns
    ]
    return (
        limits.filter(
            F.col("patient_id").isNotNull() & F.col("effective_at").isNotNull()
        )
        .groupBy("patient_id", first_slot.alias("slot"))
        .agg(F.max(F.struct(*order_columns, "limit_id", "hr_limit")).alias("entry"))
    )
