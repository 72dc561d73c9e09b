"""Streaming state size of the live monitor, computed from stored arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot, slot_start
from wardpulse.operators.arrival import ArrivalLog, is_late
from wardpulse.operators.scans import SUM, with_global_prefix_scan
from wardpulse.operators.timeline import Timeline
from wardpulse.settings import IDLE_SECONDS
from wardpulse.sources.scratch import materialise

_DELTA_COLUMNS = ("arrivals", "opened", "closed", "remembered")


def compute_state_load(log: ArrivalLog, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Count the windows opened, closed and still open, and the patients in state, per trigger.

    A patient's state is retained for ``idle_seconds`` after one of their windows closes. Each window
    and each retention interval adds +1 at its start and -1 at its end to a running total.
    """
    condition = log.condition
    ttl_triggers = idle_seconds // log.trigger_seconds
    windows = materialise(
        log.readings()
        .filter(~is_late(condition.delay_seconds))
        .groupBy(
            condition.entity,
            timestamp_to_slot("event_time", condition.window_seconds).alias("slot"),
        )
        .agg(F.min("trigger").alias("trigger"))
    )
    closing_trigger = timestamp_to_slot("closed_at", log.trigger_seconds) - 1
    closed_windows = log.with_closing_time(windows.drop("trigger"))
    closed_windows = closed_windows.groupBy(
        condition.entity, closing_trigger.alias("slot")
    ).count()

    timeline = Timeline(condition.entity, back=ttl_triggers + 1, ahead=ttl_triggers + 1)
    retention = timeline.annotate(
        closed_windows,
        begins=timeline.count(F.lit(True), -ttl_triggers - 1, -1) == 0,
        ends=timeline.count(F.lit(True), 1, ttl_triggers + 1) == 0,
    )
    deltas = (
        _select_deltas(log.triggers, F.col("trigger"), arrivals=F.col("arrivals"))
        .union(_select_deltas(windows, F.col("trigger"), opened=F.lit(1)))
        .union(
            _select_deltas(
                retention,
                F.col("slot"),
                closed=F.col("count"),
                remembered=F.col("begins"),
            )
        )
        .union(
            _select_deltas(
                retention.filter("ends"),
                F.col("slot") + ttl_triggers + 1,
                remembered=F.lit(-1),
            )
        )
    )
    totals = materialise(
        deltas.groupBy("trigger").agg(*(F.sum(c).alias(c) for c in _DELTA_COLUMNS))
    )

    state_deltas = {
        "open_windows": F.expr("opened - closed"),
        "remembered_patients": F.col("remembered"),
    }
    for name, delta in state_deltas.items():
        totals = with_global_prefix_scan(totals, name, SUM, delta, order="trigger")
        totals = totals.withColumn(name, SUM.join(F.col(name), delta))
    return totals.filter("arrivals > 0").select(
        slot_start(F.col("trigger") + 1, log.trigger_seconds).alias("trigger_end"),
        F.col("opened").alias("opened_windows"),
        F.col("closed").alias("closed_windows"),
        *state_deltas,
    )


def _select_deltas(df: DataFrame, trigger: Column, **deltas: Column) -> DataFrame:
    delta_cols = (
        deltas.get(name, F.lit(0)).cast("long").alias(name) for name in _DELTA_COLUMNS
    )
    return df.select(trigger.alias("trigger"), *delta_cols)
