"""Reconstruct a streaming monitor's watermarks from stored arrival times.

Readings arrive in *triggers*, which are epoch-aligned intervals of ``received_at``. A trigger's
watermark is the maximum event time of all earlier triggers, minus the delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import received_time, timestamp_to_slot, slot_start
from wardpulse.operators.joins import lookup_join
from wardpulse.operators.scans import MAX, MIN, with_global_prefix_scan
from wardpulse.settings import HIGH_HEART_RATE, LIVE, Condition
from wardpulse.sources.scratch import materialise


class ArrivalLog:
    """The maximum event time per trigger, computed in one pass over valid stored readings."""

    def __init__(
        self,
        readings: DataFrame,
        condition: Condition = HIGH_HEART_RATE,
        trigger_seconds: int = LIVE.trigger_seconds,
    ):
        self.condition = condition
        self.trigger_seconds = trigger_seconds
        self._readings = readings.withColumn(
            "trigger", timestamp_to_slot(received_time(), trigger_seconds)
        )
        self.triggers = materialise(
            self._readings.groupBy("trigger").agg(
                F.max(F.unix_seconds("event_time")).alias("latest"),
                F.count("*").alias("arrivals"),
            )
        )

    def readings(self) -> DataFrame:
        """Return the readings with an ``overdue`` column, which is null in the first trigger.

        ``overdue`` is the maximum event time seen before the reading's trigger minus the end of
        the reading's window, in seconds.
        """
        prior_max_times = with_global_prefix_scan(
            self.triggers, "seen", MAX, F.col("latest"), order="trigger"
        ).drop("latest")
        joined = lookup_join(
            self._readings,
            prior_max_times,
            ["trigger"],
            fact_count="arrivals",
            spread_by="arrival_id",
        )
        window_seconds = self.condition.window_seconds
        window_end = (
            timestamp_to_slot("event_time", window_seconds) + 1
        ) * window_seconds
        return joined.withColumn("overdue", F.col("seen") - window_end).drop("seen")

    def with_closing_time(self, windows: DataFrame) -> DataFrame:
        """Return closed windows with ``closed_at``, the end of the trigger that closed each one."""
        condition = self.condition
        windows = materialise(windows)
        watermark = F.col("latest") - condition.delay_seconds
        last_closed_slot = F.floor(watermark / condition.window_seconds) - 1
        slots = (
            self.triggers.select(last_closed_slot.alias("slot"), "trigger")
            .unionByName(windows.select("slot"), allowMissingColumns=True)
            .groupBy("slot")
            .agg(
                F.min("trigger").alias("closer"),
                F.count_if(F.isnull("trigger")).alias("windows"),
            )
            .withColumn("backwards", -F.col("slot"))
        )
        # A trigger that closes a slot closes all earlier slots too.
        slots = with_global_prefix_scan(
            slots, "via_later", MIN, F.col("closer"), order="backwards"
        )
        closed_at = slot_start(F.least("closer", "via_later") + 1, self.trigger_seconds)
        closing_times = slots.filter(
            (F.col("windows") > 0) & closed_at.isNotNull()
        ).select("slot", "windows", closed_at.alias("closed_at"))
        return lookup_join(
            windows,
            closing_times,
            ["slot"],
            fact_count="windows",
            spread_by=condition.entity,
        )


def is_late(delay_seconds: int) -> Column:
    """Return whether a reading arrived after its window closed, given the watermark delay."""
    return F.coalesce(F.col("overdue") >= delay_seconds, F.lit(False))
