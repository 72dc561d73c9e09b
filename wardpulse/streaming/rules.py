"""Streaming evaluation of a rule set, using one stateful operator for any number of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import slot_start
from wardpulse.operators.rules import RuleSet, find_breaching_windows, with_rule_slots
from wardpulse.streaming.stream_time import to_stream_time, with_stream_watermark


def detect_rule_breaches(
    readings: DataFrame, rule_set: RuleSet, delay_seconds: int
) -> DataFrame:
    """Emit one row per rule and breaching window when the window closes."""
    watermarked_df = with_stream_watermark(readings, delay_seconds)
    # ``window()`` only accepts a fixed duration. Grouping by a timestamp with the watermarked column's
    # metadata has the same effect: the group is emitted when the watermark reaches that timestamp.
    window_end = to_stream_time(slot_start(F.col("slot") + 1, F.col("window_seconds")))
    closes_at = window_end.alias(
        "closes_at", metadata=watermarked_df.schema["stream_time"].metadata
    )
    rule_slots_df = (
        with_rule_slots(watermarked_df, rule_set)
        .drop("stream_time")
        .select("*", closes_at)
    )
    return find_breaching_windows(rule_slots_df, rule_set, "closes_at")
