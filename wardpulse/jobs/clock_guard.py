"""Prevent one fast clock from advancing the watermark and closing every patient's windows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardpulse.operators.cleaning import arrival_lag_seconds
from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, Condition, Pace
from wardpulse.streaming import outputs
from wardpulse.streaming.sinks import FileSink

MAX_CLOCK_SKEW_SECONDS = 60


def start_guarded_alerts(
    readings: DataFrame,
    alert_sink: FileSink,
    quarantine_sink: FileSink,
    condition: Condition = HIGH_HEART_RATE,
    pace: Pace = CATCH_UP,
    max_skew_seconds: int = MAX_CLOCK_SKEW_SECONDS,
) -> Iterator[StreamingQuery]:
    """Start the alert and quarantine queries on valid readings that have ``received_at``.

    Readings whose event time is more than ``max_skew_seconds`` after their arrival time are
    quarantined. They are filtered out before the watermark is applied, so they cannot advance it.
    """
    is_future_dated = arrival_lag_seconds() < -max_skew_seconds
    yield alert_sink.start(
        outputs.alerts(readings.filter(~is_future_dated), condition), pace
    )
    yield quarantine_sink.start(readings.filter(is_future_dated), pace)
