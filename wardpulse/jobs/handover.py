"""Cut over from a batch backfill to a new stream without losing or duplicating alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.clock import format_time, slot_start
from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.operators.sustained import find_sustained_windows
from wardpulse.operators.windows import aggregate_windows
from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, Condition, Pace
from wardpulse.sources import folders
from wardpulse.sources.publish import publish_table, read_published
from wardpulse.sources.schemas import parse_column_names
from wardpulse.streaming.sinks import FileSink
from wardpulse.streaming.sustained import detect_sustained_alerts
from wardpulse.streaming.windows import closed_windows

_SCHEMA = """
    patient_id string, window_start timestamp, window_end timestamp, avg_heart_rate double,
    reading_count bigint, produced_by string"""


@dataclass(frozen=True)
class BatchToStreamCutover:
    """An alert feed in ``folder``, backfilled up to ``cutover`` and streamed from then on.

    An alert's window start determines which job produces it. Both jobs filter readings on the
    timestamp string, which sorts chronologically and lets the scan skip the other job's data.
    """

    folder: str
    cutover: datetime
    condition: Condition = HIGH_HEART_RATE

    def __post_init__(self) -> None:
        if self.cutover.tzinfo is None:
            raise ValueError("cutover must have a time zone")

    def backfill(self, raw_readings: DataFrame) -> None:
        """Write the alerts from before the cutover. Run this after their readings have landed."""
        history = raw_readings.filter(
            F.col("time_text") < self._start_text(self._first_slot)
        )
        windows = aggregate_windows(filter_valid_readings(history), self.condition)
        alerts = _with_producer(
            find_sustained_windows(windows, self.condition), "backfill"
        )
        publish_table(alerts, self._backfill_table)

    def is_backfilled(self, spark: SparkSession) -> bool:
        """Return whether a backfill has completed."""
        return folders.exists(spark, self._backfill_table)

    def start(self, raw_stream: DataFrame, pace: Pace = CATCH_UP) -> StreamingQuery:
        """Start the stream, recomputing only the lookback windows its first alerts depend on."""
        lookback_slot = self._first_slot - (self.condition.run_windows - 1)
        recent = raw_stream.filter(
            F.col("time_text") >= self._start_text(lookback_slot)
        )
        windows = closed_windows(filter_valid_readings(recent), self.condition)
        alerts = _with_producer(
            detect_sustained_alerts(windows, self.condition), "stream"
        )
        return self._sink.start(alerts, pace)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the union of the backfilled and streamed alerts."""
        backfilled = read_published(spark, self._backfill_table, _SCHEMA)
        return backfilled.unionByName(self._sink.read(spark, _SCHEMA))

    @property
    def _first_slot(self) -> int:
        return self.condition.windows_in(int(self.cutover.timestamp()))

    @property
    def _backfill_table(self) -> str:
        return f"{self.folder}/backfill"

    @property
    def _sink(self) -> FileSink:
        return FileSink.inside(self.folder, "stream")

    def _start_text(self, slot: int) -> Column:
        return format_time(
            slot_start(F.lit(slot).cast("long"), self.condition.window_seconds)
        )


def _with_producer(alerts: DataFrame, producer: str) -> DataFrame:
    return alerts.withColumn("produced_by", F.lit(producer)).select(
        *parse_column_names(_SCHEMA)
    )
