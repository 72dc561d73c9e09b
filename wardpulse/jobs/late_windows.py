"""Close windows incrementally for each delivery and report late-arriving readings."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources import folders
from wardpulse.sources.publish import publish_table, read_published
from wardpulse.streaming import outputs
from wardpulse.streaming.sinks import FileSink

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "reading_count bigint, late_count bigint, watermark timestamp, delivery date"
)


class DeliveryWindows:
    """A window table in ``folder``, updated once per delivery from a stream of valid readings."""

    def __init__(
        self, readings: DataFrame, folder: str, condition: Condition = HIGH_HEART_RATE
    ):
        self._spark = readings.sparkSession
        self._condition = condition
        self._windows = outputs.window_view(readings, condition)
        self._sink = FileSink.inside(folder, "windows")
        self._report = f"{folder}/late_report"

    def process(self, delivery_date: date, delivery: DataFrame) -> None:
        """Stream a newly arrived delivery and write its late-data report. Rerunning is a no-op.

        The report is computed from ``delivery``, a batch DataFrame of the same valid readings.
        The stream's own late-row metric is unsuitable: it counts partial window aggregates rather
        than readings, and changes when tasks are retried.
        """
        report_path = f"{self._report}/delivery={delivery_date}"
        if folders.exists(self._spark, report_path):
            return
        self._sink.catch_up(self._closed_by(delivery_date))
        total, late = (
            publish_table(self._account(delivery), report_path)
            .drop("watermark")
            .first()
        )
        log.info(
            "Delivery %s: dropped %d of %d readings as late", delivery_date, late, total
        )

    def windows(self) -> DataFrame:
        """Return the closed windows; ``closed_by`` is the date of the delivery that closed each."""
        return self._sink.read(self._spark, self._closed_by(date.min).schema)

    def report(self) -> DataFrame:
        """Return the reading count, count dropped as late, and watermark for each ``delivery``."""
        return read_published(self._spark, self._report, _REPORT_SCHEMA)

    def _closed_by(self, delivery_date: date) -> DataFrame:
        return self._windows.withColumn(
            "closed_by", F.lit(delivery_date.isoformat()).cast("date")
        )

    def _account(self, delivery: DataFrame) -> DataFrame:
        duration = self._condition.window_seconds
        prev_watermark = (
            self.report().agg(F.max(F.unix_seconds("watermark"))).first()[0]
        )
        batch_watermark = (
            F.max(F.unix_seconds("event_time")) - self._condition.delay_seconds
        )
        return delivery.agg(
            F.count("*").alias("reading_count"),
            F.count_if(
                (timestamp_to_slot("event_time", duration) + 1) * duration
                <= prev_watermark
            ).alias("late_count"),
            F.timestamp_seconds(
                F.greatest(batch_watermark, F.lit(prev_watermark))
            ).alias("watermark"),
        )
