"""Ingest the CSV feed into a readings table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.clock import utc_date
from wardpulse.operators.cleaning import with_rejection_reasons
from wardpulse.settings import LIVE, Pace
from wardpulse.sources.feed import stream_feed
from wardpulse.streaming.running import run_until_interrupted
from wardpulse.streaming.sinks import FileSink


class IngestJob:
    """Streams files from a watched directory to a landing table partitioned by ``outcome``.

    ``outcome=accepted`` holds the valid readings, partitioned by ``reading_date``.
    ``outcome=quarantined`` holds the invalid records with their ``reasons``. Both are written in
    one commit, so each file is read once and ingested atomically. The whole landing table can be
    used as input to the backfills and to streams that consume stored readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        landing_path: str,
        checkpoint: str,
        pace: Pace = LIVE,
        name: str = "ingest",
    ):
        self._spark = spark
        self._pace = pace
        self._sink = FileSink(
            name, landing_path, checkpoint, partition_by=("outcome", "reading_date")
        )

        is_valid = F.col("reasons").isNull()
        raw_readings = stream_feed(spark, feed, pace).withColumnRenamed(
            "timestamp", "time_text"
        )
        self._lines = with_rejection_reasons(raw_readings).withColumns(
            {
                "outcome": F.when(is_valid, "accepted").otherwise("quarantined"),
                "reading_date": F.when(is_valid, utc_date("event_time")),
            }
        )

    def run(self) -> None:
        """Run until interrupted in live mode, otherwise until all available input is processed."""
        run_until_interrupted([self.start()])

    def start(self) -> StreamingQuery:
        """Start ingesting the files not yet recorded in the checkpoint."""
        return self._sink.start(self._lines, self._pace)

    def accepted(self) -> DataFrame:
        """Return the valid readings ingested so far."""
        return self._landed("accepted").drop("reasons")

    def quarantined(self) -> DataFrame:
        """Return the records quarantined so far."""
        return self._landed("quarantined").drop("reading_date")

    def _landed(self, outcome: str) -> DataFrame:
        ingested = self._sink.read(self._spark, self._lines.schema)
        return ingested.filter(F.col("outcome") == outcome).drop("outcome")
