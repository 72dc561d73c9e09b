"""A table with one current row per patient, kept up to date by a streaming query."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, Condition, Pace
from wardpulse.sources.versioned import MANIFESTS, VersionedTable
from wardpulse.streaming.running import validate_output_matches_checkpoint
from wardpulse.streaming.sinks import start_foreach_batch
from wardpulse.streaming.sustained import flag_sustained_alerts
from wardpulse.streaming.windows import closed_windows

_SCHEMA = """
    patient_id string, last_window_end timestamp, last_avg_heart_rate double, run_windows bigint,
    alert_count bigint, last_alert_end timestamp, last_run_start timestamp"""


@dataclass(frozen=True)
class StatusBoard:
    """Tracks each patient's latest window, current run of elevated windows, and alerts so far.

    Each micro-batch writes one row per patient in the batch, without reading existing rows. The
    table and its checkpoint must be used together.
    """

    table: str
    checkpoint: str
    condition: Condition = HIGH_HEART_RATE
    name: str = "status-board"

    def start(self, readings: DataFrame, pace: Pace = CATCH_UP) -> StreamingQuery:
        """Start updating the status table from a stream of valid readings."""
        validate_output_matches_checkpoint(
            readings.sparkSession, self.table, MANIFESTS, self.checkpoint
        )
        flagged = flag_sustained_alerts(
            closed_windows(readings, self.condition), self.condition
        )
        return start_foreach_batch(
            flagged, self.apply, self.name, self.checkpoint, pace
        )

    def apply(self, flagged: DataFrame, batch_id: int) -> None:
        """Upsert statuses from one micro-batch of flagged windows. A replayed batch is a no-op."""
        is_run_start = F.col("this_elevated") & ~F.col("prev_elevated")
        statuses = flagged.select(
            "patient_id",
            F.col("window_end").alias("last_window_end"),
            F.col("avg_heart_rate").alias("last_avg_heart_rate"),
            F.col("sustained_alert").cast("long").alias("alert_count"),
            F.when(F.col("sustained_alert"), F.col("window_end")).alias(
                "last_alert_end"
            ),
            F.when(is_run_start, F.col("window_start")).alias("last_run_start"),
        )
        open_status_table(flagged.sparkSession, self.table, self.condition).add(
            statuses, batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current status of each patient."""
        return (
            open_status_table(spark, self.table, self.condition)
            .read()
            .drop("last_run_start")
        )


def open_status_table(
    spark: SparkSession, path: str, condition: Condition
) -> VersionedTable:
    """Open the versioned table that backs a status board."""
    return VersionedTable(
        spark, path, _SCHEMA, combine=partial(_merge_statuses, condition)
    )


def _merge_statuses(condition: Condition, statuses: DataFrame) -> DataFrame:
    patients = statuses.groupBy("patient_id").agg(
        F.max("last_window_end").alias("last_window_end"),
        F.max_by("last_avg_heart_rate", "last_window_end").alias("last_avg_heart_rate"),
        F.sum("alert_count").alias("alert_count"),
        F.max("last_alert_end").alias("last_alert_end"),
        F.max("last_run_start").alias("last_run_start"),
    )
    is_elevated = condition.exceeded_by("last_avg_heart_rate")
    run_seconds = F.unix_seconds("last_window_end") - F.unix_seconds("last_run_start")
    run_windows = F.floor(run_seconds / condition.window_seconds)
    return patients.withColumn(
        "run_windows", F.when(is_elevated, run_windows).otherwise(0)
    )
