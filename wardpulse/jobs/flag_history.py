"""Store closed windows, each flagged against the patient's previous window, even across a gap.

The latest windows are stored in a table rather than in streaming state because, without expiry,
they grow with every patient ever seen. Each micro-batch looks up and appends only its own patients.
It is flagged by the same operator as stored windows, so no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.clock import utc_date
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.operators.sustained import flag_gap_tolerant, require_two_window_run
from wardpulse.operators.windows import with_derived_window_columns, measure_columns
from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, IDLE_SECONDS, Condition, Pace
from wardpulse.sources.versioned import MANIFESTS, VersionedTable
from wardpulse.streaming.running import validate_output_matches_checkpoint
from wardpulse.streaming.sinks import start_foreach_batch
from wardpulse.streaming.windows import closed_windows


class TriggerTime(NamedTuple):
    """The time of a trigger (``now``) and the time just ``before`` it, in microseconds."""

    before: int
    now: int


def wall_clock(trigger_no: int) -> TriggerTime:
    """Return the wall-clock time, which also advances between triggers."""
    now = time.time_ns() // 1000
    return TriggerTime(now, now)


@dataclass(frozen=True)
class RetentionPolicy:
    """Expires flags older than ``seconds``, as measured by ``clock`` on each trigger."""

    seconds: float = IDLE_SECONDS
    clock: Callable[[int], TriggerTime] = wall_clock

    def oldest_kept(self, as_of: int) -> int:
        """Return the retention cutoff in microseconds: the earliest time retained at ``as_of``."""
        return as_of - round(self.seconds * 1_000_000)


class FlagHistory:
    """Flags the windows of a stream of valid readings, storing output and state under ``folder``.

    ``table`` overrides the output path. The ``publish`` callback receives each micro-batch's
    flagged windows and trigger number before they are written, and may receive the same
    micro-batch again after a failure.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        condition: Condition = HIGH_HEART_RATE,
        name: str = "flag-history",
        *,
        expiry: RetentionPolicy | None = None,
        table: str | None = None,
        publish: Callable[[DataFrame, int], None] | None = None,
    ):
        require_two_window_run(condition)
        self._spark = spark = readings.sparkSession
        self._condition = condition
        self._name = name
        self._expiry = expiry
        self._publish = publish
        self.checkpoint = f"{folder}/checkpoint"
        self._windows = closed_windows(readings, condition).select(
            condition.entity, "slot", *measure_columns(condition)
        )
        base_ddl = self._windows.schema.toDDL()
        self._flagged = VersionedTable(
            spark,
            table or f"{folder}/flagged",
            f"{base_ddl}, prev_window_start timestamp, prev_elevated boolean, window_date date",
            ("window_date",),
        )
        # Partition by set_at so that expired flags can be dropped a whole partition at a time.
        self.last_windows = VersionedTable(
            spark,
            f"{folder}/last_windows",
            f"{base_ddl}, set_at bigint",
            ("set_at",),
            self._latest,
        )

    def start(self, pace: Pace = CATCH_UP) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""
        validate_output_matches_checkpoint(
            self._spark, self._flagged.path, MANIFESTS, self.checkpoint
        )
        return start_foreach_batch(
            self._windows,
            self.apply,
            self._name,
            self.checkpoint,
            pace,
            idle=self._pass_time,
        )

    def apply(self, windows: DataFrame, trigger_no: int) -> None:
        """Append a micro-batch's windows, then update the state. Retries skip completed writes."""
        batch_time = (
            self._expiry.clock(trigger_no) if self._expiry else TriggerTime(0, 0)
        )
        if not self._flagged.has(trigger_no):
            self._store(
                self._with_previous(windows, self._oldest_kept(batch_time.before)),
                trigger_no,
            )
        self._remember(windows, trigger_no, batch_time.now)

    def read(self) -> DataFrame:
        """Return the windows written so far, with the three flags and ``prev_window_start``.

        For a patient's first window, and after expiry, ``prev_window_start`` is null and
        ``prev_elevated`` is false.
        """
        return self._described(self._flagged.read())

    def _pass_time(self, windows: DataFrame, trigger_no: int) -> None:
        if self._expiry:
            now = self._expiry.clock(trigger_no).now
            set_at = (
                int(partition["set_at"]) for partition in self.last_windows.partitions()
            )
            if min(set_at, default=now) < self._oldest_kept(now):
                self._remember(windows, trigger_no, now)

    def _store(self, flagged: DataFrame, trigger_no: int) -> None:
        try:
            if self._publish:
                self._publish(self._described(flagged.persist()), trigger_no)
            self._flagged.add(flagged, trigger_no)
        finally:
            flagged.unpersist()

    def _remember(self, windows: DataFrame, trigger_no: int, now: int) -> None:
        self.last_windows.add(
            windows.withColumn("set_at", F.lit(now).cast("long")),
            trigger_no,
            replacing=lambda partition: int(partition["set_at"])
            < self._oldest_kept(now),
        )

    def _with_previous(self, windows: DataFrame, cutoff: int) -> DataFrame:
        entity = self._condition.entity
        combined = windows.withColumn("is_new", F.lit(True))
        if self.last_windows.partitions():
            batch_keys = broadcast_if_small(windows.select(entity))
            previous = self.last_windows.read(
                lambda df: df.filter(F.col("set_at") >= cutoff).join(
                    batch_keys, entity, "semi"
                )
            )
            combined = combined.unionByName(
                previous.drop("set_at"), allowMissingColumns=True
            )
        flagged = flag_gap_tolerant(
            with_derived_window_columns(combined, self._condition), self._condition
        )
        return flagged.filter("is_new").select(
            *windows.columns,
            "prev_window_start",
            "prev_elevated",
            utc_date("window_start").alias("window_date"),
        )

    def _described(self, flagged: DataFrame) -> DataFrame:
        return with_derived_window_columns(flagged, self._condition).withColumns(
            {
                "this_elevated": F.col("elevated"),
                "sustained_alert": F.col("elevated") & F.col("prev_elevated"),
            }
        )

    def _oldest_kept(self, as_of: int) -> int:
        return self._expiry.oldest_kept(as_of) if self._expiry else 0

    def _latest(self, windows: DataFrame) -> DataFrame:
        return windows.groupBy(self._condition.entity, "set_at").agg(
            F.max("slot").alias("slot"),
            *(
                F.max_by(name, "slot").alias(name)
                for name in measure_columns(self._condition)
            ),
        )
