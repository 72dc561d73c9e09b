"""Replay archived feed files to a running monitor, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import to_epoch_micros
from wardpulse.jobs.flag_history import TriggerTime
from wardpulse.operators.joins import lookup_join
from wardpulse.operators.scans import (
    FAN_IN,
    SUM,
    with_prefix_scan,
    with_global_prefix_scan,
)
from wardpulse.settings import LIVE
from wardpulse.sources import folders
from wardpulse.sources.feed import restore_feed
from wardpulse.sources.scratch import materialise

# Maximum number of triggers in a replay, unless files_per_trigger is set explicitly.
REPLAY_TRIGGERS = 12


class FeedReplay:
    """Stages archived files in ``folder`` and replays them ordered by drop time, then file ID.

    The first micro-batch is moved to ``inbox`` on construction. ``files_per_trigger`` defaults to
    the live monitor's value, increased if needed to finish within ``REPLAY_TRIGGERS`` triggers.
    The file source lists its whole directory on every trigger, so processed files are moved to
    ``played``.
    """

    def __init__(
        self, archive: DataFrame, folder: str, files_per_trigger: int | None = None
    ):
        self._spark = archive.sparkSession
        self._waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        self.played = f"{folder}/played"
        drop_micros = to_epoch_micros(F.col("dropped_at")).alias("dropped")
        files = materialise(archive.select("file_id", drop_micros).distinct())
        self.files_per_trigger = files_per_trigger or max(
            LIVE.files_per_trigger, -(-files.count() // REPLAY_TRIGGERS)
        )

        trigger_no = F.expr(f"position div {self.files_per_trigger}")
        schedule = materialise(_with_position(files).withColumn("trigger", trigger_no))
        self._clocks = dict(schedule.groupBy("trigger").agg(F.max("dropped")).collect())
        scheduled_rows = archive.join(schedule.select("file_id", "trigger"), "file_id")
        restore_feed(scheduled_rows, self._waiting, F.col("trigger").cast("string"))
        folders.create(self._spark, self.inbox)
        self._move(0, self._waiting, self.inbox)

    def advance(self, trigger_no: int) -> TriggerTime:
        """Move the next trigger's files to the inbox and return this trigger's archive time."""
        self._move(trigger_no + 1, self._waiting, self.inbox)
        # Leave the current micro-batch's files in place: they may be reread before it commits.
        self._move(trigger_no - 1, self.inbox, self.played)
        max_index = len(self._clocks) - 1
        before, now = (
            self._clocks[min(max(n, 0), max_index)]
            for n in (trigger_no - 1, trigger_no)
        )
        return TriggerTime(before, now)

    def _move(self, trigger_no: int, source: str, target: str) -> None:
        if folders.exists(self._spark, f"{source}/{trigger_no}"):
            folders.move(
                self._spark, f"{source}/{trigger_no}", f"{target}/{trigger_no}"
            )


def _with_position(files: DataFrame) -> DataFrame:
    counts = files.groupBy("dropped").agg(F.count("*").alias("files"))
    counts = with_global_prefix_scan(
        counts, "earlier", SUM, F.col("files"), order="dropped"
    )
    ranked = with_prefix_scan(
        files,
        "tied",
        SUM,
        F.lit(1),
        keys=["dropped"],
        order="file_id",
        block_sizes=[FAN_IN],
    )
    joined = lookup_join(
        ranked, counts, ["dropped"], fact_count="files", spread_by="file_id"
    )
    return joined.selectExpr(
        "file_id", "dropped", "nvl(earlier, 0) + nvl(tied, 0) AS position"
    )
