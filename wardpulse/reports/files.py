"""Reports on the feed file archive: content profiles, duplicate files and ingestion backlog.

Each file is summarised map-side, so its text is never shuffled. Repeated archive entries for the
same file are deduplicated after that step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import (
    timestamp_to_slot,
    to_epoch_seconds,
    ntz_to_timestamp,
)
from wardpulse.operators.joins import fill_grid, lookup_join
from wardpulse.operators.scans import (
    MIN,
    SUM,
    with_prefix_scan,
    with_global_prefix_scan,
)
from wardpulse.settings import HIGH_HEART_RATE, LIVE, Condition
from wardpulse.sources.feed import non_blank_lines, parse_feed_line
from wardpulse.sources.schemas import FEED_HEADER
from wardpulse.sources.scratch import materialise


def profile_files(
    archive: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return each file's row and elevated counts, first and last timestamps and header validity."""
    parsed_rows = F.transform(F.slice("lines", 2, F.size("lines")), parse_feed_line)
    elevated_rows = F.filter(
        "data", lambda row: row[condition.metric] > condition.threshold
    )
    return (
        archive.withColumn("lines", non_blank_lines("csv_text"))
        .withColumn("data", parsed_rows)
        .select(
            "file_id",
            F.size("data").cast("long").alias("row_count"),
            F.size(elevated_rows).cast("long").alias("elevated_count"),
            F.try_element_at("data", F.lit(1))["timestamp"].alias("first_time_text"),
            F.try_element_at("data", F.lit(-1))["timestamp"].alias("last_time_text"),
            F.get("lines", 0).eqNullSafe(FEED_HEADER).alias("header_ok"),
        )
        .distinct()
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's content under a new id and are double-counted.

    The original is the file with the earliest ``dropped_at``, with ties broken by the lowest id.
    Files without data rows are harmless and are excluded.
    """
    file_digests = materialise(
        archive.select(
            "file_id",
            "dropped_at",
            F.unhex(F.sha2("csv_text", 256)).alias("digest"),
            (F.size(non_blank_lines("csv_text")) - 1).cast("long").alias("row_count"),
        ).distinct()
    ).filter(F.col("row_count") > 0)
    originals = (
        file_digests.groupBy("digest")
        .agg(
            F.min(F.struct("dropped_at", "file_id")).alias("first"),
            F.count("*").alias("files"),
        )
        .filter(F.col("files") > 1)
        .select(
            "digest",
            "files",
            F.col("first.file_id").alias("original_file_id"),
            F.col("first.dropped_at").alias("first_dropped_at"),
        )
    )
    delay = to_epoch_seconds(F.col("dropped_at")) - to_epoch_seconds(
        F.col("first_dropped_at")
    )
    return (
        lookup_join(
            file_digests, originals, ["digest"], fact_count="files", spread_by="file_id"
        )
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select(
            "file_id", "original_file_id", delay.alias("delay_seconds"), "row_count"
        )
    )


def sweep_file_limits(
    archive: DataFrame,
    limits: Sequence[int] = (1, 2, 5, 10, 50, 100, 1_000),
    trigger_seconds: int = LIVE.trigger_seconds,
) -> DataFrame:
    """Simulate the monitor's backlog for each files-per-trigger limit.

    ``delayed_files`` counts files that miss the first trigger after arrival, ``peak_backlog`` is
    the largest backlog after any trigger, and ``longest_wait_seconds`` is the maximum queue delay.

    The backlog carried into a trigger is the cumulative surplus of arrivals over capacity minus
    its running minimum, so two prefix scans are enough to compute every backlog.
    """
    trigger = timestamp_to_slot(
        ntz_to_timestamp(F.col("dropped_at")), trigger_seconds
    ).alias("trigger")
    arrivals = materialise(
        archive.groupBy(trigger).agg(F.count_distinct("file_id").alias("files"))
    )

    limit = F.col("files_per_trigger")
    surpluses = materialise(
        with_global_prefix_scan(
            arrivals, "earlier", SUM, F.col("files"), order="trigger"
        )
        .withColumn("files_per_trigger", F.explode(F.lit(list(limits))))
        .withColumn(
            "surplus", F.coalesce("earlier", F.lit(0)) - limit * F.col("trigger")
        )
    )
    triggers = with_prefix_scan(
        surpluses,
        "lowest",
        MIN,
        F.col("surplus"),
        keys=["files_per_trigger"],
        order="trigger",
    )
    queue_depth = F.col("surplus") - F.least("lowest", "surplus") + F.col("files")
    backlog = F.greatest(queue_depth - limit, F.lit(0))
    backlog_stats = triggers.groupBy(limit).agg(
        F.sum(F.least(backlog, "files")).alias("delayed_files"),
        F.max(backlog).alias("peak_backlog"),
        F.max(F.ceil(backlog / limit) * trigger_seconds).alias("longest_wait_seconds"),
    )
    return fill_grid(backlog_stats, {"files_per_trigger": limits})
