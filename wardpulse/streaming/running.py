"""Lifecycle management for streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardpulse.session import is_local, bind_to_session, create_isolated_session
from wardpulse.settings import Condition, Pace
from wardpulse.sources import folders
from wardpulse.streaming.stream_time import to_event_time_watermark

log = logging.getLogger(__name__)

# While a stream catches up, state holds every window in its backlog. RocksDB can spill to disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating disk space for every partition of every stateful operator.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Increment whenever state semantics change, so that older checkpoints are rejected.
_STATE_VERSION = 2


def create_stream_writer(
    df: DataFrame, name: str, checkpoint: str, pace: Pace
) -> DataStreamWriter:
    """Create an append-mode writer for a named query that resumes from its checkpoint.

    The query runs in an isolated session, so it is not listed in the caller's ``streams``.
    """
    spark = df.sparkSession
    # The state partition count is fixed on the first run, so leave headroom for a cluster to scale.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, 200)
    session = create_isolated_session(
        spark,
        {**_STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(num_partitions)},
        {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                pace.idle_triggers
            ).lower()
        },
    )
    writer = (
        bind_to_session(session, df).writeStream.outputMode("append").queryName(name)
    )
    writer = writer.option("checkpointLocation", checkpoint)
    if pace.is_live:
        return writer.trigger(
            processingTime=f"{round(pace.trigger_seconds * 1000)} milliseconds"
        )
    return writer.trigger(availableNow=True)


def ensure_checkpoint_compatible(
    spark: SparkSession,
    checkpoint: str,
    job_name: str,
    condition: Condition | None = None,
) -> None:
    """Reject a checkpoint created with different settings, which Spark would silently resume."""
    fingerprint = f"v{_STATE_VERSION}-{job_name}"
    if condition:
        fingerprint += f"-{condition.run_windows}x{condition.window_seconds}s-{condition.threshold:g}"
    if mismatches := set(folders.list_subfolders(spark, f"{checkpoint}/settings")) - {
        fingerprint
    }:
        raise ValueError(
            f"The checkpoint {checkpoint} was made for {mismatches.pop()}, not for {fingerprint}. Use a new one."
        )
    folders.create(spark, f"{checkpoint}/settings/{fingerprint}")


def validate_output_matches_checkpoint(
    spark: SparkSession, output: str, commit_log: str, checkpoint: str
) -> None:
    """Reject a new checkpoint if the output's ``commit_log`` already contains batches.

    Batch IDs would restart at zero, and the new rows would be skipped as already committed.
    """
    is_new_checkpoint = not folders.exists(spark, f"{checkpoint}/metadata")
    if is_new_checkpoint and folders.is_non_empty(spark, f"{output}/{commit_log}"):
        raise ValueError(
            f"{output} was written under another checkpoint. Use a new output folder."
        )


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries and stop them on exit, even if a later query fails to start."""
    started_queries: list[StreamingQuery] = []
    try:
        for query in queries:
            started_queries.append(query)
        yield started_queries
    finally:
        for query in started_queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries. If one fails, stop the others and raise."""
    with running(queries):
        for query in queries:
            query.awaitTermination()
            _log_trigger_progress(query)


def process_available_files(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first call can return after a directory listing that began before the last files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def run_until_interrupted(queries: Iterable[StreamingQuery]) -> None:
    """Run queries until Ctrl-C is pressed, all finish or one fails, then stop them all."""
    last_logged: dict[str, str] = {}
    with suppress(KeyboardInterrupt), running(queries) as started_queries:
        log.info("Running %s", ", ".join(query.name for query in started_queries))
        while True:
            all_terminated = not any(query.isActive for query in started_queries)
            for query in started_queries:
                if error := query.exception():
                    raise error
                last_logged[query.name] = _log_trigger_progress(
                    query, after=last_logged.get(query.name, "")
                )
            if all_terminated:
                return
            time.sleep(0.2)


def _log_trigger_progress(query: StreamingQuery, after: str = "") -> str:
    """Log non-empty micro-batches that started after ``after`` and return the latest start time."""
    last_progress = query.lastProgress if log.isEnabledFor(logging.INFO) else None
    if not last_progress or last_progress.timestamp == after:
        return after
    for progress in query.recentProgress:
        if (
            progress.numInputRows
            and after < progress.timestamp <= last_progress.timestamp
        ):
            log.info(
                "%s: trigger %d took %d rows; watermark %s, %d rows in state, %d dropped as late",
                query.name,
                progress.batchId,
                progress.numInputRows,
                to_event_time_watermark(progress.eventTime.get("watermark")),
                sum(operator.numRowsTotal for operator in progress.stateOperators),
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
            )
    return last_progress.timestamp
