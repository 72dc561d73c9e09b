"""File, console and ``foreachBatch`` sinks for streaming queries."""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from wardpulse.settings import CATCH_UP, Pace
from wardpulse.sources import csv_folder, folders
from wardpulse.sources.file_streams import watch
from wardpulse.streaming.running import (
    await_queries,
    validate_output_matches_checkpoint,
    create_stream_writer,
)

MAX_CONSOLE_ROWS = 30

# Prevents console output from different views from interleaving.
_PRINT_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileSink:
    """An append-only, exactly-once Parquet or CSV sink for a single named, checkpointed query."""

    name: str
    path: str
    checkpoint: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @classmethod
    def inside(cls, work_dir: str, name: str, format: str = "parquet") -> FileSink:
        """Create a sink named after ``work_dir`` that stores its output and checkpoint there."""
        query_name = f"{posixpath.basename(work_dir)}-{name}"
        return cls(
            query_name, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}", format
        )

    def start(self, rows: DataFrame, pace: Pace = CATCH_UP) -> StreamingQuery:
        """Start appending to the sink, resuming from the checkpoint."""
        validate_output_matches_checkpoint(
            rows.sparkSession, self.path, "_spark_metadata", self.checkpoint
        )
        writer = create_stream_writer(rows, self.name, self.checkpoint, pace).format(
            self.format
        )
        if self.format == "csv":
            writer = writer.options(**csv_folder.WRITE_OPTIONS)
        return writer.partitionBy(*self.partition_by).start(self.path)

    def catch_up(self, rows: DataFrame) -> StreamingQuery:
        """Process all available input and return the terminated query."""
        query = self.start(rows)
        await_queries(query)
        return query

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read all rows committed so far."""
        return self._load(spark, spark.read.schema(schema))

    def follow(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read committed rows as a new stream, keeping each micro-batch's rows together."""
        return self._load(spark, watch(spark).schema(schema))

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        folders.create(spark, self.path)
        if self.format == "csv":
            reader = reader.options(**csv_folder.READ_OPTIONS)
        return reader.format(self.format).load(self.path)


def start_foreach_batch(
    rows: DataFrame,
    batch_handler: BatchHandler,
    name: str,
    checkpoint: str,
    pace: Pace,
    idle: BatchHandler | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``batch_handler``, or to ``idle`` if it is empty.

    The batch is cached, so ``batch_handler`` may read it repeatedly. Failed batches are replayed.
    """

    def process_batch(batch_df: DataFrame, trigger_no: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates the whole micro-batch, which Spark requires to commit its state.
            if handler := batch_handler if batch_df.count() else idle:
                handler(batch_df, trigger_no)
        finally:
            batch_df.unpersist()

    return (
        create_stream_writer(rows, name, checkpoint, pace)
        .foreachBatch(process_batch)
        .start()
    )


def start_console_sink(
    rows: DataFrame, name: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start a query that prints the first rows of each non-empty micro-batch."""
    return start_foreach_batch(
        rows, partial(print_trigger, name), name, checkpoint, pace
    )


def print_trigger(name: str, rows: DataFrame, trigger_no: int) -> None:
    """Print a view's name and the first rows of a micro-batch, untruncated."""
    with _PRINT_LOCK:
        print(f"{name}, trigger {trigger_no}")
        rows.show(MAX_CONSOLE_ROWS, truncate=False)
