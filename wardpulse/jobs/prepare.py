"""Prepare the source spreadsheet for replay."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.operators.preparation import (
    SLICE_ROWS,
    DEFAULT_SCHEDULE,
    RoundRobinSchedule,
    split_into_slices,
    take_first_rows,
    restore_index_and_time,
    prepare_readings,
)
from wardpulse.sources.csv_folder import publish_csv, read_csv
from wardpulse.sources.publish import replacing
from wardpulse.sources.schemas import FEED_FIELDS, FEED_SCHEMA
from wardpulse.sources.sheet import read_sheet
from wardpulse.sources.text_files import write_text_files

log = logging.getLogger(__name__)


def load_sheet(
    spark: SparkSession, source_path: str, max_rows: int | None = None
) -> DataFrame:
    """Load the spreadsheet, optionally limited to its first ``max_rows`` rows."""
    sheet = read_sheet(spark, source_path)
    return (
        sheet
        if max_rows is None
        else take_first_rows(sheet, max_rows).drop("row_index")
    )


def prepare_sheet(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    schedule: RoundRobinSchedule = DEFAULT_SCHEDULE,
    max_rows: int | None = None,
) -> DataFrame:
    """Write the sheet as ten-field CSV readings, overwriting existing output, and return them."""
    prepared = prepare_readings(load_sheet(spark, source_path, max_rows), schedule)
    return publish_csv(prepared.select(*FEED_FIELDS), output_path)


def export_slices(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    slice_rows: int = SLICE_ROWS,
    schedule: RoundRobinSchedule = DEFAULT_SCHEDULE,
    max_rows: int | None = None,
) -> DataFrame:
    """Prepare the sheet, write it as numbered feed files and return per-file statistics."""
    prepared = prepare_readings(load_sheet(spark, source_path, max_rows), schedule)
    return _write_slices(prepared, output_path, slice_rows)


def export_prepared(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Write ``prepare_sheet`` output as numbered feed files and return per-file statistics."""
    return _write_slices(
        restore_index_and_time(read_csv(spark, source_path, FEED_SCHEMA)),
        output_path,
        slice_rows,
    )


def _write_slices(prepared: DataFrame, output_path: str, slice_rows: int) -> DataFrame:
    """Stage the slice files and replace any existing export once all of them are written.

    Where the file system supports it, modification times increase with the slice number so that a
    stream reads the files in order.
    """
    slices = split_into_slices(prepared, slice_rows).withColumn(
        "modified_ms", F.col("slice_no") + time.time_ns() // 1_000_000
    )
    with replacing(prepared.sparkSession, output_path) as staging_path:
        file_stats = write_text_files(slices, staging_path)
    if flattened_count := file_stats.agg(F.sum("flattened_count")).first()[0]:
        log.warning(
            "Line breaks in the labels of %d rows were written as spaces",
            flattened_count,
        )
    return file_stats.select(
        "slice_no",
        "file_name",
        "row_count",
        "elevated_count",
        "first_time",
        "last_time",
    )
