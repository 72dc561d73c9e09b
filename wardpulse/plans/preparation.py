"""Queries that convert the source spreadsheet into readings, replay files and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.jobs.prepare import export_slices, prepare_sheet
from wardpulse.operators.preparation import take_first_rows, summarise_preparation
from wardpulse.plans.monitoring import build_folder_monitor
from wardpulse.sources.scratch import new_work_dir
from wardpulse.sources.sheet import read_sheet
from wardpulse.sources.tables import get_table_path

# Produces files of a few megabytes, for bulk replays that do not need fine-grained batches.
_BULK_SLICE_ROWS = 20_000


def prepare_sheet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sheet to CSV with timestamps, round-robin patient ids and feed column names."""
    output_path = f"{new_work_dir(spark, 'prepare')}/readings"
    return prepare_sheet(spark, get_table_path(data_dir, "vitals_sheet"), output_path)


def prepare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared sheet's row and patient counts, high heart rate share and time range."""
    return summarise_preparation(
        read_sheet(spark, get_table_path(data_dir, "vitals_sheet"))
    )


def sheet_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10,000 rows of the spreadsheet in sheet order, as a working extract."""
    return take_first_rows(read_sheet(spark, get_table_path(data_dir, "vitals_sheet")))


def replay_slice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared spreadsheet as numbered 50-row files, and profile each file."""
    feed_dir = f"{new_work_dir(spark, 'export')}/feed"
    return export_slices(spark, get_table_path(data_dir, "vitals_sheet"), feed_dir)


def sheet_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: prepare the spreadsheet, write it as feed files and run the monitor on them."""
    work_dir = new_work_dir(spark, "sheet")
    export_slices(
        spark,
        get_table_path(data_dir, "vitals_sheet"),
        f"{work_dir}/feed",
        _BULK_SLICE_ROWS,
    )
    monitor = build_folder_monitor(spark, f"{work_dir}/feed", work_dir)
    monitor.run()
    return monitor.alerts()
