"""Batch commands that run once over stored data."""

from __future__ import annotations

import inspect
from argparse import Action, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardpulse.cli.options import (
    add_command,
    add_numeric_option,
    build_condition,
    condition_options,
)
from wardpulse.jobs import backfill, merge
from wardpulse.jobs import prepare as sheet_jobs
from wardpulse.jobs.reading_store import RAW_RETENTION_DAYS, ReadingStore
from wardpulse.jobs.status_board import open_status_table
from wardpulse.operators.preparation import (
    SLICE_ROWS,
    RoundRobinSchedule,
    summarise_preparation,
)
from wardpulse.plans.catalog import all_queries
from wardpulse.sources.publish import publish_table
from wardpulse.sources.schemas import TABLE_SCHEMAS
from wardpulse.sources.versioned import VersionedTable

_SHEET_HELP = "Parquet table or CSV export of the spreadsheet"
_READINGS_HELP = "Parquet table of stored readings"
_TABLE_HELP = "folder of the table to write"
_STORE_HELP = "folder of the reading store"
_VERSIONED_TABLE_HELP = "folder of a table that a job keeps"

# Commands that maintain tables with versioned rows.
_TABLE_KINDS = ("merge-readings", "merge-windows", "status-board")


def add_commands(subparsers: Action) -> None:
    """Register the batch subcommands."""
    add_command(
        subparsers,
        prepare,
        _sheet_options,
        source=_SHEET_HELP,
        output="folder for the readings",
    )
    parser = add_command(
        subparsers, export_slices, _sheet_options, source=_SHEET_HELP, target="folder"
    )
    add_numeric_option(parser, "--slice-rows", SLICE_ROWS, "readings per file")
    parser.add_argument(
        "--prepared", action="store_true", help="the source is output of prepare"
    )

    path_args = {"readings": _READINGS_HELP, "table": _TABLE_HELP}
    parser = add_command(subparsers, backfill_windows, condition_options, **path_args)
    parser.add_argument(
        "--date", action="append", type=date.fromisoformat, help="only this date"
    )
    add_command(
        subparsers,
        backfill_alerts,
        condition_options,
        readings=_READINGS_HELP,
        output="folder",
    )
    add_command(subparsers, quarantine, **path_args)
    add_command(subparsers, merge_readings, _delivery_option, **path_args)
    add_command(
        subparsers, merge_windows, _delivery_option, condition_options, **path_args
    )

    add_command(
        subparsers,
        store_readings,
        _delivery_option,
        readings=_READINGS_HELP,
        store=_STORE_HELP,
    )
    add_command(subparsers, repair_readings, store=_STORE_HELP)
    parser = add_command(
        subparsers, thin_readings, condition_options, store=_STORE_HELP
    )
    add_numeric_option(
        parser, "--full-days", RAW_RETENTION_DAYS, "latest days that are kept in full"
    )
    add_command(
        subparsers,
        export_table,
        _kind_option,
        table=_VERSIONED_TABLE_HELP,
        output="folder to write to",
    )
    add_command(subparsers, compact_table, _kind_option, table=_VERSIONED_TABLE_HELP)

    parser = add_command(
        subparsers, query, _query_option, data_dir="folder of the Parquet tables"
    )
    parser.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Convert the spreadsheet to CSV readings with timestamps and patient IDs, and show a summary."""
    readings_df = sheet_jobs.prepare_sheet(
        spark, args.source, args.output, _build_schedule(args), args.max_rows
    )
    summarise_preparation(readings_df, _build_schedule(args)).show(truncate=False)


def export_slices(spark: SparkSession, args: Namespace) -> None:
    """Write the prepared spreadsheet as numbered feed files."""
    export_args = spark, args.source, args.target, args.slice_rows
    if args.prepared:
        slices_df = sheet_jobs.export_prepared(*export_args)
    else:
        slices_df = sheet_jobs.export_slices(
            *export_args, _build_schedule(args), args.max_rows
        )
    slices_df.orderBy("slice_no").show(truncate=False)


def backfill_windows(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the window table from stored readings, in full or for selected dates."""
    backfill.backfill_windows(
        _read_stored_readings(spark, args), args.table, args.date, build_condition(args)
    )


def backfill_alerts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the CSV alert feed from stored readings."""
    backfill.backfill_alerts(
        _read_stored_readings(spark, args), args.output, build_condition(args)
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid readings to a quarantine table with their rejection reasons."""
    backfill.quarantine_rejects(_read_stored_readings(spark, args), args.table)


def merge_readings(spark: SparkSession, args: Namespace) -> None:
    """Upsert one delivery into a table with one reading per patient and second."""
    merge.merge_readings(_read_stored_readings(spark, args), args.day, args.table)


def merge_windows(spark: SparkSession, args: Namespace) -> None:
    """Merge one delivery into a stored window table."""
    merge.merge_windows(
        _read_stored_readings(spark, args), args.day, args.table, build_condition(args)
    )


def store_readings(spark: SparkSession, args: Namespace) -> None:
    """Add one delivery to the reading store and quarantine invalid rows."""
    ReadingStore(spark, args.store).add(
        _read_stored_readings(spark, args), str(args.day)
    )


def repair_readings(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined readings whose only defect is an alternative timestamp format."""
    ReadingStore(spark, args.store).repair()


def thin_readings(spark: SparkSession, args: Namespace) -> None:
    """Downsample old readings to window aggregates, retaining the raw readings for every alert."""
    ReadingStore(spark, args.store, build_condition(args)).thin(args.full_days)


def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table's current snapshot as plain Parquet for other tools."""
    table = _open_versioned_table(spark, args)
    publish_table(table.read(), args.output, *table.partition_by)


def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small data folders and list the folders it no longer references."""
    table = _open_versioned_table(spark, args)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report, model or replay over a data folder."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        publish_table(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _sheet_options(parser: ArgumentParser) -> None:
    add_numeric_option(
        parser, "--patients", RoundRobinSchedule.patients, "patients that take turns"
    )
    add_numeric_option(
        parser,
        "--step-seconds",
        RoundRobinSchedule.step_seconds,
        "time from one row to the next",
    )
    parser.add_argument(
        "--max-rows", type=int, help="use only the first rows (default: all)"
    )


def _delivery_option(parser: ArgumentParser) -> None:
    parser.add_argument("day", type=date.fromisoformat, help="date of the delivery")


def _kind_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kind",
        choices=_TABLE_KINDS,
        help="the command that keeps it, if one of these",
    )
    condition_options(parser)


def _query_option(parser: ArgumentParser) -> None:
    descriptions = {
        name: inspect.getdoc(query_fn).splitlines()[0]
        for name, query_fn in all_queries().items()
    }
    parser.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of those below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )


def _build_schedule(args: Namespace) -> RoundRobinSchedule:
    return RoundRobinSchedule(step_seconds=args.step_seconds, patients=args.patients)


def _read_stored_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["vital_readings"]).parquet(args.readings)


def _open_versioned_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    if args.kind == "merge-readings":
        return merge.open_readings_table(spark, args.table)
    if args.kind == "merge-windows":
        return merge.open_windows_table(spark, args.table)
    if args.kind == "status-board":
        return open_status_table(spark, args.table, build_condition(args))
    return VersionedTable.stored_at(spark, args.table)
