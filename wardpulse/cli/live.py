"""File-streaming commands. They run until interrupted, or with ``--once`` until caught up."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardpulse.cli.options import (
    add_command,
    add_numeric_option,
    build_condition,
    condition_options,
    delay_option,
    build_trigger_config,
    pace_options,
    trigger_options,
)
from wardpulse.jobs.clock_guard import MAX_CLOCK_SKEW_SECONDS, start_guarded_alerts
from wardpulse.jobs.flag_history import FlagHistory
from wardpulse.jobs.handover import BatchToStreamCutover
from wardpulse.jobs.ingest import IngestJob
from wardpulse.jobs.monitor import Monitor, MonitorSettings
from wardpulse.jobs.run_alerts import limit_alerts, rule_alerts
from wardpulse.jobs.status_board import StatusBoard
from wardpulse.operators.alerts import ALERT_SCHEMA
from wardpulse.operators.cleaning import (
    filter_timestamped_readings,
    filter_valid_readings,
)
from wardpulse.operators.cooldown import COOLDOWN_SECONDS
from wardpulse.operators.rules import load_rules
from wardpulse.settings import IDLE_SECONDS
from wardpulse.sources.csv_folder import stream_csv
from wardpulse.sources.feed import stream_feed
from wardpulse.sources.schemas import TABLE_SCHEMAS
from wardpulse.sources.tables import read_readings_stream
from wardpulse.streaming import outputs
from wardpulse.streaming.cooldown import apply_alert_cooldown
from wardpulse.streaming.running import (
    ensure_checkpoint_compatible,
    run_until_interrupted,
)
from wardpulse.streaming.sinks import FileSink

_FEED_HELP = "folder of CSV files to watch"
_LANDING_HELP = "folder in which stored readings land as Parquet files"
_CHECKPOINT_HELP = "folder for the job's progress and state"
_FOLDER_HELP = "folder for the job's outputs and checkpoints"

_OUTPUTS = {
    "windows": outputs.window_view,
    "distinct-windows": outputs.distinct_window_view,
    "episodes": outputs.episodes,
    "silences": outputs.silences,
    "census": outputs.census,
    "fall-escalations": outputs.fall_escalations,
    "pause-tolerant-alerts": outputs.pause_tolerant_alerts,
}


def add_commands(subparsers: Action) -> None:
    """Register the streaming subcommands."""
    common_options = (condition_options, pace_options)
    sink_args = {"output": "folder to write to", "checkpoint": _CHECKPOINT_HELP}
    path_args = {"feed": _FEED_HELP, **sink_args}

    parser = add_command(subparsers, monitor, *common_options, **path_args)
    parser.add_argument(
        "--console", action="store_true", help="also print windows and alerts"
    )
    parser.add_argument(
        "--window-table", help="folder for closed windows (default: in checkpoint)"
    )
    parser.add_argument(
        "--bridge-gaps", action="store_true", help="let gaps not break a run"
    )
    add_numeric_option(
        parser,
        "--forget-after-seconds",
        IDLE_SECONDS,
        "silence that ends a run; 0: never",
    )

    add_command(subparsers, ingest, pace_options, **path_args)
    add_command(subparsers, watch, _output_option, *common_options, **path_args)
    add_command(
        subparsers,
        watch_rules,
        delay_option,
        pace_options,
        rules="Parquet table",
        **path_args,
    )
    add_command(
        subparsers, watch_limits, *common_options, limits="Parquet table", **path_args
    )
    add_command(subparsers, status_board, *common_options, **path_args)
    add_command(
        subparsers, flag_history, *common_options, feed=_FEED_HELP, folder=_FOLDER_HELP
    )

    parser = add_command(
        subparsers, notify, trigger_options, alerts="a monitor's output", **sink_args
    )
    add_numeric_option(
        parser, "--cooldown-seconds", COOLDOWN_SECONDS, "least time between two notices"
    )
    parser = add_command(
        subparsers,
        guard_clocks,
        *common_options,
        readings=_LANDING_HELP,
        folder=_FOLDER_HELP,
    )
    add_numeric_option(
        parser,
        "--lead-seconds",
        MAX_CLOCK_SKEW_SECONDS,
        "how far a clock may run ahead",
    )
    parser = add_command(
        subparsers,
        hand_over,
        *common_options,
        readings=_LANDING_HELP,
        folder=_FOLDER_HELP,
    )
    parser.add_argument(
        "cutover",
        type=_parse_timestamp,
        help="when the stream takes over; UTC unless stated",
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream a folder of CSV readings and append sustained alerts to a CSV folder."""
    settings = MonitorSettings(
        condition=build_condition(args),
        pace=build_trigger_config(args),
        bridge_gaps=args.bridge_gaps,
        forget_after_seconds=args.forget_after_seconds if args.bridge_gaps else None,
        console=args.console,
        window_table=args.window_table,
    )
    Monitor.of_folder(spark, args.feed, args.output, args.checkpoint, settings).run()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of CSV readings into a table and quarantine invalid lines."""
    IngestJob(
        spark, args.feed, args.output, args.checkpoint, build_trigger_config(args)
    ).run()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append windows, episodes, inactivity notifications or another output to a Parquet table."""
    ensure_checkpoint_compatible(
        spark, args.checkpoint, args.kind, build_condition(args)
    )
    _run_append_stream(
        _OUTPUTS[args.kind](_stream_feed_readings(spark, args), build_condition(args)),
        args.kind,
        args,
    )


def watch_rules(spark: SparkSession, args: Namespace) -> None:
    """Evaluate all vitals against a rules table and append the alerts to a Parquet table."""
    rule_set = load_rules(
        spark.read.schema(TABLE_SCHEMAS["monitor_rules"]).parquet(args.rules)
    )
    ensure_checkpoint_compatible(
        spark, args.checkpoint, "-".join(["rules", *rule_set.vitals])
    )
    readings_df = filter_timestamped_readings(
        stream_feed(spark, args.feed, build_trigger_config(args)), "timestamp"
    )
    job = rule_alerts(readings_df, rule_set, args.output, args.delay_seconds)
    run_until_interrupted(
        [job.start("rule-alerts", args.checkpoint, build_trigger_config(args))]
    )


def watch_limits(spark: SparkSession, args: Namespace) -> None:
    """Evaluate heart rates against per-patient limits, which staff may add while the job runs."""
    ensure_checkpoint_compatible(
        spark, args.checkpoint, "limits", build_condition(args)
    )
    schema = f"{TABLE_SCHEMAS['patient_limits']}, entered_at timestamp_ntz"
    job = limit_alerts(
        _stream_feed_readings(spark, args),
        lambda: spark.read.schema(schema).parquet(args.limits),
        args.output,
        build_condition(args),
    )
    run_until_interrupted(
        [job.start("limit-alerts", args.checkpoint, build_trigger_config(args))]
    )


def notify(spark: SparkSession, args: Namespace) -> None:
    """Stream alerts and append at most one notification per patient per cooldown to a table."""
    alerts_df = stream_csv(spark, args.alerts, ALERT_SCHEMA)
    _run_append_stream(
        apply_alert_cooldown(alerts_df, args.cooldown_seconds), "notices", args
    )


def status_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table with the latest status of each patient."""
    ensure_checkpoint_compatible(
        spark, args.checkpoint, "status", build_condition(args)
    )
    board = StatusBoard(args.output, args.checkpoint, build_condition(args))
    run_until_interrupted(
        [board.start(_stream_feed_readings(spark, args), build_trigger_config(args))]
    )


def flag_history(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of windows flagged using each patient's previous window, across any gap."""
    ensure_checkpoint_compatible(spark, args.folder, "flags", build_condition(args))
    history = FlagHistory(
        _stream_feed_readings(spark, args), args.folder, build_condition(args)
    )
    run_until_interrupted([history.start(build_trigger_config(args))])


def guard_clocks(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts from readings in the landing folder and quarantine future-dated readings."""
    ensure_checkpoint_compatible(spark, args.folder, "guard", build_condition(args))
    readings_df = filter_valid_readings(
        read_readings_stream(spark, args.readings, build_trigger_config(args))
    )
    sinks = FileSink.inside(args.folder, "alerts", "csv"), FileSink.inside(
        args.folder, "quarantine"
    )
    run_until_interrupted(
        start_guarded_alerts(
            readings_df,
            *sinks,
            build_condition(args),
            build_trigger_config(args),
            args.lead_seconds,
        )
    )


def hand_over(spark: SparkSession, args: Namespace) -> None:
    """Backfill alerts up to a cutover time, then stream from there, e.g. after a settings change."""
    ensure_checkpoint_compatible(
        spark,
        args.folder,
        f"from-{args.cutover.timestamp():.0f}",
        build_condition(args),
    )
    job = BatchToStreamCutover(args.folder, args.cutover, build_condition(args))
    if not job.is_backfilled(spark):
        job.backfill(
            spark.read.schema(TABLE_SCHEMAS["vital_readings"]).parquet(args.readings)
        )
    readings_df = read_readings_stream(spark, args.readings, build_trigger_config(args))
    run_until_interrupted([job.start(readings_df, build_trigger_config(args))])


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=_OUTPUTS, help="what to write")


def _stream_feed_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_valid_readings(
        stream_feed(spark, args.feed, build_trigger_config(args)), "timestamp"
    )


def _run_append_stream(df: DataFrame, query_name: str, args: Namespace) -> None:
    run_until_interrupted(
        [
            FileSink(query_name, args.output, args.checkpoint).start(
                df, build_trigger_config(args)
            )
        ]
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
