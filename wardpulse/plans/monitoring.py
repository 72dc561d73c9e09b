"""Run the streaming monitor and its variants until all stored input is processed."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import HOUR_SECONDS, utc_date
from wardpulse.jobs.clock_guard import start_guarded_alerts
from wardpulse.jobs.feed_replay import FeedReplay
from wardpulse.jobs.flag_history import FlagHistory, TriggerTime, wall_clock
from wardpulse.jobs.handover import BatchToStreamCutover
from wardpulse.jobs.late_windows import DeliveryWindows
from wardpulse.jobs.monitor import Monitor, MonitorSettings
from wardpulse.jobs.run_alerts import limit_alerts, rule_alerts
from wardpulse.jobs.status_board import StatusBoard
from wardpulse.operators.alerts import ALERT_SCHEMA
from wardpulse.operators.cleaning import (
    filter_timestamped_readings,
    filter_valid_measurements,
    filter_valid_readings,
)
from wardpulse.operators.rules import load_rules
from wardpulse.operators.sustained import FLAG_COLUMNS
from wardpulse.operators.windows import window_columns
from wardpulse.plans.inputs import (
    MONITORED_COLUMNS,
    WINDOW_KEY,
    stage_daily_deliveries,
    load_raw_readings,
)
from wardpulse.settings import CATCH_UP, IDLE_SECONDS, TOLERANCE, Condition, Pace
from wardpulse.sources.deliveries import Deliveries, stage_deliveries
from wardpulse.sources.feed import restore_feed
from wardpulse.sources.scratch import new_work_dir
from wardpulse.sources.tables import read_table, read_table_stream
from wardpulse.streaming import outputs
from wardpulse.streaming.cooldown import apply_alert_cooldown
from wardpulse.streaming.running import process_available_files, await_queries, running
from wardpulse.streaming.sinks import FileSink
from wardpulse.streaming.sustained import detect_sustained_alerts
from wardpulse.streaming.windows import closed_windows

CUTOVER = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Keep the trigger interval short so that replay micro-batches run back to back.
REPLAY_TRIGGER_SECONDS = 0.1

HIGH_HALF_HOUR_VALUE = Condition(
    entity="event_type",
    metric="value",
    threshold=50,
    window_seconds=HOUR_SECONDS // 2,
    delay_seconds=HOUR_SECONDS,
    tolerance=TOLERANCE,
)


def monitor_alerts_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream archived feed files and append sustained alerts to a CSV sink."""
    work = new_work_dir(spark, "monitor")
    restore_feed(read_table(spark, data_dir, "feed_files"), f"{work}/feed")
    monitor = build_folder_monitor(spark, f"{work}/feed", work)
    monitor.run()
    return monitor.alerts()


def monitor_wall_clock_expiry(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float = REPLAY_TRIGGER_SECONDS,
    files_per_trigger: int | None = None,
    forget_after_seconds: float = IDLE_SECONDS,
) -> DataFrame:
    """Return flagged windows, expiring idle state by processing time (10 minutes by default).

    In production the monitor reads five files every 30 seconds. At that rate a replay would take
    as long as the original recording, so by default the same job runs faster; see ``FeedReplay``.
    Which flags expire depends on how long the replay takes.
    """
    replay_args = trigger_seconds, files_per_trigger, forget_after_seconds
    return _run_live_monitor(spark, data_dir, *replay_args, by_wall_clock=True).drop(
        "prev_window_start"
    )


def monitor_live_flags(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float = REPLAY_TRIGGER_SECONDS,
    files_per_trigger: int | None = None,
    forget_after_seconds: float = IDLE_SECONDS,
) -> DataFrame:
    """Run the full live monitor with console output, expiring flags by archived arrival time."""
    replay_args = trigger_seconds, files_per_trigger, forget_after_seconds
    return _run_live_monitor(spark, data_dir, *replay_args, console=True)


def monitor_window_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings into a table of closed 2-minute windows."""
    windows = outputs.window_view(_stream_valid_readings(spark, data_dir))
    return _run(windows, new_work_dir(spark, "view"), "windows")


def monitor_flagged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream closed windows, flagging each against the patient's most recent prior window."""
    work = new_work_dir(spark, "flags")
    history = FlagHistory(
        _stream_valid_readings(spark, data_dir), work, name=posixpath.basename(work)
    )
    await_queries(history.start())
    return _select_flag_columns(history.read())


def monitor_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV alerts from a monitor restarted from its checkpoint between deliveries."""
    work = new_work_dir(spark, "restart")
    deliveries = stage_daily_deliveries(spark, data_dir, work)
    readings = filter_valid_readings(deliveries.stream())
    monitor = Monitor(
        readings, f"{work}/alerts", f"{work}/state", _build_settings(work)
    )
    for _ in deliveries.release():
        monitor.run()
    return monitor.alerts().drop("alert_type", "reason")


def stream_two_stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monitor's flagged windows and resulting alerts into daily totals."""
    work = new_work_dir(spark, "stages")
    settings = _build_settings(work, window_table=f"{work}/windows")
    monitor = Monitor(
        _stream_valid_readings(spark, data_dir),
        f"{work}/alerts",
        f"{work}/state",
        settings,
    )
    monitor.run()
    daily_window_counts = (
        monitor.windows()
        .groupBy("window_date")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if("this_elevated").alias("elevated_count"),
            F.sum("reading_count").alias("reading_count"),
        )
    )
    daily_alert_counts = (
        monitor.alerts()
        .groupBy(utc_date("window_start").alias("window_date"))
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("patient_id").alias("alerted_patients"),
        )
    )
    return daily_window_counts.join(daily_alert_counts, "window_date", "left").fillna(0)


def stream_late_drop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close windows after each daily delivery, dropping and reporting late readings."""
    work = new_work_dir(spark, "late")
    deliveries = stage_daily_deliveries(spark, data_dir, work)
    job = DeliveryWindows(filter_valid_readings(deliveries.stream()), work)
    for day in deliveries.release():
        job.process(day, filter_valid_readings(deliveries.read(day)))
    return job.windows()


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings and return the closed window aggregates."""
    return _replay_deliveries(spark, data_dir, outputs.distinct_window_view)


def stream_idle_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts across short gaps, resetting state after 10 idle minutes in event time."""
    return _replay_deliveries(spark, data_dir, outputs.pause_tolerant_alerts)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one record per high-heart-rate episode as soon as its end is confirmed."""
    return _replay_deliveries(spark, data_dir, outputs.episodes)


def stream_silence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification when a patient's device sends no readings for 10 minutes."""
    return _replay_deliveries(spark, data_dir, outputs.silences)


def stream_ward_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit counts of monitored, elevated and alerting patients as each window closes."""
    return _replay_deliveries(spark, data_dir, outputs.census)


def stream_cooldown_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts in a downstream query to one notification per patient every 10 minutes."""
    work = new_work_dir(spark, "notices")
    deliveries = stage_daily_deliveries(spark, data_dir, work)
    alert_sink = FileSink.inside(work, "alerts")
    notice_sink = FileSink.inside(work, "notices")
    alerts = outputs.alerts(filter_valid_readings(deliveries.stream()))
    notices = apply_alert_cooldown(alert_sink.follow(spark, ALERT_SCHEMA))
    for _ in deliveries.release():
        alert_sink.catch_up(alerts)
        notice_sink.catch_up(notices)
    return notice_sink.read(spark, notices.schema)


def stream_patient_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts using the per-patient limit in effect at each window's start."""
    work = new_work_dir(spark, "limits")
    limits = read_table(spark, data_dir, "patient_limits")
    return _run_limit_alert_stream(
        stage_daily_deliveries(spark, data_dir, work), lambda: limits
    )


def stream_limit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts, applying daily limit updates from staff without restarting the query."""
    work = new_work_dir(spark, "updates")
    updates = read_table(spark, data_dir, "limit_updates")
    limit_deliveries = stage_deliveries(
        updates, f"{work}/limits", updates.columns, "entered_at"
    )
    alerts = _run_limit_alert_stream(
        stage_daily_deliveries(spark, data_dir, work),
        lambda: limit_deliveries.read().withColumnRenamed("update_id", "limit_id"),
        limit_deliveries,
    )
    return alerts.withColumnRenamed("limit_id", "update_id")


def stream_fall_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit windows with a detected fall in the 10 minutes after a heart-rate alert."""
    columns = (*MONITORED_COLUMNS, "fall_detection")
    return _replay_deliveries(
        spark, data_dir, outputs.fall_escalations, columns=columns
    )


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts while quarantining future-dated readings."""
    work = new_work_dir(spark, "guard")
    deliveries = stage_daily_deliveries(
        spark, data_dir, work, load_raw_readings(spark, data_dir).columns
    )
    readings = filter_valid_readings(deliveries.stream())
    alert_sink = FileSink.inside(work, "alerts")
    quarantine_sink = FileSink.inside(work, "quarantine")
    for _ in deliveries.release():
        await_queries(*start_guarded_alerts(readings, alert_sink, quarantine_sink))
    return alert_sink.read(spark, ALERT_SCHEMA).drop("alert_type", "reason")


def stream_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest window, elevated streak and alerts after all deliveries."""
    work = new_work_dir(spark, "status")
    deliveries = stage_daily_deliveries(spark, data_dir, work)
    readings = filter_valid_readings(deliveries.stream())
    board = StatusBoard(
        f"{work}/board", f"{work}/checkpoint", name=posixpath.basename(work)
    )
    for _ in deliveries.release():
        await_queries(board.start(readings))
    return board.read(spark)


def stream_backfill_handover(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Combine alerts from a batch backfill up to the cutover and a new stream after it."""
    job = BatchToStreamCutover(new_work_dir(spark, "handover"), cutover)
    job.backfill(load_raw_readings(spark, data_dir))
    await_queries(job.start(read_table_stream(spark, data_dir, "vital_readings")))
    return job.read(spark)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule table against all vitals in a single streaming query."""
    rules = load_rules(read_table(spark, data_dir, "monitor_rules"))
    readings = filter_timestamped_readings(
        read_table_stream(spark, data_dir, "vital_readings")
    )
    work = new_work_dir(spark, "rules")
    job = rule_alerts(readings, rules, f"{work}/alerts")
    await_queries(job.start(posixpath.basename(work), f"{work}/checkpoint"))
    return job.alerts()


def stream_events_sustained(
    spark: SparkSession, data_dir: str, condition: Condition = HIGH_HALF_HOUR_VALUE
) -> DataFrame:
    """Stream ``events``, alerting by default on two consecutive 30-minute means above 50."""
    events = filter_valid_measurements(
        read_table_stream(spark, data_dir, "events"), "ts", condition
    )
    alerts = detect_sustained_alerts(closed_windows(events, condition), condition)
    output_df = alerts.select(*window_columns(condition)).drop(condition.column("min"))
    return _run(output_df, new_work_dir(spark, "events"), "alerts")


def build_folder_monitor(
    spark: SparkSession, feed: str, work: str, **settings
) -> Monitor:
    """Build a monitor that processes the available files in ``feed`` and writes under ``work``."""
    output_dir = f"{work}/alerts"
    checkpoint_dir = f"{work}/state"
    return Monitor.of_folder(
        spark, feed, output_dir, checkpoint_dir, _build_settings(work, **settings)
    )


def _build_settings(work: str, **settings) -> MonitorSettings:
    return MonitorSettings(pace=CATCH_UP, name=posixpath.basename(work), **settings)


def _run_live_monitor(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float,
    files_per_trigger: int | None,
    forget_after_seconds: float,
    *,
    by_wall_clock: bool = False,
    console: bool = False,
) -> DataFrame:
    """Replay all archived files through a single monitor query with gap bridging enabled."""
    if forget_after_seconds <= 0:
        raise ValueError("forget_after_seconds must be positive")
    work = new_work_dir(spark, "live")
    replay = FeedReplay(
        read_table(spark, data_dir, "feed_files"), work, files_per_trigger
    )

    def advance_clock(trigger_no: int) -> TriggerTime:
        replay_time = replay.advance(trigger_no)
        return wall_clock(trigger_no) if by_wall_clock else replay_time

    settings = MonitorSettings(
        pace=Pace(trigger_seconds, replay.files_per_trigger),
        bridge_gaps=True,
        forget_after_seconds=forget_after_seconds,
        clock=advance_clock,
        console=console,
        name=posixpath.basename(work),
    )
    monitor = Monitor.of_folder(
        spark,
        replay.inbox,
        f"{work}/alerts",
        f"{work}/state",
        settings,
        decompress=False,
    )
    with running(monitor.start()) as (query,):
        process_available_files(query)
    return _select_flag_columns(monitor.windows(), "prev_window_start")


def _select_flag_columns(flagged_windows: DataFrame, *extra_columns: str) -> DataFrame:
    rounded_avg = F.bround("avg_heart_rate", 2).alias("avg_heart_rate")
    metric_columns = rounded_avg, "reading_count", "max_heart_rate"
    return flagged_windows.select(
        *WINDOW_KEY, *metric_columns, *FLAG_COLUMNS, *extra_columns
    )


def _run_limit_alert_stream(
    readings: Deliveries, load_limits: Callable[[], DataFrame], *side_inputs: Deliveries
) -> DataFrame:
    """Run one limit-alert query, delivering each day's side inputs before its readings."""
    work = readings.folder
    sources = (*side_inputs, readings)
    job = limit_alerts(
        filter_valid_readings(readings.stream()), load_limits, f"{work}/alerts"
    )
    pace = Pace(REPLAY_TRIGGER_SECONDS, files_per_trigger=None)
    with running([job.start(posixpath.basename(work), f"{work}/checkpoint", pace)]) as (
        query,
    ):
        for day in sorted({day for source in sources for day in source.days()}):
            for source in sources:
                source.deliver(day)
            process_available_files(query)
    return job.alerts()


def _stream_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(read_table_stream(spark, data_dir, "vital_readings"))


def _run(rows: DataFrame, work: str, name: str) -> DataFrame:
    """Stream all available input to a file sink and read back the output."""
    sink = FileSink.inside(work, name)
    sink.catch_up(rows)
    return sink.read(rows.sparkSession, rows.schema)


def _replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Stream valid readings through ``transform``, finishing each delivery before the next.

    The query stays active between deliveries because a restart would replay earlier state changes.
    """
    work = new_work_dir(spark, "replay")
    deliveries = stage_daily_deliveries(spark, data_dir, work, columns)
    output_df = transform(filter_valid_readings(deliveries.stream()))
    sink = FileSink.inside(work, "output")
    pace = Pace(REPLAY_TRIGGER_SECONDS, files_per_trigger=None)
    with running([sink.start(output_df, pace)]) as (query,):
        for _ in deliveries.release():
            process_available_files(query)
    return sink.read(spark, output_df.schema)
