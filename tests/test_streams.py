"""Tests for the streaming jobs: output timing, state retention and recovery."""

import logging
from datetime import date, datetime, timezone

import pytest

from tests.builders import (
    at,
    delete_last_commit,
    make_reading,
    count_written_rows,
    make_reading_series,
    stored,
    table,
    make_watermark_readings,
    to_sorted_tuples,
    make_usable_df,
    windows_in,
)
from wardpulse.jobs.clock_guard import start_guarded_alerts
from wardpulse.jobs.flag_history import FlagHistory
from wardpulse.jobs.handover import BatchToStreamCutover
from wardpulse.jobs.ingest import IngestJob
from wardpulse.jobs.late_windows import DeliveryWindows
from wardpulse.jobs.run_alerts import limit_alerts, rule_alerts
from wardpulse.jobs.status_board import StatusBoard
from wardpulse.operators.alerts import ALERT_SCHEMA
from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.operators.rules import load_rules
from wardpulse.operators.sustained import flag_sustained
from wardpulse.operators.windows import measure_columns, aggregate_windows
from wardpulse.plans import monitoring
from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE
from wardpulse.sources.schemas import TABLE_SCHEMAS
from wardpulse.streaming import outputs
from wardpulse.streaming.cooldown import apply_alert_cooldown
from wardpulse.streaming.endings import detect_completed_episodes, detect_idle_entities
from wardpulse.streaming.running import await_queries
from wardpulse.streaming.sinks import FileSink
from wardpulse.streaming.sustained import detect_sustained_alerts_across_gaps
from wardpulse.streaming.windows import aggregate_distinct_windows, closed_windows


class StreamRunner:
    """Test helper that restarts a streaming query for each input file."""

    def __init__(self, rows, feed):
        self.rows, self.feed = rows, feed
        self.sink = FileSink.inside(str(feed.folder.parent), "out")

    def deliver(self, readings):
        self.feed.drop(readings)
        operators = self.sink.catch_up(self.rows).lastProgress.stateOperators
        self.state_rows = sum(operator.numRowsTotal for operator in operators)
        return self.sink.read(self.rows.sparkSession, self.rows.schema)


def process_next_file(job, feed, readings):
    """Write one input file, restart the job to process it, and return all alerts so far."""
    feed.drop(readings)
    await_queries(job.start("runs", f"{feed.folder.parent}/state"))
    return job.alerts()


def crowd(spark, num_patients, window_index):
    """Build one elevated window for each of ``num_patients`` patients."""
    start = at(window_index).replace(tzinfo=timezone.utc).timestamp()
    return aggregate_windows(
        spark.range(num_patients).selectExpr(
            "'P' || id AS patient_id",
            f"timestamp({start}) AS event_time",
            "120 AS heart_rate",
        )
    )


@pytest.fixture
def landing(spark, tmp_path):
    """Provide a function that appends readings to a landing folder and returns a stream over it."""

    def append_and_stream(readings):
        readings_df = stored(spark, readings)
        readings_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        return spark.readStream.schema(readings_df.schema).parquet(f"{tmp_path}/landed")

    return append_and_stream


def test_episode_is_emitted_after_next_window_closes(spark, feed):
    runner = StreamRunner(
        detect_completed_episodes(closed_windows(feed.stream(spark))), feed
    )
    readings = make_reading_series("gone", [120, 140]) + make_reading_series(
        "better", [120, 130, 80]
    )
    assert runner.deliver(readings + make_watermark_readings(2)).isEmpty()
    assert to_sorted_tuples(runner.deliver(make_watermark_readings(3))) == [
        ("better", at(0), at(2), 2, 130, "recovery"),
        ("gone", at(0), at(2), 2, 140, "no_data"),
    ]


def test_idle_patient_is_reported_once_after_five_closed_windows(spark, feed):
    notifications_df = detect_idle_entities(closed_windows(feed.stream(spark)))
    runner = StreamRunner(notifications_df, feed)
    readings = make_reading_series("gone", [120]) + make_reading_series(
        "back", [80, None, None, None, None, 80]
    )
    assert runner.deliver(readings + make_watermark_readings(5)).isEmpty()
    assert to_sorted_tuples(runner.deliver(make_watermark_readings(6))) == [
        ("gone", at(1), 120, True)
    ]
    assert runner.deliver(make_watermark_readings(9)).count() == 1


def test_gap_under_ten_minutes_is_bridged_and_state_is_evicted(spark, feed):
    runner = StreamRunner(
        detect_sustained_alerts_across_gaps(closed_windows(feed.stream(spark))), feed
    )
    runner.deliver(
        make_reading_series("eight", [120])
        + make_reading_series("ten", [120])
        + make_watermark_readings(1)
    )
    alerts_df = runner.deliver(
        make_reading_series("eight", [120], 5)
        + make_reading_series("ten", [120], 6)
        + make_watermark_readings(12)
    )
    assert to_sorted_tuples(alerts_df, "patient_id", "gap_seconds") == [("eight", 480)]
    assert runner.state_rows == 1


def test_single_query_finalizes_each_delivery_before_the_next(
    spark, tmp_path, monkeypatch
):
    original_start = FileSink.start
    started_queries = []

    def spy_start(*args):
        started_queries.append(original_start(*args))
        return started_queries[-1]

    monkeypatch.setattr(FileSink, "start", spy_start)
    late_readings = [make_reading("P", at(0), 0, received_at=at(3))]
    readings = (
        make_reading_series("P", [120, None, None, 120])
        + make_watermark_readings(1)
        + late_readings
        + make_watermark_readings(4)
    )
    stored(spark, readings).write.parquet(f"{tmp_path}/vital_readings.parquet")
    alerts_df = monitoring.stream_idle_reset(spark, str(tmp_path))
    assert to_sorted_tuples(alerts_df, "patient_id", "window_start", "gap_seconds") == [
        ("P", at(3), 240)
    ]
    assert [query.isActive for query in started_queries] == [False]


def test_deduplicates_readings_and_evicts_state_when_window_closes(spark, feed):
    runner = StreamRunner(
        aggregate_distinct_windows(feed.stream(spark)).drop("window"), feed
    )
    runner.deliver(
        [make_reading("P", at(0), 60)] * 3 + [make_reading("P", at(0, 119), 60)]
    )
    windows_df = runner.deliver(
        [make_reading("P", at(0), 60), make_reading("P", at(0), 90)]
        + make_watermark_readings(1)
    )
    assert to_sorted_tuples(windows_df, "reading_count", "avg_heart_rate") == [(3, 70)]
    assert runner.state_rows == 1


def test_distinct_readings_in_a_window_share_one_state_row(spark, feed):
    runner = StreamRunner(
        aggregate_distinct_windows(feed.stream(spark)).drop("window"), feed
    )
    rates = (-(2**31), -1, 0, 70, 2**31 - 1)
    readings = [
        make_reading("P", at(0, second), rate)
        for second in (0, 1, 119)
        for rate in rates
    ]
    runner.deliver(readings)
    assert runner.state_rows == 1
    windows_df = runner.deliver(readings + make_watermark_readings(1))
    assert to_sorted_tuples(windows_df, *measure_columns(HIGH_HEART_RATE)) == [
        (15, 204, max(rates), min(rates))
    ]


def test_rules_with_different_windows_share_one_restartable_stream(spark, feed, caplog):
    rules = [
        (1, "heart_rate", "above", 100.0, 120, 2, True),
        (2, "heart_rate", "below", 200.0, 240, 1, True),
        (3, "pulse", "above", None, 120, 2, True),
    ]
    with caplog.at_level(logging.WARNING, "wardpulse"):
        rule_set = load_rules(table(spark, rules, TABLE_SCHEMAS["monitor_rules"]))
    assert caplog.messages == ["Rule 3 is skipped: unknown_metric,bad_threshold"]

    job = rule_alerts(feed.stream(spark), rule_set, f"{feed.folder.parent}/alerts")
    readings = [make_reading("P", at(0), 120), make_reading("P", at(1, 60), 130)]
    assert process_next_file(job, feed, readings).isEmpty()
    assert to_sorted_tuples(
        process_next_file(job, feed, make_watermark_readings(2))
    ) == [
        (1, "P", at(1), at(2), 130, 1),
        (2, "P", at(0), at(2), 125, 2),
    ]


def test_rule_with_large_run_length_keeps_one_state_row_per_patient(
    spark, feed, tmp_path
):
    rules = [
        (run_length, "heart_rate", "above", 100.0, 120, run_length, True)
        for run_length in (4, 2**31 - 1)
    ]
    rule_set = load_rules(table(spark, rules, TABLE_SCHEMAS["monitor_rules"]))
    job = rule_alerts(feed.stream(spark), rule_set, f"{tmp_path}/alerts")
    process_next_file(
        job,
        feed,
        make_reading_series("P", [120] * 3)
        + make_reading_series("broken", [120] * 3)
        + make_watermark_readings(3),
    )
    readings = make_reading_series("P", [120] * 2, 3) + make_reading_series(
        "broken", [None, 120], 3
    )
    assert windows_in(
        process_next_file(job, feed, readings + make_watermark_readings(5))
    ) == [("P", 3), ("P", 4)]
    assert job.open_runs().count() == 4


def test_cooldown_handles_restarts_and_extreme_clock_skew(spark, feed, tmp_path):
    runner = StreamRunner(outputs.alerts(feed.stream(spark)), feed)
    notification_sink = FileSink.inside(str(tmp_path), "pager")
    notifications_df = apply_alert_cooldown(runner.sink.follow(spark, ALERT_SCHEMA))
    for patient_id, first_window in [
        ("early", -2 * 10**7),
        ("P", 0),
        ("P", 4),
        ("wrong", 10**9),
    ]:
        runner.deliver(
            make_reading_series(patient_id, [120] * 4, first_window)
            + make_watermark_readings(first_window + 4)
        )
        [state_operator] = notification_sink.catch_up(
            notifications_df
        ).lastProgress.stateOperators
    notified_windows = windows_in(
        notification_sink.read(spark, notifications_df.schema), "window_end"
    )
    assert notified_windows == [
        ("P", 2),
        ("P", 7),
        ("early", 2 - 2 * 10**7),
        ("wrong", 10**9 + 2),
    ]
    assert state_operator.numRowsTotal == 1


def test_new_limit_applies_without_reevaluating_past_windows(spark, feed, tmp_path):
    limit_rows = []
    job = limit_alerts(
        feed.stream(spark),
        lambda: table(spark, limit_rows, TABLE_SCHEMAS["patient_limits"]),
        f"{tmp_path}/alerts",
    )
    process_next_file(
        job,
        feed,
        make_reading_series("P", [110, 110])
        + make_reading_series("Q", [90, 90])
        + make_watermark_readings(2),
    )
    limit_rows += [(7, "P", at(2), 80), (8, "Q", at(0), 80)]
    alerts_df = process_next_file(
        job,
        feed,
        make_reading_series("P", [90], 2)
        + make_reading_series("Q", [90], 2)
        + make_watermark_readings(3),
    )
    assert to_sorted_tuples(
        alerts_df, "patient_id", "window_start", "hr_limit", "limit_id"
    ) == [
        ("P", at(1), 100, None),
        ("P", at(2), 80, 7),
    ]


def test_each_window_uses_its_effective_limit_among_10_000_versions(
    spark, feed, tmp_path
):
    limit_rows = [
        (window, "P", at(window), 80 if window % 4 else 95) for window in range(10_000)
    ]
    limits_df = table(spark, limit_rows, TABLE_SCHEMAS["patient_limits"])
    job = limit_alerts(feed.stream(spark), lambda: limits_df, f"{tmp_path}/alerts")
    alerts_df = process_next_file(
        job,
        feed,
        make_reading_series("P", [90] * 10_000) + make_watermark_readings(10_000),
    )
    assert to_sorted_tuples(alerts_df, "limit_id") == [
        (window,) for window in range(10_000) if window % 4 > 1
    ]


def test_pre_epoch_reading_is_not_late_in_first_delivery(spark, feed, tmp_path):
    job = DeliveryWindows(feed.stream(spark), f"{tmp_path}/job")
    readings = [
        make_reading(str(year), datetime(year, 1, 1), 70) for year in (1, 1969, 1970)
    ] + make_watermark_readings(0)
    feed.drop(readings)
    job.process(date(2025, 3, 3), make_usable_df(spark, readings))
    assert to_sorted_tuples(job.windows(), "patient_id") == [
        ("1",),
        ("1969",),
        ("1970",),
    ]
    assert to_sorted_tuples(job.report(), "late_count") == [(0,)]


def test_late_readings_are_counted_individually(spark, feed, tmp_path):
    job = DeliveryWindows(feed.stream(spark), f"{tmp_path}/job")
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    late_readings = [make_reading("P", at(0, second), 200) for second in range(3)]
    for day, readings in [
        (monday, make_reading_series("P", [70]) + make_watermark_readings(1)),
        (tuesday, late_readings + make_watermark_readings(2)),
    ]:
        feed.drop(readings)
        for _ in range(2):
            job.process(day, make_usable_df(spark, readings))

    report = to_sorted_tuples(
        job.report(), "delivery", "reading_count", "late_count", "watermark"
    )
    assert report == [(monday, 2, 0, at(1)), (tuesday, 4, 3, at(2))]
    windows = to_sorted_tuples(
        job.windows(), "closed_by", "patient_id", "avg_heart_rate"
    )
    assert windows == [(monday, "P", 70), (tuesday, "clock", 60)]


def test_future_dated_readings_are_quarantined_without_advancing_watermark(
    spark, landing, tmp_path
):
    alert_sink, quarantine_sink = (
        FileSink.inside(str(tmp_path), name) for name in ("alerts", "quarantine")
    )
    skewed_readings = [
        make_reading(f"{skew}s", at(0, skew), 70, received_at=at(0))
        for skew in (60, 61, 9_000)
    ]
    for delivery in (
        make_reading_series("P", [120]) + skewed_readings,
        make_reading_series("P", [120], 1) + make_watermark_readings(2),
    ):
        readings_df = filter_valid_readings(landing(delivery))
        await_queries(*start_guarded_alerts(readings_df, alert_sink, quarantine_sink))
    assert windows_in(alert_sink.read(spark, ALERT_SCHEMA)) == [("P", 1)]
    assert to_sorted_tuples(quarantine_sink.read(spark, "patient_id string")) == [
        ("61s",),
        ("9000s",),
    ]


@pytest.mark.parametrize("cutover", [at(2), at(1, 1)])
def test_cutover_emits_each_alert_exactly_once(spark, landing, tmp_path, cutover):
    readings = make_reading_series("P", [120] * 4) + make_watermark_readings(4)
    job = BatchToStreamCutover(f"{tmp_path}/feed", cutover.replace(tzinfo=timezone.utc))
    job.backfill(stored(spark, readings))
    await_queries(job.start(landing(readings)))
    assert to_sorted_tuples(job.read(spark), "window_start", "produced_by") == [
        (at(1), "backfill"),
        (at(2), "stream"),
        (at(3), "stream"),
    ]


def test_status_board_is_idempotent_on_micro_batch_replay(spark, feed, tmp_path):
    board = StatusBoard(f"{tmp_path}/board", f"{tmp_path}/state")
    feed.drop(
        make_reading_series("high", [120, 120])
        + make_reading_series("calm", [120, 120])
        + make_watermark_readings(2)
    )
    await_queries(board.start(feed.stream(spark)))
    delete_last_commit(tmp_path / "state" / "commits")

    feed.drop(
        make_reading_series("high", [130], 2)
        + make_reading_series("calm", [80], 2)
        + make_watermark_readings(3)
    )
    await_queries(board.start(feed.stream(spark)))
    assert to_sorted_tuples(board.read(spark)) == [
        ("calm", at(3), 80, 0, 1, at(2)),
        ("clock", at(3), 60, 0, 0, None),
        ("high", at(3), 130, 3, 2, at(3)),
    ]


def test_flag_history_is_idempotent_on_micro_batch_replay(spark, feed, tmp_path):
    history = FlagHistory(feed.stream(spark), str(tmp_path / "history"))
    feed.drop(make_reading_series("P", [120]) + make_watermark_readings(1))
    await_queries(history.start())
    delete_last_commit(tmp_path / "history" / "checkpoint" / "commits")

    feed.drop(make_reading_series("P", [120], 5_000) + make_watermark_readings(5_001))
    await_queries(history.start())
    flagged_df = history.read().filter("patient_id = 'P'")
    assert to_sorted_tuples(flagged_df, "window_start", "sustained_alert") == [
        (at(0), False),
        (at(5_000), True),
    ]


def test_status_board_writes_only_patients_in_micro_batch(spark, tmp_path):
    board = StatusBoard(str(tmp_path), "unused")
    board.apply(flag_sustained(crowd(spark, 200_000, 0)), 0)
    board.apply(flag_sustained(crowd(spark, 20, 1)), 1)
    assert count_written_rows(tmp_path) == 200_020
    counts_df = board.read(spark).groupBy("last_window_end").count()
    assert to_sorted_tuples(counts_df) == [(at(1), 199_980), (at(2), 20)]


def test_flag_history_writes_only_patients_in_micro_batch(spark, feed, tmp_path):
    history = FlagHistory(feed.stream(spark), str(tmp_path))
    columns = ["patient_id", "slot", *measure_columns(HIGH_HEART_RATE)]
    history.apply(crowd(spark, 200_000, 0).select(columns), 0)
    history.apply(crowd(spark, 20, 9).select(columns), 1)
    assert (
        count_written_rows(tmp_path / "last_windows")
        == count_written_rows(tmp_path / "flagged")
        == 200_020
    )
    assert (
        history.read().filter("window_date = '2025-03-01' AND sustained_alert").count()
        == 20
    )


def test_ingest_processes_each_file_once_and_quarantines_malformed_lines(
    spark, feed, tmp_path
):
    def run_ingest():
        job = IngestJob(
            spark, feed.path, f"{tmp_path}/landing", f"{tmp_path}/state", CATCH_UP
        )
        job.run()
        return job

    feed.drop(make_reading_series("P", [70], 9))
    run_ingest()
    # The malformed lines are synthetic test data.
    feed.drop_text(f"header\n{at(0)},P,80\n{at(0)},P,98.0\nrebooting\n")
    job = run_ingest()

    assert to_sorted_tuples(
        job.accepted(), "file_id", "heart_rate", "reading_date"
    ) == [
        (1, 70, date(2025, 3, 1)),
        (2, 80, date(2025, 2, 28)),
    ]
    assert to_sorted_tuples(
        job.quarantined(), "file_id", "malformed_line", "reasons"
    ) == [
        (2, f"{at(0)},P,98.0", "no_heart_rate"),
        (2, "rebooting", "no_patient,no_heart_rate,bad_time"),
    ]
    assert (
        tmp_path / "landing" / "outcome=accepted" / "reading_date=2025-03-01"
    ).is_dir()
