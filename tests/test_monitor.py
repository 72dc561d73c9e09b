"""Tests for the streaming monitor: restarts, late data, continuous runs and state expiry."""

import logging
import time
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    at,
    delete_last_commit,
    make_reading,
    make_reading_series,
    make_watermark_readings,
    to_sorted_tuples,
    windows_in,
)
from wardpulse.jobs.flag_history import TriggerTime
from wardpulse.jobs.ingest import IngestJob
from wardpulse.jobs.monitor import Monitor, MonitorSettings
from wardpulse.session import FAST_CHECKPOINT_CONF, create_isolated_session
from wardpulse.settings import CATCH_UP, Condition, Pace
from wardpulse.streaming.running import (
    process_available_files,
    await_queries,
    run_until_interrupted,
    running,
)
from wardpulse.streaming.sinks import FileSink

FAST_TRIGGER = Pace(trigger_seconds=0.2)


@pytest.fixture
def monitor(spark, feed, tmp_path):
    def make_monitor(pace=CATCH_UP, layout="direct", **settings):
        settings["bridge_gaps"] = layout == "bridging"
        settings["window_table"] = f"{tmp_path}/windows" if layout == "staged" else None
        paths = feed.path, f"{tmp_path}/alerts", f"{tmp_path}/state"
        return Monitor.of_folder(spark, *paths, MonitorSettings(pace=pace, **settings))

    return make_monitor


def wait_for(predicate, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not predicate():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def test_defaults_are_five_files_every_30_seconds():
    assert MonitorSettings().pace == Pace(trigger_seconds=30, files_per_trigger=5)


def test_alert_csv_has_header_and_formatted_timestamps(monitor, feed, tmp_path):
    feed.drop(make_reading_series("P", [110, 130]) + make_watermark_readings(2))
    monitor().run()
    [text] = [
        text
        for file in tmp_path.glob("alerts/*.csv")
        if ">>>" in (text := file.read_text())
    ]
    assert text.splitlines() == [
        "alert_type,patient_id,window_start,window_end,avg_hr_bpm,reading_count,max_hr_bpm,reason",
        ">>> CLINICAL ALERT <<<,P,2025-02-28 23:58:00,2025-03-01 00:00:00,130.0,1,130,"
        "Avg HR > 100 bpm sustained across 2 consecutive 2-min windows",
    ]


def test_window_closes_exactly_one_minute_after_its_end(monitor, feed):
    monitor = partial(monitor, layout="staged")
    feed.drop([make_reading("P", at(0), 70), make_reading("clock", at(1, 59), 60)])
    monitor().run()
    assert monitor().windows().isEmpty()

    feed.drop([make_reading("P", at(0, 1), 90), make_reading("clock", at(1, 60), 60)])
    monitor().run()
    feed.drop([make_reading("P", at(0, 2), 200), make_reading("too late", at(0), 200)])
    monitor().run()
    assert to_sorted_tuples(monitor().windows(), "patient_id", "avg_heart_rate") == [
        ("P", 80)
    ]


@pytest.mark.parametrize("layout", ["direct", "staged", "bridging"])
def test_restart_does_not_reprocess_files_or_duplicate_alerts(monitor, feed, layout):
    first_file = feed.drop(make_reading_series("P", [120]) + make_watermark_readings(1))
    monitor(layout=layout).run()
    first_file.write_text(f"header\n{at(1)},P,0\n")

    feed.drop(make_reading_series("P", [120], 1) + make_watermark_readings(2))
    for _ in range(2):
        monitor(layout=layout).run()
        assert windows_in(monitor().alerts()) == [("P", 1)]


@pytest.mark.parametrize(
    "settings", [{}, {"layout": "bridging", "forget_after_seconds": 600}]
)
def test_crash_between_write_and_commit_does_not_duplicate_alerts(
    monitor, feed, tmp_path, settings
):
    feed.drop(make_reading_series("P", [120, 120]) + make_watermark_readings(2))
    monitor(**settings).run()
    for commits_dir in tmp_path.glob("state/*/commits"):
        delete_last_commit(commits_dir)

    feed.drop(make_reading_series("P", [120], 2) + make_watermark_readings(3))
    monitor(**settings).run()
    assert windows_in(monitor().alerts()) == [("P", 1), ("P", 2)]


def test_stages_run_independently(monitor, feed):
    staged_monitor = monitor(layout="staged")
    for window in range(3):
        feed.drop(
            make_reading_series("P", [120], window)
            + make_watermark_readings(window + 1)
        )
        await_queries(staged_monitor.start_windows())
    assert staged_monitor.alerts().isEmpty()
    await_queries(staged_monitor.start_alerts())
    assert windows_in(staged_monitor.alerts()) == [("P", 1), ("P", 2)]


def test_respects_max_files_per_trigger(monitor, feed):
    for window in range(7):
        feed.drop(make_watermark_readings(window))
    query = monitor(Pace(trigger_seconds=None)).start_alerts()
    await_queries(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [5, 2, 0]


def test_logs_watermark_and_dropped_late_rows(monitor, feed, caplog):
    feed.drop(make_watermark_readings(2))
    monitor().run()
    feed.drop(make_reading_series("too late", [120]))
    with caplog.at_level(logging.INFO, "wardpulse"):
        monitor().run()
    assert caplog.messages[-1] == (
        "monitor-alerts: trigger 2 took 1 rows; watermark 2025-03-01T00:00:00.000Z, "
        "1 rows in state, 1 dropped as late"
    )


def test_custom_condition_applies_to_alerts(monitor, feed):
    feed.drop([make_reading("P", at(0, 60 * minute), 95) for minute in range(4)])
    condition = Condition(
        threshold=90.5, window_seconds=60, run_windows=3, delay_seconds=0
    )
    monitor(condition=condition).run()
    assert to_sorted_tuples(monitor().alerts(), "window_start", "reason") == [
        (at(1), "Avg HR > 90.5 bpm sustained across 3 consecutive 1-min windows")
    ]
    with pytest.raises(ValueError, match="Use a new one"):
        monitor().run()


@pytest.mark.parametrize(
    "layout, console, kinds",
    [
        ("direct", False, ["alerts"]),
        ("direct", True, ["windows", "alerts", "window_view", "alert_view"]),
        ("bridging", True, ["alerts"]),
    ],
)
def test_live_monitor_runs_until_interrupted(
    monitor, feed, capsys, layout, console, kinds
):
    live_monitor = monitor(FAST_TRIGGER, layout, console=console)
    queries = []
    normal_readings = [
        make_reading_series(f"a calm patient with the long number {n:02}", [70])[0]
        for n in range(40)
    ]

    def start_then_interrupt():
        for query in live_monitor.start():
            queries.append(query)
            yield query
        feed.drop(
            normal_readings
            + make_reading_series("P", [120, 120])
            + make_watermark_readings(2)
        )
        for query in queries:
            wait_for(
                lambda q=query: any(
                    progress.numInputRows for progress in q.recentProgress
                )
            )
            process_available_files(query)
        raise KeyboardInterrupt

    run_until_interrupted(start_then_interrupt())
    assert [query.name for query in queries] == [f"monitor-{kind}" for kind in kinds]
    assert not any(query.isActive for query in queries)
    assert (
        sum(feed.path in query.lastProgress.sources[0].description for query in queries)
        == 1
    )
    assert windows_in(live_monitor.alerts()) == [("P", 1)]

    console_sections = (
        view.split(", trigger")
        for view in capsys.readouterr().out.split("monitor-")[1:]
    )
    views = {
        name: [row for row in text.splitlines() if "|2025" in row]
        for name, text in console_sections
    }
    assert {name: len(rows) for name, rows in views.items()} == (
        {"window_view": 30, "alert_view": 1} if console else {}
    )
    if console:
        assert sum("the long number" in row for row in views["window_view"]) >= 28
        assert views["alert_view"][0].endswith("across 2 consecutive 2-min windows|")


def test_one_failing_stream_stops_the_others(spark, feed, tmp_path):
    feed.drop(make_watermark_readings(0))
    healthy_df = feed.stream(spark)
    failing_df = healthy_df.withColumn(
        "heart_rate", F.raise_error("on purpose").cast("int")
    )
    streams = {"sound": healthy_df, "broken": failing_df}
    queries = [
        FileSink.inside(str(tmp_path), name).start(streams[name], FAST_TRIGGER)
        for name in streams
    ]
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_until_interrupted(queries)
    assert not any(query.isActive for query in queries)


@pytest.mark.parametrize("lifetime, expected", [(600, [("P", 9)]), (0.01, [])])
def test_flag_expires_by_processing_time(monitor, feed, lifetime, expected):
    for window in (0, 9):
        feed.drop(
            make_reading_series("P", [120], window)
            + make_watermark_readings(window + 1)
        )
        monitor(layout="bridging", forget_after_seconds=lifetime).run()
    assert windows_in(monitor().alerts()) == expected


def test_inactive_patient_is_evicted_from_state(monitor, feed):
    live_monitor = monitor(FAST_TRIGGER, "bridging", forget_after_seconds=0.01)
    with running(live_monitor.start()) as (query,):
        for readings, expected_state_rows in [
            (make_reading_series("P", [120]) + make_watermark_readings(1), 1),
            ([], 0),
        ]:
            feed.drop(readings)
            process_available_files(query)
            assert (
                live_monitor.history.last_windows.read().count() == expected_state_rows
            )


@pytest.mark.parametrize(
    "micros, previous", [(600_000_000, at(0)), (600_000_001, None)]
)
def test_flag_ttl_is_inclusive_and_expiry_clears_previous_window(
    monitor, feed, micros, previous
):
    for window, now in [(0, 0), (9, micros)]:
        feed.drop(
            make_reading_series("P", [120], window)
            + make_watermark_readings(window + 1)
        )
        bridging_monitor = monitor(
            layout="bridging",
            forget_after_seconds=600,
            clock=lambda _, t=now: TriggerTime(t, t),
        )
        bridging_monitor.run()
    flagged_df = bridging_monitor.windows().filter("patient_id = 'P'")
    assert to_sorted_tuples(
        flagged_df, "window_start", "prev_window_start", "sustained_alert"
    ) == [
        (at(0), None, False),
        (at(9), previous, bool(previous)),
    ]


def test_files_are_read_once_regardless_of_modification_time(
    spark, monitor, feed, tmp_path
):
    ingest_job = IngestJob(
        spark, feed.path, f"{tmp_path}/landing", f"{tmp_path}/progress", CATCH_UP
    )
    for window, offset_days in enumerate([0, -8, 30, 0]):
        feed.drop(
            make_reading_series("P", [120], window)
            + make_watermark_readings(window + 1),
            offset_days,
        )
        monitor().run()
        ingest_job.run()
    ingested_df = ingest_job.accepted().filter("patient_id = 'P'")
    assert to_sorted_tuples(ingested_df, "file_id") == [(1,), (2,), (3,), (4,)]
    alerts = to_sorted_tuples(monitor().alerts(), "window_start", "reading_count")
    assert alerts == [(at(1), 1), (at(2), 1), (at(3), 1)]


def test_pre_epoch_windows_alert_in_first_trigger(monitor, feed):
    starts = [datetime(1600, 1, 1), datetime(1969, 12, 31, 23, 56)]
    window_starts = [
        start + timedelta(minutes=minutes) for start in starts for minutes in (0, 2)
    ]
    feed.drop(
        [make_reading("P", start, 120) for start in window_starts]
        + make_watermark_readings(0)
    )
    monitor().run()
    assert to_sorted_tuples(monitor().alerts(), "window_start") == [
        (window_starts[1],),
        (window_starts[3],),
    ]


def test_restart_on_rocksdb_with_default_checkpoint_manager(spark, feed, tmp_path):
    manager_key, checksum_key = FAST_CHECKPOINT_CONF
    default_manager = FAST_CHECKPOINT_CONF[manager_key].replace(
        "FileSystemBased", "FileContextBased"
    )
    session = create_isolated_session(
        spark, required={manager_key: default_manager, checksum_key: "true"}
    )
    paths = (f"{tmp_path}/alerts", f"{tmp_path}/state")
    settings = MonitorSettings(pace=CATCH_UP)
    for window in range(2):
        feed.drop(
            make_reading_series("P", [120], window)
            + make_watermark_readings(window + 1)
        )
        restarted_monitor = Monitor.of_folder(session, feed.path, *paths, settings)
        await_queries(query := restarted_monitor.start_alerts())
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert windows_in(restarted_monitor.alerts()) == [("P", 1)]
