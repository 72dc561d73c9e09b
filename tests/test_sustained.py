"""Tests for the alert rule on hand-computed cases, in batch and across micro-batch boundaries."""

import random

import pytest

from tests.builders import (
    at,
    make_reading,
    make_reading_series,
    make_watermark_readings,
    to_sorted_tuples,
    make_usable_df,
    windows_in,
)
from wardpulse.jobs.flag_history import FlagHistory
from wardpulse.jobs.monitor import Monitor, MonitorSettings
from wardpulse.operators.alerts import format_alert_feed
from wardpulse.operators.sustained import (
    flag_gap_tolerant,
    flag_sustained,
    find_sustained_windows,
)
from wardpulse.operators.windows import aggregate_windows
from wardpulse.settings import Condition, Pace
from wardpulse.streaming.running import await_queries

CASES = {
    "pair": [110, 130],
    "spike": [90, 150, 90],
    "tie": [100, 101],
    "gap": [101, None, 101, 200],
    "reset": [120, 90, 120, 120],
    "long": [120, 120, 120],
    "first": [150],
    "recovered_in_between": [120, 90, None, 120],
}
READINGS = [
    reading
    for patient_id, rates in CASES.items()
    for reading in make_reading_series(patient_id, rates)
]
STRICT_ALERTS = [("gap", 3), ("long", 1), ("long", 2), ("pair", 1), ("reset", 3)]
GAP_TOLERANT_ALERTS = [("gap", 2), *STRICT_ALERTS]

ONE_FILE_PER_TRIGGER = Pace(trigger_seconds=None, files_per_trigger=1)


def test_strict_rule(spark):
    windows_df = aggregate_windows(make_usable_df(spark, READINGS))
    assert windows_in(find_sustained_windows(windows_df)) == STRICT_ALERTS
    assert (
        windows_in(flag_sustained(windows_df).filter("sustained_alert"))
        == STRICT_ALERTS
    )


def test_gap_tolerant_rule_has_unbounded_lookback(spark):
    readings_years_apart = make_reading_series(
        "returning", [120], -900_000
    ) + make_reading_series("returning", [120])
    flagged_df = flag_gap_tolerant(
        aggregate_windows(make_usable_df(spark, READINGS + readings_years_apart))
    )
    assert windows_in(flagged_df.filter("sustained_alert")) == [
        *GAP_TOLERANT_ALERTS,
        ("returning", 0),
    ]


@pytest.mark.parametrize("run_windows, alerts", [(1, 16), (3, 1), (4, 0)])
def test_custom_run_lengths(spark, run_windows, alerts):
    windows_df = aggregate_windows(make_usable_df(spark, READINGS))
    assert (
        find_sustained_windows(windows_df, Condition(run_windows=run_windows)).count()
        == alerts
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    boundary_readings = [
        make_reading("P", at(0), 60),
        make_reading("P", at(0, 119), 80),
        make_reading("P", at(1), 200),
    ]
    windows_df = aggregate_windows(make_usable_df(spark, boundary_readings))
    assert to_sorted_tuples(
        windows_df, "window_start", "window_end", "avg_heart_rate", "reading_count"
    ) == [
        (at(0), at(1), 70, 2),
        (at(1), at(2), 200, 1),
    ]


def test_mean_is_compared_unrounded_and_rounded_once_for_the_feed(spark):
    just_above_threshold = [make_reading("P", at(0), 101)] + [
        make_reading("P", at(0), 100)
    ] * 999
    mean_112_449 = [make_reading("P", at(1), 113)] * 449 + [
        make_reading("P", at(1), 112)
    ] * 551
    alerts_df = find_sustained_windows(
        aggregate_windows(make_usable_df(spark, just_above_threshold + mean_112_449))
    )
    reason = "Avg HR > 100 bpm sustained across 2 consecutive 2-min windows"
    assert to_sorted_tuples(format_alert_feed(alerts_df)) == [
        (">>> CLINICAL ALERT <<<", "P", at(1), at(2), 112.4, 1000, 113, reason)
    ]


def write_case_files(feed, windows_per_file):
    for first_window in range(0, 4, windows_per_file):
        file_readings = [
            r
            for r in READINGS
            if at(first_window)
            <= r["received_at"]
            < at(first_window + windows_per_file)
        ]
        feed.drop(random.Random(first_window).sample(file_readings, len(file_readings)))
    feed.drop(make_watermark_readings(4))


@pytest.mark.parametrize("windows_per_file", [1, 4])
@pytest.mark.parametrize(
    "bridge_gaps, expected", [(False, STRICT_ALERTS), (True, GAP_TOLERANT_ALERTS)]
)
def test_alerts_do_not_depend_on_micro_batch_boundaries(
    spark, feed, tmp_path, windows_per_file, bridge_gaps, expected
):
    write_case_files(feed, windows_per_file)
    settings = MonitorSettings(pace=ONE_FILE_PER_TRIGGER, bridge_gaps=bridge_gaps)
    monitor = Monitor.of_folder(
        spark, feed.path, f"{tmp_path}/out", f"{tmp_path}/state", settings
    )
    monitor.run()
    assert windows_in(monitor.alerts()) == expected


def test_flag_history_preserves_flags_across_micro_batches(spark, feed, tmp_path):
    write_case_files(feed, windows_per_file=1)
    history = FlagHistory(
        feed.stream(spark, ONE_FILE_PER_TRIGGER), f"{tmp_path}/history"
    )
    await_queries(history.start(ONE_FILE_PER_TRIGGER))
    assert history.read().count() == len(READINGS)
    assert windows_in(history.read().filter("sustained_alert")) == GAP_TOLERANT_ALERTS
