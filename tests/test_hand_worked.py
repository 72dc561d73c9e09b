"""Compare queries with hand-calculated results at the boundary conditions of each rule."""

from datetime import date, timedelta

import pytest

from tests import awkward_tables
from tests.builders import (
    at,
    make_reading,
    make_reading_series,
    make_watermark_readings,
    to_sorted_tuples,
)
from wardpulse.plans.catalog import all_queries
from wardpulse.sources.schemas import FEED_HEADER, TABLE_SCHEMAS, parse_column_names

FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 1)
MIDNIGHT, NAN = at(2), float("nan")


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named query on the given readings and other tables."""

    def run_query(name, readings=(), **tables):
        columns = parse_column_names(TABLE_SCHEMAS["vital_readings"])
        records = (
            {"arrival_id": index, **fields} for index, fields in enumerate(readings)
        )
        tables["vital_readings"] = [tuple(map(row.get, columns)) for row in records]
        return to_sorted_tuples(
            all_queries()[name](spark, awkward_tables.write(tmp_path, tables))
        )

    return run_query


def window(patient, window_no, *rates, **fields):
    return [
        make_reading(patient, at(window_no, 10 * n), rate, **fields)
        for n, rate in enumerate(rates)
    ]


def events(step, **values_by_type):
    """Build one event per step from midnight for each event type, with one user per type."""
    return [
        (0, MIDNIGHT + n * step, user_id, event_type, value)
        for user_id, (event_type, values) in enumerate(values_by_type.items())
        for n, value in enumerate(values)
    ]


def make_late_arrival_readings():
    """Build readings with three late arrivals for window 0.

    The window closes in the trigger that ends 90 seconds into window 1.
    """
    rates = {"A": 60, "B": 120, "C": 110}
    late = [
        make_reading(patient, at(0, 5), rate, received_at=at(1, 90))
        for patient, rate in rates.items()
    ]
    just_in_time = make_reading("D", at(0), 70, received_at=at(1, 89.9))
    on_time = (
        make_reading_series("A", [120, 120])
        + make_reading_series("B", [120], 1)
        + make_reading_series("C", [120, 120])
    )
    return [
        *late,
        just_in_time,
        *on_time,
        *make_watermark_readings(1),
        *make_watermark_readings(2),
    ]


def test_rule_requires_consecutive_breaches_beyond_tolerance(result):
    means = {"tie": [38 + 1e-10] * 2, "above": [38 + 1e-8, 39], "gap": [39, NAN, 39]}
    readings = [
        make_reading(patient, at(n), None, temperature=t)
        for patient in means
        for n, t in enumerate(means[patient])
    ]
    rules = [(1, "temperature", "above", 38, 120, 2, True)]
    alerts = result("rule_alerts", readings, monitor_rules=rules)
    assert alerts == [(1, "above", at(1), at(2), 39, 1)]


def test_tied_labels_are_negative_and_an_unlabelled_window_can_precede_an_alert(result):
    readings = window("P", 0, 120) + window("P", 1, 120, heart_rate_alert=" HIGH ")
    readings += window("P", 2, 101, heart_rate_alert="High")
    readings += window("P", 2, 99, heart_rate_alert="Normal")
    assert result("alert_label_scores", readings) == [
        ("any_reading", 1, 1, 0, 0, 0.5, 1),
        ("sustained", 1, 0, 0, 1, 1, 1),
        ("window_mean", 1, 0, 0, 1, 1, 1),
    ]


def test_onset_profile_looks_back_ten_minutes_and_excludes_sensor_faults(result):
    readings = (
        make_reading_series("P", [50, 60], -6)
        + make_reading_series("P", [110, 120])
        + make_reading_series("lone", [130])
    )
    readings += window("Q", 0, 130, 300) + window("Q", 1, 140)
    profile = [row[:3] for row in result("episode_onset_profile", readings)]
    assert profile == [(-600, 1, 60), (0, 2, 120), (120, 2, 130)]


def test_midnight_splits_longest_run_but_not_an_alert(result):
    assert result(
        "patient_daily_burden", make_reading_series("P", [110, 120, 105, 100])
    ) == [
        ("P", FEBRUARY, 4, 4, 1, 4, 60),
        ("P", MARCH, 4, 2, 1, 2, 10),
    ]


def test_top_ten_ranks_by_count_then_peak_then_code_point(result):
    readings = [
        row
        for patient in "abcdefghZ"
        for row in make_reading_series(patient, [200, 110])
    ]
    readings += make_reading_series("peak", [110, 111]) + make_reading_series(
        "most", [101] * 3, -1
    )
    ranked = [row[1:3] for row in result("top_alerting_patients", readings)]
    assert ranked == list(enumerate(["most", "peak", *"Zabcdefg"], 1))


def test_rollup_mean_is_weighted_by_reading_count(result):
    readings = window("P", 31, 60, 60, 60) + window("P", 32, 120)
    assert result("window_rollup", readings) == [
        ("P", "day", MIDNIGHT, 2, 1, 4, 75, 120, 60),
        ("P", "hour", MIDNIGHT, 1, 0, 3, 60, 60, 60),
        ("P", "hour", at(32), 1, 1, 1, 120, 120, 120),
    ]


def test_disease_ties_break_alphabetically_and_blank_maps_to_none(result):
    readings = window("P", 0, 120, predicted_disease="Zoster")
    readings += window("P", 1, 120, predicted_disease=" ASTHMA")
    readings += window("Q", 0, 70, predicted_disease="asthma")
    readings += window("R", 0, 70, predicted_disease=" ")
    groups = result("alerts_by_disease", readings)
    assert groups == [("(none)", 1, 0, 1, 0, 0), ("asthma", 2, 1, 3, 1, 10)]


def test_threshold_ties_break_by_nearest_then_lowest(result):
    labelled = [("near", 110, "Normal"), ("near", 130, "High")]
    labelled += [("tie", 96, "High"), ("tie", 105, "Normal")]
    readings = [
        make_reading(patient, at(0), rate, heart_rate_alert=label)
        for patient, rate, label in labelled
    ]
    thresholds = result("learned_alert_threshold", readings)
    assert thresholds == [("near", 2, 110, 0, 1), ("tie", 2, 95, 1, 2)]


def test_vitals_aggregate_independently_and_window_end_is_exclusive(result):
    readings = [
        make_reading("P", at(0), None, spo2=90, temperature=NAN),
        make_reading("P", at(0, 119), -1, spo2=95),
        make_reading("P", at(1), 70),
    ]
    assert result("all_vitals_windows", readings) == [
        ("P", at(0), "heart_rate", -1, 1, -1, -1),
        ("P", at(0), "spo2", 92.5, 2, 95, 90),
        ("P", at(1), "heart_rate", 70, 1, 70, 70),
    ]


def test_sustained_days_must_exceed_tolerance_and_include_latest_day(result):
    day = timedelta(days=1)
    rows = events(day, high=[50 + 1e-8, 60], tie=[50 + 1e-10, 60], gap=[60, NAN, 60])
    assert result("events_sustained_days", events=rows) == [
        (0, MIDNIGHT + day, MIDNIGHT + 2 * day, 60, 1, 60, 60)
    ]


def test_half_hour_window_closes_exactly_one_hour_after_its_end(result):
    rows = events(
        timedelta(minutes=30), view=[60, 70, 80, 90, 90], tie=[50 + 1e-10, 60]
    )
    assert result("stream_events_sustained", events=rows) == [
        ("view", at(17), at(32), 70, 1, 70)
    ]


def test_fall_escalates_less_than_ten_minutes_after_an_alert(result):
    falls = [row for n in (6, 7) for row in window("P", n, 70, fall_detection=" YES")]
    readings = (
        window("P", 0, 120)
        + window("P", 1, 120, fall_detection="Yes")
        + falls
        + make_watermark_readings(9)
    )
    assert result("stream_fall_escalations", readings) == [
        ("P", at(6), at(7), 70, 1, 1, at(2))
    ]


def test_file_profile_uses_position_and_integer_values(result):
    # These malformed files are synthetic.
    texts = [f' \n{FEED_HEADER}\r\n"late",P,101\n,P,120.0\n\nearly,P,100']
    texts += [f"\ufeff{FEED_HEADER}", ""]
    files = [(file_id, at(0), text) for file_id, text in enumerate(texts)]
    assert result("feed_file_profile", feed_files=files * 2) == [
        (0, 3, 1, "late", "early", True),
        (1, 0, 0, None, None, False),
        (2, 0, 0, None, None, False),
    ]


def test_daily_percentage_rounds_half_up_and_day_starts_at_midnight(result):
    readings = make_reading_series("P", [100] * 15 + [101], -14) + make_reading_series(
        "Q", [70], 2
    )
    assert result("daily_readings_summary", readings) == [
        (FEBRUARY, 16, 1, 1, 6.3, at(-14), at(1)),
        (MARCH, 1, 1, 0, 0, MIDNIGHT, MIDNIGHT),
    ]


def test_quality_profile_counts_invalid_rows_and_zero_values(result):
    values = [(0, NAN), (8, float("-inf")), (None, None)]
    readings = [
        make_reading(None, None, rate, temperature=temperature)
        for rate, temperature in values
    ]
    profile = {row[1]: row[2:] for row in result("vitals_quality_profile", readings)}
    assert profile["heart_rate"] == (3, 1, 1, 0, 8, 4, 4)
    assert profile["temperature"] == (3, 3, 0, None, None, None, None)


def test_stuck_sensor_run_requires_constant_value_and_three_readings_per_window(result):
    rates = [[120] * 3] * 3 + [[100] * 4] * 2 + [[100] * 2, [100] * 3]
    readings = [
        row
        for n, window_rates in enumerate(rates)
        for row in window("P", n, *window_rates)
    ]
    assert result("stuck_sensor_runs", readings) == [
        ("P", at(0), at(3), 120, 3, 9, 2),
        ("P", at(3), at(5), 100, 2, 8, 0),
    ]


def test_flagged_mean_rounds_half_to_even(result):
    readings = (
        window("P", 0, *[100] * 7, 101)
        + window("P", 9, *[100] * 7, 103)
        + make_watermark_readings(10)
    )
    flagged = [(row[3], row[-1]) for row in result("monitor_flagged_windows", readings)]
    assert flagged == [(100.12, False), (100.38, True)]


def test_sweep_excludes_mean_equal_to_threshold(result):
    sweep = {
        row[:2]: row[2:]
        for row in result("threshold_sweep", make_reading_series("P", [96, 95, 96]))
    }
    assert {key: counts for key, counts in sweep.items() if counts[0]} == {
        (90, 1): (3, 1, 1),
        (90, 2): (2, 1, 1),
        (90, 3): (1, 1, 1),
        (95, 1): (2, 2, 1),
    }
    assert len(sweep) == 45


def test_two_readings_a_minute_apart_alert_only_in_minute_windows(result):
    readings = [make_reading("P", at(2, seconds), 120) for seconds in (0, 60)]
    assert result("window_length_sweep", readings) == [
        (30, 2, 2, 2, 0, 0),
        (60, 2, 2, 2, 1, 1),
        *((seconds, 1, 0, 1, 0, 0) for seconds in (120, 300, 600)),
    ]


def test_single_reading_raises_three_sliding_window_alerts(result):
    readings = make_reading_series("lone", [120]) + make_reading_series(
        "pair", [120, 120]
    )
    assert result("sliding_only_alerts", readings) == [
        ("lone", 3, 0, 3),
        ("pair", 7, 1, 0),
    ]


def test_spike_uses_timestamp_of_first_peak(result):
    readings = window("P", 0, 80, 110, 110) + make_reading_series(
        "P", [120, None, 120, 120], 1
    )
    assert result("suppressed_spikes", readings) == [
        ("P", at(0), "averaged_out", 3, 2, 100, 110, at(0, 10)),
        ("P", at(1), "lone_window", 1, 1, 120, 120, at(1)),
    ]


def test_alert_is_recent_from_its_end_until_ten_minutes_later(result):
    rates = {-1: 120, 0: 70, 600: 70, 601: 70}
    falls = [
        make_reading("P", at(2, second), rates[second], fall_detection="yes")
        for second in rates
    ]
    actual = [
        row[3:]
        for row in result("falls_after_alerts", falls + make_reading_series("P", [120]))
    ]
    assert actual == [(None, 0), (at(2), 1), (at(2), 1), (at(2), 0)]


def test_middle_reading_is_evidence_for_two_alerts(result):
    evidence = result("alert_evidence_readings", make_reading_series("P", [120] * 3))
    actual = [(*row[1:3], row[-1]) for row in evidence]
    roles = ["previous", "current"] * 2
    assert actual == list(zip([at(1), at(1), at(2), at(2)], [0, 1, 1, 2], roles))


def test_census_rolling_hour_spans_thirty_windows(result):
    assert result(
        "alert_census",
        make_reading_series("P", [120] * 3) + make_reading_series("Q", [70, 70], 30),
    ) == [
        (at(0), 1, 1, 0, 0, 0),
        (at(1), 1, 1, 1, 1, 1),
        (at(2), 1, 1, 1, 0, 2),
        (at(30), 1, 0, 0, 0, 2),
        (at(31), 1, 0, 0, 0, 1),
    ]


def test_streaming_census_excludes_open_window(result):
    readings = (
        make_reading_series("P", [120] * 3)
        + make_reading_series("Q", [100], 1)
        + make_watermark_readings(2)
    )
    assert result("stream_ward_census", readings) == [
        (at(0), 1, 1, 0),
        (at(1), 2, 1, 1),
    ]


def test_midnight_does_not_split_an_episode(result):
    readings = window("P", 1, 110, 110) + make_reading_series(
        "P", [140, 100, 120, 120], 2
    )
    assert result("alert_episodes", readings) == [
        ("P", at(1), at(3), 1, 2, 3, 120, 140, "recovery"),
        ("P", at(4), at(6), 2, 2, 2, 120, 120, "no_data"),
    ]


def test_reading_is_late_once_watermark_reaches_window_end(result):
    audit = result("late_reading_audit", make_late_arrival_readings())
    assert audit == [
        (n, patient, at(0, 5), at(1), at(1), 0) for n, patient in enumerate("ABC")
    ]


def test_late_readings_are_dropped_with_one_minute_watermark_delay_but_not_two(result):
    sweep = result("watermark_delay_sweep", make_late_arrival_readings())
    assert sweep[:4] == [
        (0, 4, 2, 2, 4),
        (30, 3, 2, 1, 3),
        (60, 3, 2, 1, 3),
        (120, 0, 0, 0, 0),
    ]


def test_alert_is_raised_at_end_of_trigger_that_closes_window(result):
    latencies = result("alert_latency", make_late_arrival_readings())
    assert latencies == [(patient, at(2), at(2, 90), 90) for patient in "AC"]


def test_late_readings_retract_add_and_revise_alerts(result):
    readings = make_late_arrival_readings() + [
        make_reading("C", at(1), 110, received_at=at(9))
    ]
    assert result("late_alert_corrections", readings) == [
        ("A", at(1), "retracted", 1, 1, 120, 120),
        ("B", at(1), "missed", 1, 1, 120, 120),
        ("C", at(1), "revised", 1, 2, 120, 115),
    ]


def test_lag_of_exactly_one_minute_is_not_clock_skew(result):
    readings = [
        make_reading("P", at(0), 70, received_at=at(0, lag))
        for lag in (-60.5, -60, 60.9, 61)
    ]
    assert result("clock_skew_by_patient", readings) == [("P", 4, -61, -60, 61, 1, 1)]


def test_patient_state_is_retained_for_exactly_ten_minutes(result):
    late_readings = [
        make_reading("late", at(0), 70, received_at=at(1, 60 + s)) for s in (600, 630)
    ]
    assert result(
        "monitor_state_load",
        make_reading_series("P", [70]) + make_watermark_readings(1) + late_readings,
    ) == [
        (at(0, 30), 1, 0, 1, 0),
        (at(1, 90), 1, 1, 1, 1),
        (at(1, 690), 0, 0, 1, 1),
        (at(1, 720), 0, 0, 1, 0),
    ]


def test_resampling_interpolates_two_minute_gap_across_midnight_but_not_longer_gaps(
    result,
):
    readings = [make_reading("P", at(1, 65), rate, spo2=90) for rate in (50, 70)]
    readings += [
        make_reading("P", at(2, 65), 180),
        make_reading("P", at(2, 66), None, spo2=99),
    ]
    actual = result(
        "resampled_vitals", readings + [make_reading("P", at(9), None, spo2=95)]
    )
    assert [row[1] for row in actual] == [
        *(at(1, s) for s in range(70, 190, 10)),
        at(9),
    ]
    assert [row[2] for row in actual[:-1]] == pytest.approx(range(65, 185, 10))
    assert [row[3] for row in actual] == [None] * 12 + [95]
