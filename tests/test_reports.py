"""Tests for reports, using inputs small enough to verify by hand."""

import pytest

from tests.builders import (
    at,
    make_reading,
    make_reading_series,
    table,
    to_sorted_tuples,
    make_usable_df,
)
from wardpulse.models.survival import estimate_survival_curve
from wardpulse.operators.deterioration import (
    detect_sudden_rises,
    detect_warning_score_alerts,
)
from wardpulse.reports import files, identity, quality, review, tuning
from wardpulse.sources.schemas import TABLE_SCHEMAS


def make_archive_df(spark, rows):
    return table(spark, rows, TABLE_SCHEMAS["feed_files"])


def test_backlog_grows_when_file_arrivals_exceed_trigger_limit(spark):
    archive_df = make_archive_df(
        spark, [(file_id, at(0, 5 * file_id), "") for file_id in range(60)] * 2
    )
    assert to_sorted_tuples(files.sweep_file_limits(archive_df, [5, 6])) == [
        (5, 45, 10, 60),
        (6, 0, 0, 0),
    ]


def test_duplicate_files_reference_earliest_arrival(spark):
    file_rows = [(9, at(0), "h\na\nb"), (1, at(1), "h\na\nb"), (2, at(0), "h\na")]
    file_rows += [(3, at(0), "h"), (4, at(0), "h")]
    assert to_sorted_tuples(
        files.find_duplicate_files(make_archive_df(spark, file_rows * 2))
    ) == [(1, 9, 120, 2)]


def test_sensor_faults_cause_and_mask_alerts(spark):
    readings = make_reading_series("calm", [90, 90]) + make_reading_series(
        "calm", [300, 300]
    )
    readings += make_reading_series("racing", [130, 130]) + make_reading_series(
        "racing", [0]
    )
    fault_alerts_df = quality.find_sensor_fault_alerts(make_usable_df(spark, readings))
    assert to_sorted_tuples(fault_alerts_df, "patient_id", "effect") == [
        ("calm", "caused"),
        ("racing", "hidden"),
    ]


def test_id_variants_map_to_most_frequent_spelling(spark):
    readings = [
        make_reading(patient_id, at(0), 70)
        for patient_id in ["p1", "p1", "P1", " P1", "P2", "", " "]
    ]
    variants_df = identity.find_id_variants(make_usable_df(spark, readings))
    assert to_sorted_tuples(variants_df, "patient_id", "main_patient_id") == [
        (" P1", "p1"),
        ("P1", "p1"),
    ]


def test_shared_id_detection_ignores_duplicate_readings(spark):
    def make_device_readings(patient_id, offset_seconds, heart_rate):
        return [
            make_reading(patient_id, at(0, second), heart_rate)
            for second in range(offset_seconds, 120, 5)
        ]

    readings = (
        make_device_readings("one", 0, 70) * 3
        + make_device_readings("two", 0, 60)
        + make_device_readings("two", 1, 130)
    )
    assert to_sorted_tuples(
        identity.find_shared_ids(make_usable_df(spark, readings))
    ) == [("two", 2, 1, 1, at(0), at(1))]


def test_sudden_rise_is_relative_to_patient_baseline(spark):
    readings = make_reading_series(
        "athlete", [50] * 5 + [75, 80], -4
    ) + make_reading_series("steady", [110] * 7, -4)
    readings += make_reading_series(
        "exactly", [50] * 5 + [70, 80], -4
    ) + make_reading_series("new", [50] * 4 + [90, 90])
    assert to_sorted_tuples(detect_sudden_rises(make_usable_df(spark, readings))) == [
        ("athlete", at(2), at(3), 80, 50, True)
    ]


def test_combined_mild_abnormalities_raise_warning_score_alert(spark):
    readings = [
        make_reading(
            patient_id, at(window), 95, spo2=spo2, systolic_bp=100, temperature=98.6
        )
        for patient_id, spo2 in [("urgent", 93), ("watch", 94)]
        for window in (1, 2)
    ]
    alerts_df = detect_warning_score_alerts(make_usable_df(spark, readings))
    assert to_sorted_tuples(alerts_df) == [("urgent", at(2), at(3), 5, 1, 2, 2, None)]


def test_audit_reports_alerts_suppressed_by_mistyped_limit(spark):
    limit_rows = [
        (1, "P", at(2), 1100),
        (2, "P", at(4), 110),
        (3, "p", at(0), 90),
        (4, "P", None, 90),
    ]
    limits_df = table(spark, limit_rows, TABLE_SCHEMAS["patient_limits"])
    audit_df = tuning.audit_limits(
        make_usable_df(spark, make_reading_series("P", [120] * 6)), limits_df
    )
    assert to_sorted_tuples(
        audit_df, "limit_id", "window_count", "silenced_alerts", "finding"
    ) == [
        (1, 2, 2, "implausible"),
        (2, 2, 1, None),
        (3, 0, 0, "unused"),
        (4, 0, 0, "incomplete"),
    ]


def test_survival_curve_censors_patients_who_leave_early(spark):
    rates_by_patient = {
        "short": [70],
        "early": [120, 120],
        "late": [70, 120, 120],
        "never": [70] * 4,
    }
    readings = [
        reading
        for patient_id, rates in rates_by_patient.items()
        for reading in make_reading_series(patient_id, rates)
    ]
    curve = to_sorted_tuples(
        estimate_survival_curve(
            review.find_first_alerts(make_usable_df(spark, readings))
        )
    )
    assert [step[:4] for step in curve] == [
        (2, 4, 0, 1),
        (4, 3, 1, 0),
        (6, 2, 1, 0),
        (8, 1, 0, 1),
    ]
    assert [step[4] for step in curve] == pytest.approx([1, 2 / 3, 1 / 3, 1 / 3])
