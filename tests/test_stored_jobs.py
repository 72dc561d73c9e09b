"""Tests for the overwrite behaviour and idempotency of backfill and merge jobs."""

from datetime import date

from tests.builders import (
    at,
    make_reading,
    count_written_rows,
    make_reading_series,
    stored,
    to_sorted_tuples,
    windows_in,
)
from wardpulse.jobs import backfill, merge
from wardpulse.jobs.reading_store import ReadingStore
from wardpulse.reports.quality import find_repair_changes

FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 1)


def list_february_files(df):
    return [file for file in df.inputFiles() if f"window_date={FEBRUARY}" in file]


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    target = f"{tmp_path}/windows"
    backfill.backfill_windows(
        stored(spark, make_reading_series("P", [61, 62, 63, 64])), target
    )
    original_files = list_february_files(backfill.window_table(spark, target).read())

    rebuilt_df = backfill.backfill_windows(
        stored(spark, make_reading_series("P", [71, 72, 73])), target, [MARCH]
    )
    assert to_sorted_tuples(rebuilt_df, "max_heart_rate") == [(61,), (62,), (73,)]
    assert list_february_files(rebuilt_df) == original_files != []

    remaining_df = backfill.backfill_windows(stored(spark, []), target, [MARCH])
    assert to_sorted_tuples(remaining_df, "max_heart_rate") == [(61,), (62,)]


def test_rerun_overwrites_alert_feed(spark, tmp_path):
    for patient_id in ("old", "new"):
        readings_df = stored(spark, make_reading_series(patient_id, [120, 120]))
        assert windows_in(backfill.backfill_alerts(readings_df, f"{tmp_path}/out")) == [
            (patient_id, 1)
        ]


def test_quarantine_preserves_full_rows_with_all_reject_reasons(spark, tmp_path):
    readings = [
        make_reading("", at(0), -1),
        make_reading(None, None, None, spo2=97),
        make_reading("P", "junk", 1),
    ]
    rejected_df = backfill.quarantine_rejects(
        stored(spark, readings), f"{tmp_path}/out"
    )
    assert to_sorted_tuples(rejected_df, "arrival_id", "spo2", "reasons") == [
        (1, 97, "no_patient,no_heart_rate,no_time"),
        (2, None, "bad_time"),
    ]


def test_merge_keeps_latest_version_including_nulls_and_is_idempotent(spark, tmp_path):
    target = f"{tmp_path}/readings"
    original_df = stored(spark, [make_reading("P", at(0), 70, spo2=97, arrival_id=9)])
    updates_df = stored(
        spark,
        [
            make_reading("P", at(0), heart_rate, received_at=at(5))
            for heart_rate in (90, 80)
        ],
    )
    deliveries = [
        (original_df, FEBRUARY),
        (updates_df, MARCH),
        (updates_df, MARCH),
        (original_df, FEBRUARY),
    ]
    assert [merge.merge_readings(*delivery, target) for delivery in deliveries] == [
        True,
        True,
        False,
        False,
    ]
    merged_df = merge.open_readings_table(spark, target).read()
    assert to_sorted_tuples(
        merged_df, "arrival_id", "heart_rate", "spo2", "version_count"
    ) == [(1, 80, None, 3)]


def test_window_average_weights_late_and_on_time_readings_equally(spark, tmp_path):
    target = f"{tmp_path}/windows"
    merge.merge_windows(
        stored(spark, make_reading_series("P", [60]) * 3), FEBRUARY, target
    )
    for _ in range(2):
        merge.merge_windows(
            stored(spark, make_reading_series("P", [100, 90])), MARCH, target
        )
    merged_df = merge.open_windows_table(spark, target).read()
    assert to_sorted_tuples(
        merged_df, "avg_heart_rate", "reading_count", "delivery_count", "last_delivery"
    ) == [
        (70, 4, 2, MARCH),
        (90, 1, 1, MARCH),
    ]


def test_late_row_does_not_rewrite_date_partition(spark, tmp_path):
    merge.merge_readings(
        stored(spark, make_reading_series("P", [70] * 500, -500)),
        FEBRUARY,
        str(tmp_path),
    )
    merge.merge_readings(
        stored(spark, make_reading_series("P", [80], -7)), MARCH, str(tmp_path)
    )
    assert count_written_rows(tmp_path) == 501
    assert merge.open_readings_table(spark, str(tmp_path)).read().count() == 500


def test_repair_is_idempotent_and_preserves_raw_timestamps(spark, tmp_path):
    repairable_timestamps = ["01/03/2025 00:00", " 2025-03-01T00:01:59.999Z"]
    unrepairable_timestamps = [
        "2025-03-01T00:00",
        "30/02/2025 00:00",
        "2025-03-01 00:00:00\t",
    ]
    store = ReadingStore(spark, str(tmp_path))
    readings = [
        make_reading("P", text, 120)
        for text in repairable_timestamps + unrepairable_timestamps
    ]
    readings += [
        make_reading("P", "2025-03-01 00:00", None),
        *make_reading_series("P", [120, None, 120], 1),
    ]
    store.add(stored(spark, readings), "first")
    for _ in range(2):
        store.repair()
        assert store.quarantine().count() == 4
        assert set(to_sorted_tuples(store.readings(), "time_text")) > {
            (text,) for text in repairable_timestamps
        }
        assert to_sorted_tuples(find_repair_changes(store.readings())) == [
            ("P", at(2), 2, 2, 120, False, True),
            ("P", at(3), 0, 1, 120, False, True),
        ]


def test_downsampling_is_idempotent_and_retains_alert_evidence_across_midnight(
    spark, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    readings = (
        make_reading_series("P", [120, 60, 120, 120], -1)
        + make_reading_series("P", [80])
        + make_reading_series("new", [70], 722)
    )
    store.add(stored(spark, readings), "first")
    for _ in range(2):
        store.thin()
        windows_df = store.windows().filter("patient_id = 'P'")
        assert to_sorted_tuples(
            windows_df, "window_start", "tier", "raw_count", "avg_heart_rate"
        ) == [
            (at(-1), "summary", 0, 120),
            (at(0), "summary", 0, 70),
            (at(1), "evidence", 1, 120),
            (at(2), "recent", 1, 120),
        ]
        assert store.readings().count() == 3
