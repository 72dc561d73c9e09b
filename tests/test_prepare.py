"""Tests for converting the source spreadsheet into readings and replay files."""

import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import to_sorted_tuples
from tests.compare import assert_matches_sql
from wardpulse.jobs.prepare import export_prepared, export_slices, prepare_sheet
from wardpulse.operators.preparation import RoundRobinSchedule, summarise_preparation
from wardpulse.plans import preparation, preparation_sql
from wardpulse.sources.feed import feed_file_name
from wardpulse.sources.schemas import FEED_FIELDS


def test_missing_source_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No spreadsheet at .*nowhere"):
        prepare_sheet(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Heart Rate (bpm)\n70\n")
    with pytest.raises(ValueError, match="lacks the columns: SpO2"):
        prepare_sheet(spark, f"{tmp_path}/sheet.csv", f"{tmp_path}/out")


def test_prepare_sheet_preserves_row_order_and_overwrites_on_rerun(
    spark, sheet_export, tmp_path
):
    prepare_sheet(spark, sheet_export(range(99)), f"{tmp_path}/out")
    source = sheet_export([90, 70, "", 80])
    schedule = RoundRobinSchedule(patients=2)
    prepared_df = prepare_sheet(spark, source, f"{tmp_path}/out", schedule, max_rows=3)
    assert prepared_df.columns == list(FEED_FIELDS)
    assert to_sorted_tuples(
        prepared_df, "timestamp", "patient_id", "heart_rate", "temperature"
    ) == [
        ("2024-06-01 00:00:00", "P001", 90, 36.6),
        ("2024-06-01 00:00:10", "P002", 70, 36.6),
        ("2024-06-01 00:00:20", "P001", None, 36.6),
    ]


def test_export_writes_only_ordered_batch_files_with_headers(
    spark, sheet_export, tmp_path
):
    profile_df = export_slices(spark, sheet_export(range(120)), f"{tmp_path}/feed")
    files = sorted((tmp_path / "feed").iterdir(), key=lambda file: file.stat().st_mtime)
    assert [file.name for file in files] == [f"batch_0000{n}.csv" for n in (1, 2, 3)]

    batches = [list(csv.DictReader(file.read_text().splitlines())) for file in files]
    assert [len(rows) for rows in batches] == [50, 50, 20]
    assert [int(row["heart_rate"]) for rows in batches for row in rows] == list(
        range(120)
    )
    assert list(batches[0][0]) == list(FEED_FIELDS)
    first_time_range = datetime(2024, 6, 1), datetime(2024, 6, 1, 0, 8, 10)
    assert to_sorted_tuples(profile_df)[0] == (
        1,
        "batch_00001.csv",
        50,
        0,
        *first_time_range,
    )


def test_prepared_export_matches_direct_sheet_export(spark, awkward_dir, tmp_path):
    def read_files(folder):
        return {file.name: file.read_bytes() for file in (tmp_path / folder).iterdir()}

    source = f"{awkward_dir}/vitals_sheet.parquet"
    export_slices(spark, source, f"{tmp_path}/direct")
    prepare_sheet(spark, source, f"{tmp_path}/prepared")
    export_prepared(spark, f"{tmp_path}/prepared", f"{tmp_path}/later")
    assert read_files("later") == read_files("direct") != {}


def test_export_prepared_rejects_raw_sheet(spark, sheet_export, tmp_path):
    with pytest.raises(ValueError, match="is not a time"):
        export_prepared(spark, sheet_export([70]), f"{tmp_path}/feed")


def test_ten_thousand_rows_end_on_the_next_day(spark):
    sheet_df = spark.range(10_000).selectExpr("if(id < 5402, 101, 100) AS heart_rate")
    assert to_sorted_tuples(summarise_preparation(sheet_df)) == [
        (10_000, 20, 5_402, 54.0, datetime(2024, 6, 1), datetime(2024, 6, 2, 3, 46, 30))
    ]


def test_zero_padding_does_not_truncate_long_ids(spark):
    name_cols = RoundRobinSchedule(patients=5_000).patient_at(
        F.lit(1_233)
    ), feed_file_name(F.lit(1_234_567))
    assert tuple(spark.range(1).select(*name_cols).first()) == (
        "P1234",
        "batch_1234567.csv",
    )


def test_extract_is_limited_to_ten_thousand_rows(spark, medium_dir):
    extract_df = preparation.sheet_first_rows(spark, medium_dir)
    assert extract_df.count() == 10_000
    assert_matches_sql(extract_df, preparation_sql.SHEET_FIRST_ROWS, medium_dir)
