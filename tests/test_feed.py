"""Tests for reading and writing feed files. The malformed files are synthetic."""

from datetime import datetime

import pytest

from tests.awkward_tables import EDGE_CASE_IDS
from tests.builders import at, table, to_sorted_tuples
from wardpulse.reports.files import profile_files
from wardpulse.sources.csv_folder import publish_csv
from wardpulse.sources.feed import read_feed, restore_feed
from wardpulse.sources.schemas import FEED_HEADER, TABLE_SCHEMAS


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", []),
        (FEED_HEADER, []),
        ("heart_rate,patient_id\nt,P1,70", [("t", "P1", 70, None)]),
        ("t,P0,60\r\nt,P1,70,97\r\n", [("t", "P1", 70, 97)]),
        ("\n  \nheader\n\n  \nt, P1 ,70\n", [("t", " P1 ", 70, None)]),
        ("header\nt,P1,98.0,4294967295", [("t", "P1", None, None)]),
        ('header\n"","a,""b""",--,97,,,,,,,extra', [(None, 'a,"b"', None, 97)]),
        (
            "header\n" + "t,P1,70,97,120,80,36.6,High,No,Asthma" * 2_500,
            [("t", "P1", 70, 97)],
        ),
        (f"{FEED_HEADER}\n{FEED_HEADER}", [("timestamp", "patient_id", None, None)]),
    ],
    ids=[
        "empty",
        "header",
        "reordered",
        "headless",
        "blank",
        "types",
        "quoted",
        "run-on",
        "stray",
    ],
)
def test_fields_map_by_position_and_invalid_values_are_null(
    spark, feed, text, expected
):
    feed.drop_text(text)
    feed_df = read_feed(spark, feed.path)
    assert (
        to_sorted_tuples(feed_df, "timestamp", "patient_id", "heart_rate", "spo2")
        == expected
    )


@pytest.mark.parametrize(
    "line, expected",
    [
        ('t,"P,""1",70' + ",x" * 200_000, ("t", 'P,"1', 70)),
        ('t,"' + '"",' * 100_000 + '",70', ("t", '",' * 100_000, 70)),
        ("t,P\r1,70", ("t", "P\r1", 70)),
        ("\t", ("\t", None, None)),
    ],
    ids=["many fields", "long field", "lone return", "tab"],
)
def test_reader_and_profiler_parse_edge_case_line_as_one_row(
    spark, feed, line, expected
):
    text = f"header\r\n{line}\r\n"
    feed.drop_text(text)
    feed_df = read_feed(spark, feed.path)
    assert to_sorted_tuples(feed_df, "timestamp", "patient_id", "heart_rate") == [
        expected
    ]
    archive_df = table(spark, [(1, at(0), text)], TABLE_SCHEMAS["feed_files"])
    assert to_sorted_tuples(
        profile_files(archive_df), "row_count", "first_time_text"
    ) == [(1, expected[0])]


def test_restored_files_are_byte_identical_and_deduplicated(spark, tmp_path):
    dropped_at = datetime(2025, 3, 1, 12)
    files = [(7, dropped_at, "\ufeffh\r\nÜ,P1")] * 20 + [(123_456, dropped_at, "")]
    folder = tmp_path / "a folder with spaces"
    restored_df = restore_feed(
        table(spark, files, TABLE_SCHEMAS["feed_files"]), str(folder)
    )

    assert to_sorted_tuples(restored_df, "file_id") == [(7,), (123_456,)]
    assert {file.name: file.read_bytes() for file in folder.iterdir()} == {
        "batch_00007.csv": "\ufeffh\r\nÜ,P1".encode(),
        "batch_123456.csv": b"",
    }
    assert (folder / "batch_00007.csv").stat().st_mtime == dropped_at.timestamp()
    assert to_sorted_tuples(read_feed(spark, str(folder)), "file_id", "timestamp") == [
        (7, "Ü")
    ]


def test_csv_output_round_trips(spark, tmp_path):
    texts = [None, "cr\r\nlf", "\ttab", *EDGE_CASE_IDS]
    df = table(
        spark, [(t, at(0), 0.1) for t in texts], "id string, time timestamp, x double"
    )
    assert to_sorted_tuples(publish_csv(df, f"{tmp_path}/out")) == to_sorted_tuples(df)
