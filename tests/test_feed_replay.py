"""Tests for archive replay: which files are visible to the monitor and how they are read."""

from pathlib import Path

from tests.builders import at, make_reading_series, table, to_sorted_tuples
from wardpulse.jobs.feed_replay import FeedReplay
from wardpulse.settings import CATCH_UP
from wardpulse.sources.feed import stream_feed
from wardpulse.sources.schemas import FEED_HEADER, TABLE_SCHEMAS
from wardpulse.streaming.sinks import FileSink


def list_file_numbers(folder):
    return sorted(
        int(file.stem.removeprefix("batch_")) for file in Path(folder).rglob("*.csv")
    )


def test_inbox_contains_only_files_for_current_and_next_trigger(spark, tmp_path):
    files = [
        {"file_id": n, "dropped_at": at(n), "csv_text": FEED_HEADER} for n in range(7)
    ]
    replay = FeedReplay(
        table(spark, files, TABLE_SCHEMAS["feed_files"]), str(tmp_path), 2
    )
    inbox_snapshots = []
    for trigger_no in (0, 1, 1, 2, 3, 4):
        replay.advance(trigger_no)
        inbox_snapshots.append(list_file_numbers(replay.inbox))
    assert inbox_snapshots == [
        [0, 1, 2, 3],
        [2, 3, 4, 5],
        [2, 3, 4, 5],
        [4, 5, 6],
        [6],
        [],
    ]
    assert list_file_numbers(replay.played) == list(range(7))


def test_binary_and_text_reads_return_same_rows(spark, feed, tmp_path):
    def read_rows(decompress):
        stream_df = stream_feed(spark, feed.path, CATCH_UP, decompress=decompress)
        sink = FileSink.inside(str(tmp_path), f"lines-{decompress}")
        sink.catch_up(stream_df)
        return to_sorted_tuples(sink.read(spark, stream_df.schema))

    feed.drop(make_reading_series("Zoë", [60, 120]))
    # These malformed files are synthetic.
    for text in ("", '\ufeff\nheader\r\n  \r\nx,"P,1",98.0\r\n', "header\na\rb,\0"):
        feed.drop_text(text)
    binary_rows = read_rows(False)
    assert binary_rows == read_rows(True) and len(binary_rows) == 5
