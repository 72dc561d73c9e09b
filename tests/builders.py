"""Test helpers for building readings and feed files and for inspecting results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.settings import CATCH_UP, Pace
from wardpulse.sources.feed import stream_feed
from wardpulse.sources.schemas import FEED_HEADER, TABLE_SCHEMAS

# Window 0 begins here, so window 2 is the first of a new day and of a new block.
START = datetime(2025, 2, 28, 23, 56)
WINDOW = timedelta(minutes=2)


def at(window: float, seconds: float = 0) -> datetime:
    """Return the start of the 2-minute window with the given index, offset by ``seconds``."""
    return START + window * WINDOW + timedelta(seconds=seconds)


def make_reading(
    patient: str | None, time: datetime | str | None, rate: int | None, **overrides
) -> dict:
    """Build a raw reading. ``received_at`` defaults to ``time`` if a datetime, else ``START``."""
    return {
        "received_at": time if isinstance(time, datetime) else START,
        "time_text": time and str(time),
        "patient_id": patient,
        "heart_rate": rate,
        **overrides,
    }


def make_reading_series(
    patient: str, rates: Sequence[int | None], first_window: int = 0
) -> list[dict]:
    """Build one reading per consecutive window. A ``None`` rate leaves its window empty."""
    indexed_rates = enumerate(rates, first_window)
    return [
        make_reading(patient, at(window), rate)
        for window, rate in indexed_rates
        if rate is not None
    ]


def make_watermark_readings(window: int) -> list[dict]:
    """Build a dummy reading that advances the watermark to close all windows before ``window``."""
    return [make_reading("clock", at(window, 60), 60)]


def table(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stored(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Create a ``vital_readings`` DataFrame, assigning ``arrival_id`` in input order."""
    records = (
        {"arrival_id": arrival_id, **reading}
        for arrival_id, reading in enumerate(readings)
    )
    return table(spark, records, TABLE_SCHEMAS["vital_readings"])


def make_usable_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Create a DataFrame containing only the valid readings."""
    return filter_valid_readings(stored(spark, readings))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def windows_in(df: DataFrame, column: str = "window_start") -> list[tuple[str, int]]:
    """Return sorted (patient ID, window index) pairs, one per row."""
    return [
        (patient, (time - START) // WINDOW)
        for patient, time in to_sorted_tuples(df, "patient_id", column)
    ]


class FeedDirectory:
    """A streaming source directory that tests write numbered CSV files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self.files = 0
        folder.mkdir()

    def drop(self, readings: Iterable[dict], offset_days: int = 0) -> Path:
        """Write the readings to a new, well-formed CSV file."""
        lines = (
            f"{r['time_text']},{r['patient_id']},{r['heart_rate']},,,,,,,"
            for r in readings
        )
        return self.drop_text("\n".join([FEED_HEADER, *lines, ""]), offset_days)

    def drop_text(self, text: str, offset_days: int = 0) -> Path:
        """Write a file atomically. It has the latest mtime unless shifted by ``offset_days``."""
        self.files += 1
        temp_file = self.folder / ".draft"
        temp_file.write_bytes(text.encode())
        os.utime(
            temp_file, (START.timestamp() + self.files + offset_days * 86_400,) * 2
        )
        return temp_file.rename(self.folder / f"batch_{self.files:05d}.csv")

    def stream(self, spark: SparkSession, pace: Pace = CATCH_UP) -> DataFrame:
        """Return the directory's valid readings as a streaming DataFrame."""
        return filter_valid_readings(stream_feed(spark, self.path, pace), "timestamp")


def delete_last_commit(commits_dir: Path) -> None:
    """Delete a checkpoint's latest commit to simulate a crash before that micro-batch committed."""
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def setting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. Keys are unset on exit, so use only ones not already set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including obsolete files."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )
