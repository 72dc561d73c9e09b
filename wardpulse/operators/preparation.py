"""Convert a spreadsheet of independent measurements into readings that can be replayed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.clock import format_time
from wardpulse.functions.values import percent
from wardpulse.operators.cleaning import with_event_time
from wardpulse.operators.scans import with_row_index
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.feed import feed_file_name, format_feed_line, has_line_break
from wardpulse.sources.schemas import FEED_HEADER, LABELS, VITALS

# Default row counts for a sheet extract and for each replay file.
EXTRACT_ROWS = 10_000
SLICE_ROWS = 50


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Assigns evenly spaced timestamps and round-robin patient IDs to sheet rows."""

    start: datetime = datetime(2024, 6, 1, tzinfo=timezone.utc)
    step_seconds: int = 10
    patients: int = 20

    def __post_init__(self) -> None:
        if self.step_seconds < 1 or self.patients < 1:
            raise ValueError("step_seconds and patients must be positive")
        if self.start.tzinfo is None:
            raise ValueError("start must have a time zone")

    def time_at(self, row_index: Column) -> Column:
        """Return the timestamp for a zero-based row index."""
        return F.timestamp_seconds(
            row_index * self.step_seconds + int(self.start.timestamp())
        )

    def patient_at(self, row_index: Column) -> Column:
        """Return the patient ID for a zero-based row index."""
        return F.format_string("P%03d", row_index % self.patients + 1)


DEFAULT_SCHEDULE = RoundRobinSchedule()


def prepare_readings(
    sheet: DataFrame, schedule: RoundRobinSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Add ``row_index``, ``event_time``, its string form ``timestamp`` and ``patient_id``."""
    row_index = F.col("row_index")
    return with_row_index(sheet, "row_no").withColumns(
        {
            "event_time": schedule.time_at(row_index),
            "timestamp": format_time(schedule.time_at(row_index)),
            "patient_id": schedule.patient_at(row_index),
        }
    )


def restore_index_and_time(readings: DataFrame) -> DataFrame:
    """Restore ``row_index`` and ``event_time`` on previously prepared and stored readings."""
    parsed = with_event_time(readings, "timestamp")
    if invalid_row := parsed.filter(F.col("event_time").isNull()).first():
        raise ValueError(
            f"These are no prepared readings: {invalid_row.timestamp!r} is not a time"
        )
    with_seconds = parsed.withColumn("second", F.unix_seconds("event_time"))
    return with_row_index(with_seconds, "second").drop("second")


def take_first_rows(sheet: DataFrame, count: int = EXTRACT_ROWS) -> DataFrame:
    """Return the first rows in sheet order, with ``row_index``. Only those rows are sorted."""
    row_index = F.row_number().over(Window.orderBy("row_no")).cast("long") - 1
    first_rows = sheet.orderBy("row_no").limit(count)
    return first_rows.select("row_no", row_index.alias("row_index"), *VITALS, *LABELS)


def summarise_preparation(
    sheet: DataFrame,
    schedule: RoundRobinSchedule = DEFAULT_SCHEDULE,
    condition: Condition = HIGH_HEART_RATE,
) -> DataFrame:
    """Return a one-row summary of what ``prepare_readings`` would produce for a sheet.

    The patient count and time range are derived from the row count, so no sort is needed.
    """
    row_count = F.count("*")
    elevated_count = F.count_if(condition.exceeded_by(condition.metric))
    return sheet.agg(
        row_count.alias("row_count"),
        F.least(row_count, F.lit(schedule.patients)).alias("patient_count"),
        elevated_count.alias("elevated_count"),
        percent(elevated_count, row_count).alias("elevated_pct"),
        F.when(row_count > 0, schedule.time_at(F.lit(0))).alias("first_time"),
        F.when(row_count > 0, schedule.time_at(row_count - 1)).alias("last_time"),
    )


def split_into_slices(
    prepared: DataFrame,
    slice_rows: int = SLICE_ROWS,
    condition: Condition = HIGH_HEART_RATE,
) -> DataFrame:
    """Return one row per ``slice_rows`` consecutive readings, with statistics and CSV ``text``.

    The feed has one reading per line, so embedded line breaks are flattened. ``flattened_count``
    is the number of rows affected.
    """
    if slice_rows < 1:
        raise ValueError("slice_rows must be positive")
    slice_no = (F.floor(F.col("row_index") / slice_rows) + 1).alias("slice_no")
    lines = F.sort_array(
        F.collect_list(F.struct("row_index", format_feed_line().alias("line")))
    )
    return (
        prepared.groupBy(slice_no)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(condition.exceeded_by(condition.metric)).alias("elevated_count"),
            F.count_if(has_line_break()).alias("flattened_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.concat_ws("\n", F.lit(FEED_HEADER), lines["line"], F.lit("")).alias(
                "text"
            ),
        )
        .withColumn("file_name", feed_file_name(F.col("slice_no")))
    )
