"""Stream time: the shifted event time used for watermarks and window closing.

Spark's watermark starts at 1970, so earlier readings would be dropped as late even in the first
micro-batch. Streams therefore shift event time forward by 2,000 years, putting year 1 after 1970.
The shift is internal to stateful operators: slots, window bounds and logs all use event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import DAY_SECONDS

# Five full 400-year Gregorian cycles, so the shift changes only the year of a date.
_OFFSET_YEARS = 2_000
_OFFSET_SECONDS = 5 * 146_097 * DAY_SECONDS


def with_stream_watermark(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Add a ``stream_time`` column derived from ``event_time`` and set the watermark on it."""
    shifted_df = readings.withColumn("stream_time", to_stream_time(F.col("event_time")))
    return shifted_df.withWatermark("stream_time", f"{delay_seconds} seconds")


def to_stream_time(event_time: Column) -> Column:
    """Convert event time to stream time."""
    return F.timestamp_seconds(F.unix_seconds(event_time) + _OFFSET_SECONDS)


def build_stream_window(
    stream_time_col: str, period_seconds: int, periods: int = 1
) -> Column:
    """Build a window of ``periods`` periods that slides by one, aligned to the event-time epoch."""
    durations = (
        periods * period_seconds,
        period_seconds,
        _OFFSET_SECONDS % period_seconds,
    )
    return F.window(stream_time_col, *(f"{duration} seconds" for duration in durations))


def stream_time_to_slot(stream_time_col: str, slot_seconds: int) -> Column:
    """Return the index of the event-time slot that contains a stream time."""
    return F.floor((F.unix_seconds(stream_time_col) - _OFFSET_SECONDS) / slot_seconds)


def to_event_time_watermark(watermark: str | None) -> str | None:
    """Convert a progress report's watermark to event time, or return None if it is not set yet."""
    year, _, rest = (watermark or "0").partition("-")
    return (
        f"{int(year) - _OFFSET_YEARS:04d}-{rest}" if int(year) > _OFFSET_YEARS else None
    )
