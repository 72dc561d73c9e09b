"""Time arithmetic in UTC. Nothing here depends on the time zone of the session or the machine.

A *slot* is the index of an epoch-aligned time bucket: slot ``n`` of length ``s`` covers the
seconds from ``n * s`` (inclusive) to ``(n + 1) * s`` (exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Timestamp format of the feed.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Regexes for the formats that some monitors send, with replacements that normalize to TIME_FORMAT.
_FALLBACK_FORMATS = {
    r"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d+)?Z?": "$1 $2",
    r"(\d{4}-\d\d-\d\d \d\d:\d\d)": "$1:00",
    r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)": "$3-$2-$1 $4:00",
}


def to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch seconds, rounding down."""
    # unix_timestamp applies no time zone to a TIMESTAMP_NTZ, but it truncates towards the epoch.
    is_rounded_up = (timestamp_ntz < _epoch()) & (
        F.date_part(F.lit("second"), timestamp_ntz) % 1 > 0
    )
    return F.unix_timestamp(timestamp_ntz) - is_rounded_up.cast("long")


def to_epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch microseconds."""
    fraction = F.date_part(F.lit("second"), timestamp_ntz) % 1
    return to_epoch_seconds(timestamp_ntz) * 1_000_000 + (fraction * 1_000_000).cast(
        "long"
    )


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to a timestamp rounded down to the second."""
    return F.timestamp_seconds(to_epoch_seconds(timestamp_ntz))


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp, returning null unless it is valid and exactly in ``TIME_FORMAT``."""
    timestamp_ntz = F.when(_matches_time_format(text), text.try_cast("timestamp_ntz"))
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


def parse_time_lenient(text: Column) -> Column:
    """Parse like ``parse_time``, but also accept surrounding spaces and the fallback formats."""
    text = F.trim(text)
    for pattern, replacement in _FALLBACK_FORMATS.items():
        text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return parse_time(text)


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, rounded down to the second."""
    return _epoch() + F.unix_seconds(timestamp).cast("interval second")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string in ``TIME_FORMAT``."""
    return timestamp_to_ntz(timestamp).cast("string")


def timestamp_to_slot(timestamp: Column | str, slot_seconds: Column | int) -> Column:
    """Return the slot of the given length that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def slot_start(slot: Column, slot_seconds: Column | int) -> Column:
    """Return the start timestamp of a slot of the given length."""
    return F.timestamp_seconds(slot * slot_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(timestamp_to_slot(timestamp, DAY_SECONDS).cast("int"))


def received_time() -> Column:
    """Return a stored reading's arrival time as a timestamp rounded down to the second."""
    return ntz_to_timestamp(F.col("received_at"))


def _matches_time_format(text: Column) -> Column:
    """Reject the other formats that a cast accepts: short fields, padding, signs and time zones.

    This check runs on every reading. Comparing bytes and casting takes a fifth of the time of
    pattern-based parsing.
    """
    raw_bytes = text.cast("binary")
    length = len(TIME_FORMAT)
    ends_in_digit = F.substring(raw_bytes, length, 1).between(F.lit(b"0"), F.lit(b"9"))
    is_match = (F.octet_length(text) == length) & (text >= "0001") & ends_in_digit
    for position, char in enumerate(TIME_FORMAT, 1):
        if not char.isalpha():
            is_match &= F.substring(raw_bytes, position, 1) == F.lit(char.encode())
    return is_match


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
