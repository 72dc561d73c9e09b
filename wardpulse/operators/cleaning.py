"""Validate readings and record rejection reasons for the invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import parse_time, received_time, ntz_to_timestamp
from wardpulse.functions.values import finite_or_null
from wardpulse.settings import Condition


def with_event_time(readings: DataFrame, time_column: str = "time_text") -> DataFrame:
    """Add ``event_time``, which is null unless the text is a valid timestamp in the feed format."""
    # Spark inlines a plain expression into each filter on it, which would parse timestamps twice.
    # Wrapping it in a generator ensures it is evaluated once.
    return readings.withColumn(
        "event_time", F.explode(F.array(parse_time(F.col(time_column))))
    )


def filter_timestamped_readings(
    readings: DataFrame, time_column: str = "time_text"
) -> DataFrame:
    """Keep readings with a patient ID and a valid timestamp, and add ``event_time``."""
    identified = readings.filter(F.col("patient_id").isNotNull())
    return with_event_time(identified, time_column).filter(
        F.col("event_time").isNotNull()
    )


def filter_valid_readings(
    readings: DataFrame, time_column: str = "time_text"
) -> DataFrame:
    """Keep readings with a patient ID, valid timestamp and heart rate, and add ``event_time``."""
    return filter_timestamped_readings(
        readings.filter(F.col("heart_rate").isNotNull()), time_column
    )


def with_rejection_reasons(
    readings: DataFrame, time_column: str = "time_text"
) -> DataFrame:
    """Add ``event_time`` and ``reasons``: all failed checks, or null for a valid reading."""
    is_time_missing = F.col(time_column).isNull()
    checks = {
        "no_patient": F.col("patient_id").isNull(),
        "no_heart_rate": F.col("heart_rate").isNull(),
        "no_time": is_time_missing,
        "bad_time": ~is_time_missing & F.col("event_time").isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(has_failed, name) for name, has_failed in checks.items())
    )
    return with_event_time(readings, time_column).withColumn(
        "reasons", F.nullif(reasons, F.lit(""))
    )


def filter_valid_measurements(
    df: DataFrame, time_column: str, condition: Condition
) -> DataFrame:
    """Keep rows of any table with an entity, a finite metric and a timezone-naive UTC timestamp."""
    valid = df.filter(
        F.col(condition.entity).isNotNull()
        & F.col(time_column).isNotNull()
        & finite_or_null(condition.metric).isNotNull()
    )
    return valid.withColumn("event_time", ntz_to_timestamp(F.col(time_column)))


def arrival_lag_seconds() -> Column:
    """Return the seconds from event time to arrival; negative if the source clock runs ahead."""
    return F.unix_seconds(received_time()) - F.unix_seconds("event_time")
