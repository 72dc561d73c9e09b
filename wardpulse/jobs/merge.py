"""Merge daily deliveries into stored tables, regardless of how late their readings arrive.

A merge reads and writes only its own delivery, so a late row does not rewrite existing data. Merges
are idempotent: a delivery that is resubmitted or retried after an interruption is applied once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot, utc_date
from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.operators.windows import merged_measures, aggregate_windows, with_mean
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import VITALS
from wardpulse.sources.versioned import VersionedTable

_READINGS_SCHEMA = """
    patient_id string, event_time timestamp, received_at timestamp_ntz, arrival_id bigint,
    heart_rate int, spo2 int, systolic_bp int, diastolic_bp int, temperature double,
    version_count bigint, event_date date"""

_WINDOWS_SCHEMA = """
    patient_id string, window_start timestamp, window_end timestamp, avg_heart_rate double,
    reading_count bigint, sum_heart_rate bigint, max_heart_rate int, min_heart_rate int,
    last_delivery date, delivery_count bigint, window_date date"""

# Co-locate each patient's readings in time buckets of this size so shuffled data compresses well.
_TIME_BUCKET_SECONDS = 600


def merge_readings(delivery: DataFrame, delivery_date: date, table_path: str) -> bool:
    """Upsert readings by patient and second, keeping the last version received and a version count.

    Returns whether the delivery was new.
    """
    versions = filter_valid_readings(delivery).withColumns(
        {"version_count": F.lit(1).cast("long"), "event_date": utc_date("event_time")}
    )
    return open_readings_table(delivery.sparkSession, table_path).add(
        versions, str(delivery_date)
    )


def merge_windows(
    delivery: DataFrame,
    delivery_date: date,
    table_path: str,
    condition: Condition = HIGH_HEART_RATE,
) -> bool:
    """Merge a delivery into the stored window aggregates and return whether it was new."""
    partials = aggregate_windows(
        filter_valid_readings(delivery), condition
    ).withColumns(
        {
            "last_delivery": F.lit(delivery_date),
            "delivery_count": F.lit(1).cast("long"),
            "window_date": utc_date("window_start"),
        }
    )
    return open_windows_table(delivery.sparkSession, table_path).add(
        partials, str(delivery_date)
    )


def open_readings_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the table maintained by ``merge_readings``."""
    return VersionedTable(
        spark,
        table_path,
        _READINGS_SCHEMA,
        ("event_date",),
        _get_latest_versions,
        rebalance=False,
    )


def open_windows_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """Return the table maintained by ``merge_windows``."""
    return VersionedTable(
        spark, table_path, _WINDOWS_SCHEMA, ("window_date",), _merge_partial_windows
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest version and summing the version counts.

    Duplicates are rare, so rows are sorted and aggregated only after the shuffle.
    """
    return (
        rows.withColumn(
            "stretch", timestamp_to_slot("event_time", _TIME_BUCKET_SECONDS)
        )
        .repartition("patient_id", "stretch")
        .groupBy("event_date", "patient_id", "stretch", "event_time")
        .agg(
            F.max(F.struct("received_at", "arrival_id", *VITALS)).alias("latest"),
            F.sum("version_count").alias("version_count"),
        )
        .select("patient_id", "event_time", "latest.*", "version_count", "event_date")
    )


def _merge_partial_windows(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy(
        "patient_id", "window_start", "window_end", "window_date"
    ).agg(
        *merged_measures(HIGH_HEART_RATE),
        F.max("last_delivery").alias("last_delivery"),
        F.sum("delivery_count").alias("delivery_count"),
    )
    return with_mean(merged, HIGH_HEART_RATE)
