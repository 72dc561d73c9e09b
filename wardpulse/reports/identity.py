"""Reports on patient ids that do not map one-to-one to patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.values import normalize_label
from wardpulse.operators.joins import lookup_join
from wardpulse.operators.windows import second_bitmasks, aggregate_windows
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.scratch import materialise

# Shortest sampling interval of any monitor.
MIN_READING_INTERVAL_SECONDS = 5


def find_id_variants(readings: DataFrame) -> DataFrame:
    """Find ids that differ from their canonical id only in case or leading and trailing spaces.

    The monitor compares ids exactly, so such readings are missing from their patient's windows.
    The canonical id is the most frequent variant, with ties broken by code point order.
    """
    id_variants = materialise(
        readings.groupBy("patient_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn("tidy_id", normalize_label("patient_id"))
        .filter(F.col("tidy_id").isNotNull())
    )
    most_frequent_id = F.min(F.struct(-F.col("reading_count"), "patient_id"))[
        "patient_id"
    ]
    canonical_ids = (
        id_variants.groupBy("tidy_id")
        .agg(
            most_frequent_id.alias("main_patient_id"),
            F.max("reading_count").alias("main_reading_count"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return (
        lookup_join(
            id_variants,
            canonical_ids,
            ["tidy_id"],
            fact_count="spellings",
            spread_by="patient_id",
        )
        .filter(F.col("patient_id") != F.col("main_patient_id"))
        .drop("tidy_id")
    )


def find_shared_ids(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    min_interval_seconds: int = MIN_READING_INTERVAL_SECONDS,
) -> DataFrame:
    """Find ids used by several monitors at once, where one patient's readings can mask another's.

    ``crowded_windows`` have readings in more distinct seconds than one monitor can produce, so
    duplicate readings have no effect. ``least_monitors`` is the minimum number of monitors needed
    for the id's densest window. ``masking_windows`` counts the crowded windows that contain a high
    reading but are not elevated.
    """
    window_seconds = condition.window_seconds
    max_samples_per_monitor = -(-window_seconds // min_interval_seconds)
    distinct_seconds = sum(
        F.bit_count(mask) for mask in second_bitmasks(window_seconds)
    )
    windows = aggregate_windows(
        readings, condition, monitors=F.ceil(distinct_seconds / max_samples_per_monitor)
    )
    is_masking = condition.exceeded_by(condition.column("max")) & ~F.col("elevated")
    return (
        windows.filter(F.col("monitors") > 1)
        .groupBy(condition.entity)
        .agg(
            F.max("monitors").alias("least_monitors"),
            F.count("*").alias("crowded_windows"),
            F.count_if(is_masking).alias("masking_windows"),
            F.min("window_start").alias("shared_from"),
            F.max("window_end").alias("shared_until"),
        )
    )
