"""Approximate ward-wide metrics from sketches whose size is independent of the reading count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    received_time,
    timestamp_to_slot,
    slot_start,
    utc_date,
)
from wardpulse.functions.values import finite_or_null, explode_named_rows
from wardpulse.operators.cleaning import arrival_lag_seconds
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import VITALS

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def estimate_hourly_percentiles(
    readings: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p5, p50 and p95 per hour and vital, with a rank error of 1 / ``accuracy``."""
    hour_start = slot_start(
        timestamp_to_slot("event_time", HOUR_SECONDS), HOUR_SECONDS
    ).alias("hour_start")
    hourly_stats = readings.groupBy(hour_start).agg(
        *(F.count(finite_or_null(vital)).alias(f"count_{vital}") for vital in VITALS),
        *(
            F.percentile_approx(finite_or_null(v), [0.05, 0.5, 0.95], accuracy).alias(v)
            for v in VITALS
        ),
    )
    vital_rows = {
        vital: {
            "value_count": F.col(f"count_{vital}"),
            **{
                name: F.col(vital)[index]
                for index, name in enumerate(("p05", "p50", "p95"))
            },
        }
        for vital in VITALS
    }
    return hourly_stats.select(
        "hour_start", explode_named_rows("metric", vital_rows)
    ).filter(F.col("value_count") > 0)


def estimate_arrival_delay_percentiles(
    readings: DataFrame, allowed_seconds: int = 60, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p95 and p99 delay per arrival date, with a rank error of 1 / ``accuracy``."""
    delays = readings.select(
        utc_date(received_time()).alias("received_date"),
        arrival_lag_seconds().alias("delay"),
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("received_date").agg(
        F.count("*").alias("reading_count"),
        F.count_if(F.col("delay") > allowed_seconds).alias("over_minute_count"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p95_seconds"),
        quantiles[2].alias("p99_seconds"),
    )


def build_hourly_patient_sketches(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Build hourly reading counts and HLL sketches of all patients and above-threshold patients."""
    hour_start = slot_start(
        timestamp_to_slot("event_time", HOUR_SECONDS), HOUR_SECONDS
    ).alias("hour_start")
    # Hash the id because HLL sketches ignore empty strings, and a blank id counts as a patient.
    patient_hash = F.xxhash64(condition.entity)
    elevated_patient_hash = F.when(
        condition.exceeded_by(condition.metric), patient_hash
    )
    return readings.groupBy(hour_start).agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg(patient_hash, _HLL_LG_CONFIG_K).alias("monitored"),
        F.hll_sketch_agg(elevated_patient_hash, _HLL_LG_CONFIG_K).alias("high"),
    )


def estimate_active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per hour and per day by merging the hourly sketches."""
    grains = {
        "hour": {"period_start": F.col("hour_start")},
        "day": {
            "period_start": slot_start(
                timestamp_to_slot("hour_start", DAY_SECONDS), DAY_SECONDS
            )
        },
    }
    return (
        sketches.select("*", explode_named_rows("grain", grains))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("monitored")).alias(
                "monitored_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("high")).alias("high_patients"),
        )
    )
