"""Reports that describe and compare patients over their full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import HOUR_SECONDS
from wardpulse.functions.values import (
    finite_or_null,
    explode_named_rows,
    normalize_label,
)
from wardpulse.operators.medians import compute_median_bounds
from wardpulse.operators.sustained import flag_sustained
from wardpulse.operators.windows import aggregate_windows
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import VITALS

NO_DISEASE = "(none)"


def alert_rates_by_disease(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Compute alerts per monitored hour, grouping patients by their most frequent disease label."""
    entity = condition.entity
    patient_diseases = (
        readings.groupBy(entity, normalize_label("predicted_disease").alias("disease"))
        .count()
        .groupBy(entity)
        .agg(
            F.min(F.struct(F.isnull("disease"), -F.col("count"), "disease")).alias(
                "leading"
            )
        )
        .select(
            entity, F.coalesce("leading.disease", F.lit(NO_DISEASE)).alias("disease")
        )
    )
    patient_totals = (
        flag_sustained(aggregate_windows(readings, condition), condition)
        .groupBy(entity)
        .agg(
            F.count("*").alias("windows"), F.count_if("sustained_alert").alias("alerts")
        )
    )
    windows_per_hour = HOUR_SECONDS / condition.window_seconds
    return (
        patient_totals.join(patient_diseases, entity)
        .groupBy("disease")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if(F.col("alerts") > 0).alias("alerted_patients"),
            F.sum("windows").alias("window_count"),
            F.sum("alerts").alias("alert_count"),
            (windows_per_hour * F.sum("alerts") / F.sum("windows")).alias(
                "alerts_per_hour"
            ),
        )
    )


def compute_median_vitals(readings: DataFrame, min_readings: int = 12) -> DataFrame:
    """Compute each exact ``median_<vital>`` for patients with enough readings and all vitals."""
    vital_rows = {
        index: {"value": finite_or_null(vital)} for index, vital in enumerate(VITALS)
    }
    histogram = (
        readings.select("patient_id", explode_named_rows("vital", vital_rows))
        .filter(F.col("value").isNotNull())
        .groupBy("patient_id", "vital", "value")
        .agg(F.count("*").alias("frequency"))
    )
    median = F.col("lower_median") / 2 + F.col("upper_median") / 2
    return (
        compute_median_bounds(histogram, ["patient_id", "vital"])
        .groupBy("patient_id")
        .agg(
            F.max("value_count").alias("readings"),
            *(
                F.max(F.when(F.col("vital") == index, median)).alias(f"median_{vital}")
                for index, vital in enumerate(VITALS)
            ),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
        .dropna()
    )
