"""Learn per-patient heart-rate thresholds from device-reported labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.values import normalize_label
from wardpulse.settings import HIGH_HEART_RATE


def learn_thresholds(
    readings: DataFrame,
    min_threshold: int = 60,
    max_threshold: int = 160,
    default_threshold: int = HIGH_HEART_RATE.threshold,
) -> DataFrame:
    """Find each patient's in-range integer threshold with the fewest High/Normal label errors.

    Ties are broken by distance to the default, then by the lower threshold. Out-of-range rates are
    clamped, since every threshold classifies them the same way, which leaves at most one row per
    threshold to sort for each patient. The error count changes only at observed rates, so it is
    computed as a running sum over them.
    """
    label = normalize_label("heart_rate_alert")
    clamped_rate = F.least(
        F.greatest("heart_rate", F.lit(min_threshold)), F.lit(max_threshold + 1)
    ).alias("rate")
    label_counts = (
        readings.groupBy("patient_id", clamped_rate)
        .agg(*(F.count_if(label == name).alias(name) for name in ("high", "normal")))
        .filter(F.col("high") + F.col("normal") > 0)
    )

    # ``extra`` is the error count for thresholds from ``rate`` to ``until``, relative to a
    # threshold below all observed rates.
    rate_window = Window.partitionBy("patient_id").orderBy("rate")
    intervals = label_counts.withColumns(
        {
            "extra": F.sum(F.col("high") - F.col("normal")).over(rate_window),
            "until": F.lead("rate", default=max_threshold + 1).over(rate_window) - 1,
        }
    )

    def build_candidate(lower: Column, upper: Column, extra_errors: Column) -> Column:
        threshold = F.least(F.greatest(F.lit(default_threshold), lower), upper)
        distance = F.abs(threshold - default_threshold).alias("distance")
        sort_key = F.struct(
            extra_errors.alias("extra"), distance, threshold.alias("threshold")
        )
        return F.when(lower <= upper, sort_key)

    best_candidate = F.least(
        build_candidate(F.lit(min_threshold), F.min("rate") - 1, F.lit(0).cast("long")),
        F.min(build_candidate(F.col("rate"), F.col("until"), F.col("extra"))),
    )
    default_errors = F.when(
        F.col("rate") > default_threshold, F.col("normal")
    ).otherwise(F.col("high"))
    return intervals.groupBy("patient_id").agg(
        F.sum(F.col("high") + F.col("normal")).alias("labelled_count"),
        best_candidate["threshold"].alias("learned_threshold"),
        (F.sum("normal") + best_candidate["extra"]).alias("error_count"),
        F.sum(default_errors).alias("default_error_count"),
    )
