"""Estimate each patient's baseline heart rate by iterative sigma clipping.

Clipping runs on a heart-rate histogram rather than on raw readings. It uses integer arithmetic so
that rounding never discards a value that is exactly at the limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.joins import lookup_join
from wardpulse.sources.scratch import materialise

# Values further than this many standard deviations from the mean are discarded.
SIGMAS = 3


def compute_resting_baselines(readings: DataFrame) -> DataFrame:
    """Return each patient's clipped mean and standard deviation, with reading and iteration counts.

    The readings are scanned once. Each iteration then aggregates the histogram rows of patients
    who have not yet converged, so a patient may have any number of distinct heart rates.
    """
    histogram = materialise(
        readings.groupBy("patient_id", "heart_rate").agg(
            F.count("*").alias("frequency")
        )
    )
    inliers = histogram.withColumn("readings", F.lit(None).cast("long"))
    converged = []
    while True:
        moments = materialise(_compute_moments(inliers))
        converged.append(
            moments.filter("is_settled").withColumn(
                "round_count", F.lit(len(converged))
            )
        )
        unconverged = moments.filter("NOT is_settled")
        if unconverged.isEmpty():
            break
        inliers = lookup_join(
            histogram,
            unconverged,
            ["patient_id"],
            fact_count="distinct_rates",
            spread_by="heart_rate",
            store=lambda df: df,
        ).filter(
            F.expr("heart_rate BETWEEN lowest AND highest")
            & _is_within_sigma_limit("heart_rate")
        )

    return reduce(DataFrame.unionByName, converged).selectExpr(
        "patient_id",
        "double(total) / n AS baseline_bpm",
        "sqrt(double(scatter) / n - pow(double(rest) / n, 2)) AS spread_bpm",
        "n AS kept_count",
        "readings - n AS discarded_count",
        "round_count",
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute the moments of each patient's ``n`` values about ``centre``, their rounded mean.

    ``rest`` is the sum of deviations from ``centre``; ``scatter`` is the sum of squared deviations.
    """
    weighted_rate_sql = "cast(frequency AS decimal(19, 0)) * heart_rate"
    return (
        histogram.groupBy("patient_id")
        .agg(
            F.count("*").alias("distinct_rates"),
            F.min("heart_rate").alias("lowest"),
            F.max("heart_rate").alias("highest"),
            F.sum("frequency").alias("n"),
            F.expr("nvl(max(readings), sum(frequency)) AS readings"),
            F.expr(f"sum({weighted_rate_sql}) AS total"),
            F.expr(f"sum({weighted_rate_sql} * heart_rate) AS squares"),
        )
        .withColumn("centre", F.expr("bigint(rint(double(total) / n))"))
        .withColumn("rest", F.expr("total - cast(n AS decimal(19, 0)) * centre"))
        .withColumn("scatter", F.expr("squares - (total + rest) * centre"))
        .withColumn(
            "allowance",
            F.expr(f"{SIGMAS**2} * scatter - {_ceil_correction_sql(SIGMAS**2 + 1)}"),
        )
        .withColumn(
            "is_settled",
            _is_within_sigma_limit("lowest") & _is_within_sigma_limit("highest"),
        )
    )


def _ceil_correction_sql(multiplier: int) -> str:
    return f"(({multiplier} * rest * rest + n - 1) div n)"


def _is_within_sigma_limit(rate_column: str) -> Column:
    """Check ``(n d - rest)^2 <= SIGMAS^2 (n scatter - rest^2)`` for a deviation ``d``.

    Divided by ``n``, the check is still exact in integers and fits 38 digits up to 10^17 readings.
    """
    deviation_sql = f"cast({rate_column} - centre AS decimal(11, 0))"
    return F.expr(f"({deviation_sql} * n - 2 * rest) * {deviation_sql} <= allowance")
