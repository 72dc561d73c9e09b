"""Compute exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.operators.timeline import block_index

# Bands grow by about 6% each, so that fewer than 23,000 of them cover all finite numbers.
_BANDS_PER_LOG_UNIT = 16


def compute_median_bounds(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``value_count`` and middle values, ``lower_median`` and ``upper_median``.

    ``histogram`` has one row per group and finite ``value``, with its ``frequency``. Values are
    bucketed into log-scale bands, and only the bands containing the middle ranks are sorted.
    """
    log_scaled = F.signum("value") * F.log1p(F.abs("value")) * _BANDS_PER_LOG_UNIT
    banded = histogram.withColumn("band", block_index(log_scaled, 1))
    lower_rank = F.shiftright(F.col("value_count") + 1, 1)
    upper_rank = F.shiftright("value_count", 1) + 1

    group_window = Window.partitionBy(*keys)
    median_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("frequency").alias("in_band"))
        .withColumn(
            "below",
            F.sum("in_band").over(group_window.orderBy("band")) - F.col("in_band"),
        )
        .withColumn("value_count", F.sum("in_band").over(group_window))
        .filter(
            (F.col("below") < upper_rank)
            & (F.col("below") + F.col("in_band") >= lower_rank)
        )
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        banded.join(median_bands, [*keys, "band"])
        .withColumn("rank", F.col("below") + F.sum("frequency").over(band_window))
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.min(F.when(F.col("rank") >= lower_rank, F.col("value"))).alias(
                "lower_median"
            ),
            F.min(F.when(F.col("rank") >= upper_rank, F.col("value"))).alias(
                "upper_median"
            ),
        )
    )
