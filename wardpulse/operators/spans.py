"""Merge neighbouring time spans into runs, episodes or sessions (gaps and islands)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    *,
    reach: int,
    block_size: int,
) -> DataFrame:
    """Merge spans with the same keys where one starts at most ``reach`` after another ends.

    Spans must not overlap. Each covers positions ``first`` to ``last`` within a single ``block`` of
    ``block_size`` positions. ``measures`` maps columns to their aggregate functions.
    ``longest_gap`` is the largest gap in a merged span, including any ``longest_gap`` in the input.

    Spans are merged within blocks first. Only those near a block boundary, at most two per block,
    are then merged across blocks.
    """
    if "longest_gap" not in spans.columns:
        spans = spans.withColumn("longest_gap", F.lit(0))
    block_spans = _merge_within(spans, [*keys, "block"], measures, reach)

    block_start = F.col("block") * block_size
    is_interior = (F.col("first") - reach >= block_start) & (
        F.col("last") + reach < block_start + block_size
    )
    regrouped = block_spans.withColumn("block", F.when(is_interior, F.col("block")))
    return _merge_within(regrouped, [*keys, "block"], measures, reach).drop("block")


def _merge_within(
    spans: DataFrame, partition_keys: list[str], measures: Measures, reach: int
) -> DataFrame:
    span_window = Window.partitionBy(*partition_keys).orderBy("first")
    gap = F.col("first") - F.lag("last").over(span_window)
    return (
        spans.withColumn("_bridged", F.when(gap <= reach, gap))
        .withColumn("_run", F.count_if(F.col("_bridged").isNull()).over(span_window))
        .groupBy(*partition_keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(F.greatest("longest_gap", "_bridged")).alias("longest_gap"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("_run")
    )
