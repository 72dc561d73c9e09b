"""Distributed prefix scans (running aggregates) that avoid sorting all rows in one task.

Rows are scanned within blocks of their order key. Only one total per block is passed to the next
level, and the aggregate of the preceding blocks is joined back to each block's rows. Block
assignment depends only on the key's value, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardpulse.operators.timeline import BLOCK_SLOTS, block_index

# Block size for a global scan, which caps the number of rows in each window partition.
FAN_IN = 4_096


class ScanAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


SUM = ScanAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
PRODUCT = ScanAggregate(F.product, lambda a, b: F.coalesce(a * b, a, b))
MAX = ScanAggregate(F.max, F.greatest)
MIN = ScanAggregate(F.min, F.least)


def with_prefix_scan(
    df: DataFrame,
    output_column: str,
    scan_agg: ScanAggregate,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block_sizes: Sequence[int] = (BLOCK_SLOTS,),
) -> DataFrame:
    """Add the aggregate of ``value`` over all preceding rows with the same keys, or null if none.

    ``order`` is an integer column that is unique within the keys. ``MAX`` of a struct whose first
    field is the order key gives the nearest preceding row. The input is read twice.
    """
    if not block_sizes:
        return df.withColumn(
            output_column,
            scan_agg.aggregate(value).over(_preceding_rows_window(keys, order)),
        )

    block = f"_block{len(block_sizes)}"
    with_blocks = df.withColumn(block, block_index(F.col(order), block_sizes[0]))
    block_totals = with_blocks.groupBy(*keys, block).agg(
        scan_agg.aggregate(value).alias("_total")
    )
    block_prefixes = with_prefix_scan(
        block_totals,
        output_column,
        scan_agg,
        F.col("_total"),
        keys=keys,
        order=block,
        block_sizes=block_sizes[1:],
    )
    return (
        with_blocks.withColumn(
            "_within",
            scan_agg.aggregate(value).over(
                _preceding_rows_window([*keys, block], order)
            ),
        )
        .join(block_prefixes.drop("_total"), [*keys, block])
        .withColumn(
            output_column, scan_agg.join(F.col(output_column), F.col("_within"))
        )
        .drop(block, "_within")
    )


def with_global_prefix_scan(
    df: DataFrame,
    output_column: str,
    scan_agg: ScanAggregate,
    value: Column,
    *,
    order: str,
) -> DataFrame:
    """Apply ``with_prefix_scan`` to a whole DataFrame, without partition keys.

    The range of ``order`` determines how many levels are needed to reduce the data to about
    ``FAN_IN`` totals. Only those totals are scanned in a single task.
    """
    min_order, max_order = df.agg(F.min(order), F.max(order)).first()
    block_sizes = [FAN_IN]
    while (max_order or 0) - (min_order or 0) >= FAN_IN ** (len(block_sizes) + 1):
        block_sizes.append(FAN_IN)
    return with_prefix_scan(
        df,
        output_column,
        scan_agg,
        value,
        keys=(),
        order=order,
        block_sizes=block_sizes,
    )


def with_row_index(df: DataFrame, order: str) -> DataFrame:
    """Add a consecutive, zero-based ``row_index``, ordered by a unique integer column."""
    indexed = with_global_prefix_scan(df, "row_index", SUM, F.lit(1), order=order)
    return indexed.fillna({"row_index": 0})


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
