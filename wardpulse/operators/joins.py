"""Broadcast and salted joins that handle any input size and key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.sources.scratch import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SHARD = 1_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.coalesce(F.octet_length(F.to_json(name)), F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise joins shuffle as usual."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    fact_count: str,
    spread_by: str,
    store: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Inner join a large, possibly skewed fact table to a lookup with a few rows per join key.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled,
    with hot keys salted into shards. ``fact_count`` names the lookup column holding the number of
    facts per key. ``spread_by`` names the fact column hashed for the salt, which should vary within
    a key. The lookup is read several times, so it is first materialised with ``store``.
    """
    lookup = store(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup.drop(fact_count)), list(on))
    return sharded_join(facts, lookup, on, fact_count=fact_count, spread_by=spread_by)


def sharded_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    fact_count: str,
    spread_by: str,
) -> DataFrame:
    """Run the salted shuffle join behind ``lookup_join`` on an already materialised lookup."""
    lookup = lookup.withColumn("_shards", F.ceil(F.col(fact_count) / ROWS_PER_SHARD))
    hot_keys = lookup.filter(F.col("_shards") > 1).select(*on, "_shards").distinct()
    fact_salt = F.coalesce(F.pmod(F.xxhash64(spread_by), "_shards"), F.lit(0))
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    return (
        facts.join(broadcast_if_small(hot_keys), list(on), "left")
        .withColumn("_shard", fact_salt)
        .join(lookup.withColumn("_shard", lookup_salts), [*on, "_shard"])
        .drop("_shard", "_shards", fact_count)
    )


def fill_grid(counts: DataFrame, axes: Mapping[str, Sequence]) -> DataFrame:
    """Return one row per combination of ``axes`` values, filling missing counts with zero.

    ``counts`` holds at most one row per combination, which bounds the broadcast size.
    """
    grid = counts.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.join(F.broadcast(counts), list(axes), "left").fillna(0)
