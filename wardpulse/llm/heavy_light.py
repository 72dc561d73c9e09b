"""Size-aware overlap join (Deng, Tao and Li, 2018) to find sets that share at least two tokens.

*Light* sets enumerate all their two-token subsets and are joined to each other on those subsets.
*Heavy* sets scan the inverted list of each of their tokens and count the matches per set.
Enumeration is quadratic in set size and scanning is linear in list length, so the size boundary
between light and heavy is chosen from a histogram of both costs.

An *entry* is a row for one token of one set:

- ``member`` is the set ID, and ``token`` is the token.
- ``size`` and ``reach`` form the length filter: two entries match only if each one's size is at
  most the other's reach.
- ``cluster`` groups sets that are already known to belong together and are never paired. The
  largest cluster in an inverted list skips scanning it, so the cost of a large group of near
  duplicates is linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.shuffles import salted_join, materialize

# Sets with at least this many tokens are always heavy. Caps histogram size and subsets per set.
ALWAYS_HEAVY = 1024

# Relative cost: a subset is a row that is stored and shuffled twice; a scan step is one comparison.
_STEPS_PER_SUBSET = 16

# Longer inverted lists are split into chunks of this size and scanned by separate tasks.
_LIST_PART = 256


def find_overlapping_pairs(
    entries: DataFrame, boundary: int | None = None
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` from different clusters that match on at least two tokens.

    Sets with fewer than ``boundary`` tokens are light. The boundary affects performance only and
    defaults to the value with the lowest estimated cost. ``entries`` is read twice.
    """
    n_tokens = F.count("*").over(Window.partitionBy("member"))
    candidates = materialize(
        _filter_cross_cluster_entries(entries).withColumn("n_tokens", n_tokens)
    )
    if boundary is None:
        costs = candidates.groupBy(F.least("n_tokens", F.lit(ALWAYS_HEAVY))).agg(
            F.expr(f"sum({_STEPS_PER_SUBSET} * (n_tokens - 1) / 2)"),
            F.expr("sum(if(scans, n_listed, n_scanning) / 2)"),
        )
        boundary = choose_size_boundary(costs.collect())

    flagged = candidates.withColumn("heavy", F.col("n_tokens") >= boundary)
    heavy_pairs = (
        _meetings(flagged)
        .filter("heavy")
        .groupBy("a", "b")
        .count()
        .filter("count >= 2")
    )
    light_pairs = _meetings(
        _filter_cross_cluster_entries(
            materialize(_expand_token_pairs(flagged.filter("NOT heavy")))
        )
    )
    return heavy_pairs.select("a", "b").union(light_pairs.select("a", "b").distinct())


def choose_size_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the smallest size to treat as heavy, given (size, enumeration cost, scan cost)."""
    boundary, cost_delta, min_cost_delta = 0, 0.0, 0.0
    for size, enumeration_cost, scan_cost in sorted(costs):
        cost_delta += enumeration_cost - scan_cost
        if cost_delta < min_cost_delta and size < ALWAYS_HEAVY:
            boundary, min_cost_delta = size + 1, cost_delta
    return boundary


def _expand_token_pairs(entries: DataFrame) -> DataFrame:
    """Return one entry per token pair in each set, with the pair's hash as its ``token``."""
    return (
        entries.groupBy("member", "cluster", "size", "heavy")
        .agg(F.sort_array(F.collect_list(F.struct("token", "reach"))).alias("held"))
        .select("*", F.posexplode("held").alias("place", "one"))
        .withColumn("other", F.expr("explode(slice(held, 1, place))"))
        .withColumn("token", F.xxhash64("one.token", "other.token"))
        .withColumn("reach", F.least("one.reach", "other.reach"))
        .drop("held", "place", "one", "other")
    )


def _filter_cross_cluster_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could match another cluster; ``scans`` flags those on the probe side."""
    token_stats = (
        entries.groupBy("token", "cluster")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("token")
        .agg(
            F.max_by("cluster", "n").alias("largest"),
            F.sum("n").alias("n_facts"),
            F.sum("n").alias("n_listed"),
            (F.sum("n") - F.max("n")).alias("n_scanning"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter("n_scanning > 0 AND least_size <= most_reach")
    )
    return (
        salted_join(entries, token_stats, "token", "member")
        .filter("least_size <= reach AND size <= most_reach")
        .withColumn("scans", F.col("cluster") != F.col("largest"))
        .drop("largest", "least_size", "most_reach")
    )


def _meetings(entries: DataFrame) -> DataFrame:
    """Return one row per member pair and matching token, flagged ``heavy`` if either member is."""
    n_chunks = F.ceil(F.col("n_listed") / _LIST_PART)
    postings = entries.withColumn("part", F.pmod(F.xxhash64("member"), n_chunks))
    probes = entries.filter("scans").withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    join_condition = """
        one.token = other.token AND one.part = other.part
        AND (NOT other.scans OR one.cluster < other.cluster)
        AND one.size <= other.reach AND other.size <= one.reach"""
    return (
        probes.alias("one")
        .join(postings.alias("other"), F.expr(join_condition))
        .selectExpr(
            "least(one.member, other.member) AS a",
            "greatest(one.member, other.member) AS b",
            "one.heavy OR other.heavy AS heavy",
        )
    )
