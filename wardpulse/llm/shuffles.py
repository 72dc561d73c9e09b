"""Helpers that mitigate shuffle skew and limit a long job's disk usage to that of its largest step."""

from __future__ import annotations

import gc
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.operators.joins import fits_broadcast, sharded_join
from wardpulse.sources.scratch import materialise, new_work_dir

# Keys with at most this many rows are not worth salting.
ROWS_PER_SALT = 1_000

_RELEASE_SECONDS = 5


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared scratch storage and clean up their upstream shuffle files."""
    materialized = materialise(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return materialized


def release_unused(spark: SparkSession) -> None:
    """Force garbage collection so Spark's cleaner promptly frees unreferenced materialized data."""
    gc.collect()
    # The JVM holds dropped objects until Py4J's finalizer thread, which polls once a second, runs.
    finalizer_queue = getattr(spark._jvm._gateway_client, "finalizer_deque", None)
    deadline = time.monotonic() + _RELEASE_SECONDS
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.02)
    spark._jvm.System.gc()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to shared scratch storage as Parquet and read them back.

    Parquet stores narrow rows compactly and provides accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def salted_join(
    facts: DataFrame, summary: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join facts to their summary on ``key``, using the summary's ``n_facts`` to salt skewed keys.

    The summary grows with the corpus, so a shuffle join is used regardless of size.
    """
    return sharded_join(
        facts, materialize(summary), [key], fact_count="n_facts", spread_by=spread_by
    )


def adaptive_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join a narrow, materialized lookup table, broadcasting it if its measured size allows.

    Falls back to ``salted_lookup_join`` otherwise. Unmatched rows are kept with a null value.
    """
    if not fits_broadcast(lookup):
        return salted_lookup_join(rows, lookup, keys, spread_by, "left")
    for key in keys:
        rows = rows.join(F.broadcast(lookup).toDF(key, f"of_{key}"), key, "left")
    return rows


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a two-column lookup table on each column in ``keys``, adding its value as ``of_<key>``.

    Join keys may be arbitrarily skewed, such as the representative id of a large duplicate group.
    Rows with a skewed key are salted by their ``spread_by`` columns, and the lookup row is
    replicated for each salt. ``rows`` is counted before the join, so it should be materialized.
    """
    skewed_keys = _find_skewed_keys(rows, keys)
    n_salts = F.coalesce("_salts", F.lit(1))
    for key in keys:
        salt_counts = skewed_keys.toDF(key, "_salts")
        salted_rows = rows.join(salt_counts, key, "left").select(
            *rows.columns, F.pmod(F.xxhash64(*spread_by), n_salts).alias("_salt")
        )
        replicated_lookup = (
            lookup.toDF(key, f"of_{key}")
            .join(salt_counts, key, "left")
            .select(
                key,
                f"of_{key}",
                F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt"),
            )
        )
        rows = salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
    return rows


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with over a quarter of an average partition's rows, and their salt counts.

    There are fewer than four such keys per partition and key column, which bounds the broadcast.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(rows.count() / (4 * n_partitions), ROWS_PER_SALT)
    key_counts = (
        rows.select(F.explode(F.array(*keys)).alias("key")).groupBy("key").count()
    )
    n_salts = F.ceil(F.col("count") / skew_threshold).alias("salts")
    return F.broadcast(
        stored(key_counts.select("key", n_salts).filter("salts > 1"), "salts")
    )
