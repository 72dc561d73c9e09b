"""Tests that lookup joins distribute skewed keys across partitions without dropping rows."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardpulse.llm.shuffles import (
    salted_lookup_join,
    adaptive_lookup_join,
    release_unused,
    materialize,
)
from wardpulse.operators import joins
from wardpulse.session import create_isolated_session
from wardpulse.sources import folders
from wardpulse.sources.scratch import get_shared_dir

NUM_ROWS = 60_000


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    return create_isolated_session(spark, required=settings)


def test_salted_join_distributes_hot_key_across_partitions(unaided):
    pairs = unaided.range(NUM_ROWS).selectExpr(
        "id AS a", "if(id % 2 = 0, 0, id - 1) AS b"
    )
    lookup = unaided.range(NUM_ROWS).selectExpr("id", "-id")
    joined = salted_lookup_join(pairs, lookup, keys=["a", "b"], spread_by=["a", "b"])
    rows = joined.select(
        "a", "of_a", "of_b", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, -n, (1 - n) * (n % 2)) for n in range(NUM_ROWS)
    ]
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 5


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.BROADCAST_BYTES])
def test_preserves_rows_with_null_or_unmatched_join_keys(
    unaided, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = unaided.range(9_000).selectExpr("id", "nullif(id % 3, 0) AS key")
    lookup = unaided.range(2).selectExpr("id", "'known'")
    actual = (
        adaptive_lookup_join(df, lookup, keys=["key"], spread_by=["id"])
        .select("key", "of_key")
        .collect()
    )
    assert Counter(actual) == dict.fromkeys(
        [(None, None), (1, "known"), (2, None)], 3_000
    )


def test_first_release_deletes_unreferenced_checkpoints(spark):
    get_shared_dir(spark)

    def list_checkpoints():
        return set(
            folders.list_subfolders(spark, spark.sparkContext.getCheckpointDir())
        )

    retained_df = materialize(spark.range(5))
    existing_checkpoints = list_checkpoints()
    unused_df = materialize(spark.range(7))
    new_checkpoints = list_checkpoints() - existing_checkpoints
    assert new_checkpoints
    del unused_df
    release_unused(spark)
    deadline = time.monotonic() + 20
    while new_checkpoints & list_checkpoints() and time.monotonic() < deadline:
        time.sleep(0.5)
    assert not new_checkpoints & list_checkpoints()
    assert retained_df.count() == 5
