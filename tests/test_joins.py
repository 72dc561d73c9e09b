"""Lookup joins broadcast small tables and otherwise salt skewed join keys."""

import pytest
from pyspark.sql import functions as F

from tests.builders import setting, table, to_sorted_tuples
from tests.compare import assert_matches_sql
from wardpulse.operators import joins
from wardpulse.plans import lateness, lateness_sql, reporting, reporting_sql


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with setting(spark, settings):
        yield


def test_broadcast_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(table(spark, [("x",), (None,)], "text string"))
    assert not joins.fits_broadcast(table(spark, [("x" * 1_000,)], "text string"))


def test_skewed_key_is_split_across_partitions(spark, nothing_is_small):
    facts_df = spark.range(9_000).selectExpr("id", "if(id < 3000, -1, id div 5) AS key")
    lookup_df = facts_df.groupBy("key").agg(
        F.count("*").alias("facts"), F.min("id").alias("first")
    )
    joined_df = joins.lookup_join(
        facts_df, lookup_df, ["key"], fact_count="facts", spread_by="id"
    )

    assert to_sorted_tuples(joined_df, "id", "first") == [
        (n, n // 5 * 5 * (n >= 3_000)) for n in range(9_000)
    ]
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1_500


@pytest.mark.parametrize(
    "query, statement",
    [
        (reporting.alert_evidence_readings, reporting_sql.ALERT_EVIDENCE_READINGS),
        (reporting.falls_after_alerts, reporting_sql.FALLS_AFTER_ALERTS),
        (lateness.alert_latency, lateness_sql.ALERT_LATENCY),
    ],
    ids=["evidence", "falls", "latency"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
