"""Tests comparing catalog queries with DuckDB reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.builders import to_sorted_tuples
from tests.compare import assert_matches_sql
from wardpulse.plans import monitoring, monitoring_sql
from wardpulse.plans.catalog import all_queries

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    # Jobs this small spend most of their time waiting, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        typical_future, edge_case_future, empty_future = (
            pool.submit(check_query, d) for d in (small_dir, awkward_dir, empty_dir)
        )
    typical_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_short_state_ttl_misses_alerts_raised_with_long_ttl(spark, small_dir):
    def replay(ttl_seconds):
        return monitoring.monitor_wall_clock_expiry(
            spark, small_dir, forget_after_seconds=ttl_seconds
        )

    with ThreadPoolExecutor() as pool:
        long_ttl_df, short_ttl_df = pool.map(replay, (600, 0.001))
    assert_matches_sql(long_ttl_df, monitoring_sql.FLAGS_WITHOUT_EXPIRY, small_dir)

    columns = (
        "patient_id",
        "window_start",
        "this_elevated",
        "prev_elevated",
        "sustained_alert",
    )
    row_pairs = zip(
        to_sorted_tuples(long_ttl_df, *columns),
        to_sorted_tuples(short_ttl_df, *columns),
        strict=True,
    )
    flag_changes = {
        (long_ttl_row[2:], short_ttl_row[2:])
        for long_ttl_row, short_ttl_row in row_pairs
        if long_ttl_row != short_ttl_row
    }
    assert (True, True, True) in dict(flag_changes)
    assert all(after == (before[0], False, False) for before, after in flag_changes)


def test_replay_within_state_ttl_bridges_every_gap(spark, awkward_dir):
    flagged_df = monitoring.monitor_wall_clock_expiry(spark, awkward_dir)
    assert_matches_sql(flagged_df, monitoring_sql.FLAGS_WITHOUT_EXPIRY, awkward_dir)


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []
