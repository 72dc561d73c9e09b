"""Tests that writes are atomic and merges apply exactly once, wherever a run crashes."""

import itertools
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import count_written_rows, table, to_sorted_tuples
from wardpulse.sources import folders
from wardpulse.sources.publish import publish_table, read_published, replacing
from wardpulse.sources.versioned import FOLDERS_PER_COMPACTION, VersionedTable

SCHEMA = "key string, total bigint, part int"


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


def make_totals_table(spark, target):
    def sum_totals(df):
        return df.groupBy("key", "part").agg(F.sum("total").alias("total"))

    return VersionedTable(spark, target, SCHEMA, ("part",), sum_totals)


def add(spark, target, change, rows):
    return make_totals_table(spark, target).add(table(spark, rows, SCHEMA), change)


def run_with_crash_at(crash_step, monkeypatch, job):
    """Run a job, crashing before the given rename or manifest write. Return whether it crashed."""
    step_counter = itertools.count()

    def inject_crash(func):
        def wrapper(*args):
            if next(step_counter) == crash_step:
                raise SimulatedCrash
            func(*args)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("move", "write_text"):
            patch.setattr(folders, name, inject_crash(getattr(folders, name)))
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    target = f"{tmp_path}/out"
    publish_table(spark.range(3), target)
    with pytest.raises(SimulatedCrash), replacing(spark, target) as staging_dir:
        spark.range(9).write.parquet(staging_dir)
        raise SimulatedCrash
    assert spark.read.parquet(target).count() == 3


def test_replaced_output_is_backed_up(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("mine")
    assert publish_table(spark.range(2), f"{tmp_path}/out").count() == 2
    assert [
        file.read_text() for file in tmp_path.glob("_replaced/*/out/notes.txt")
    ] == ["mine"]


def test_merge_upserts_without_rewriting_other_partitions(spark, tmp_path):
    target = str(tmp_path)
    assert add(spark, target, "monday", [("a", 1, 1), ("b", 1, 2), ("c", 1, 2)])
    original_files = sorted(tmp_path.rglob("part=1/*"))

    assert add(
        spark,
        target,
        "tuesday",
        [("b", 10, 2), ("b", 100, 2), ("d", 1, 2), ("e", 1, 3)],
    )
    assert not add(spark, target, "monday", [("a", 1, 1)])
    totals_by_key = dict(
        to_sorted_tuples(make_totals_table(spark, target).read(), "key", "total")
    )
    assert totals_by_key == {"a": 1, "b": 111, "c": 1, "d": 1, "e": 1}
    assert sorted(tmp_path.rglob("part=1/*")) == original_files != []


def test_merge_is_atomic_at_every_crash_point(spark, tmp_path, monkeypatch):
    old_rows = [("a", 1), ("b", 1)]
    new_rows = [("a", 11), ("b", 1), ("c", 1)]
    for step in itertools.count():
        target = f"{tmp_path}/{step}"
        add(spark, target, "monday", [("a", 1, 1), ("b", 1, 1)])
        merge = partial(add, spark, target, "tuesday", [("a", 10, 1), ("c", 1, 2)])
        if not run_with_crash_at(step, monkeypatch, merge):
            break
        assert to_sorted_tuples(
            make_totals_table(spark, target).read(), "key", "total"
        ) in (old_rows, new_rows)
        merge()
        assert (
            to_sorted_tuples(make_totals_table(spark, target).read(), "key", "total")
            == new_rows
        )
    assert step == 2


def test_publish_is_atomic_at_every_crash_point(spark, tmp_path, monkeypatch):
    for step in itertools.count():
        target = f"{tmp_path}/{step}/out"
        publish_table(spark.range(1), target)
        if not run_with_crash_at(
            step, monkeypatch, partial(publish_table, spark.range(2), target)
        ):
            break
        assert read_published(spark, target, "id bigint").count() in (1, 2)
        assert publish_table(spark.range(3), target).count() == 3
    assert step == 3


def test_small_commits_are_compacted_without_rewriting_large_commit(spark, tmp_path):
    target = str(tmp_path)
    add(spark, target, 0, [(f"key {i}", 1, 1) for i in range(20_000)])
    snapshot_df = make_totals_table(spark, target).read()
    for batch_id in range(1, FOLDERS_PER_COMPACTION + 1):
        add(spark, target, batch_id, [("key 0", 1, 1)])
    assert not add(spark, target, 3, [("key 0", 1, 1)])

    totals_table = make_totals_table(spark, target)
    assert len(totals_table.read().inputFiles()) == 2
    assert len(totals_table.unused_folders()) == FOLDERS_PER_COMPACTION
    assert count_written_rows(tmp_path) == 20_000 + FOLDERS_PER_COMPACTION + 1
    totals_table.compact()
    assert len(totals_table.read().inputFiles()) == 1
    assert to_sorted_tuples(totals_table.read().filter("total > 1")) == [
        ("key 0", FOLDERS_PER_COMPACTION + 1, 1)
    ]
    assert snapshot_df.filter("total = 1").count() == 20_000
