"""Tests for session configuration, settings validation and the shared scratch directory."""

from datetime import date
from unittest.mock import Mock

import pytest

from tests.builders import make_reading_series, stored, make_watermark_readings
from wardpulse.jobs import backfill, merge
from wardpulse.jobs.ingest import IngestJob
from wardpulse.jobs.monitor import Monitor, MonitorSettings
from wardpulse.operators.preparation import RoundRobinSchedule
from wardpulse.session import open_session, create_isolated_session
from wardpulse.settings import CATCH_UP, Condition, Pace
from wardpulse.sources.scratch import materialise, get_shared_dir, new_work_dir


def cluster_session(conf, master="yarn"):
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_isolated_session_respects_conf_precedence_without_modifying_parent(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    isolated_session = create_isolated_session(
        spark, {configured_key: "3", unset_key: "5"}
    )
    assert (
        isolated_session.conf.get(configured_key),
        isolated_session.conf.get(unset_key),
    ) == ("8", "5")
    assert (
        create_isolated_session(spark, required={configured_key: "3"}).conf.get(
            configured_key
        )
        == "3"
    )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_isolated_session_works_after_attaching_to_running_application(spark):
    attached_session = open_session(settings={"spark.executor.memory": "1234m"})
    assert create_isolated_session(attached_session).range(3).count() == 3


def test_jobs_do_not_modify_shared_session_conf(spark, feed, tmp_path, monkeypatch):
    original_conf = spark.conf.getAll
    conf_snapshots = []

    def capture_conf_after(method):
        def wrapper(*args):
            method(*args)
            conf_snapshots.append(spark.conf.getAll)

        return wrapper

    for name in ("set", "unset"):
        monkeypatch.setattr(
            type(spark.conf), name, capture_conf_after(getattr(type(spark.conf), name))
        )

    readings = make_reading_series("P", [120, 120]) + make_watermark_readings(2)
    feed.drop(readings)
    settings = MonitorSettings(pace=CATCH_UP)
    Monitor.of_folder(
        spark, feed.path, f"{tmp_path}/alerts", f"{tmp_path}/state", settings
    ).run()
    IngestJob(
        spark, feed.path, f"{tmp_path}/landing", f"{tmp_path}/progress", CATCH_UP
    ).run()
    backfill.backfill_windows(stored(spark, readings), f"{tmp_path}/windows")
    merge.merge_windows(stored(spark, readings), date(2025, 3, 1), f"{tmp_path}/merged")
    assert conf_snapshots and all(
        snapshot == original_conf for snapshot in conf_snapshots
    )


def test_cluster_work_dir_uses_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs://ward/shared/"})
    assert new_work_dir(session, "job").startswith("hdfs://ward/shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session({}, master))


def test_materialised_dataframe_is_not_recomputed(spark):
    df = materialise(
        spark.range(1).selectExpr("reflect('java.lang.System', 'nanoTime')")
    )
    assert df.collect() == df.select("*").collect()


@pytest.mark.parametrize(
    "kind, values",
    [
        (Condition, {"window_seconds": 0}),
        (Condition, {"run_windows": 0}),
        (Condition, {"delay_seconds": -1}),
        (Pace, {"files_per_trigger": 0}),
        (Pace, {"trigger_seconds": -1}),
        (RoundRobinSchedule, {"patients": 0}),
        (MonitorSettings, {"forget_after_seconds": 600}),
        (MonitorSettings, {"bridge_gaps": True, "condition": Condition(run_windows=3)}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
