"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import START, make_reading_series, setting, stored
from wardpulse.jobs import merge
from wardpulse.operators import baseline
from wardpulse.operators.cleaning import filter_timestamped_readings
from wardpulse.operators.rules import apply_rules, load_rules
from wardpulse.operators.sustained import flag_sustained
from wardpulse.operators.windows import aggregate_windows
from wardpulse.plans import detection, intake, modelling, reporting
from wardpulse.sources import deliveries, folders, tables, versioned
from wardpulse.sources.scratch import materialise
from wardpulse.sources.tables import read_table


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_heart_rate_jobs_prune_columns_and_push_down_filters(spark, small_dir, capsys):
    plan = get_executed_plan(
        detection.flagged_windows_backfill(spark, small_dir), capsys
    )
    assert (
        "ReadSchema: struct<time_text:string,patient_id:string,heart_rate:int>" in plan
    )
    assert "PushedFilters: [IsNotNull(heart_rate), IsNotNull(patient_id)]" in plan
    assert plan.count("try_cast") == 1


def test_rules_read_only_referenced_vital_columns(spark, small_dir, capsys):
    rules = load_rules(
        read_table(spark, small_dir, "monitor_rules").where("metric = 'spo2'")
    )
    readings_df = filter_timestamped_readings(
        read_table(spark, small_dir, "vital_readings")
    )
    plan = get_executed_plan(apply_rules(readings_df, rules), capsys)
    assert "ReadSchema: struct<time_text:string,patient_id:string,spo2:int>" in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (intake.clean_readings, 0),
        (detection.all_vitals_windows, 1),
        (detection.flagged_windows_backfill, 2),
        (detection.sustained_three_windows, 2),
        (detection.rule_alerts, 2),
        (reporting.patient_daily_burden, 2),
        (reporting.window_rollup, 2),
        (intake.monitoring_sessions, 3),
        (reporting.threshold_sweep, 4),
        (reporting.window_length_sweep, 4),
        (detection.alert_cooldown_notices, 4),
        (modelling.smoothed_heart_rate, 4),
    ],
)
def test_readings_are_scanned_once_without_python_udfs(
    spark, small_dir, capsys, query, shuffles
):
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, small_dir), capsys)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_single_patient_does_not_cause_partition_skew(spark):
    readings_df = spark.range(0, 100 * 86_400, 30).selectExpr(
        "'P' AS patient_id", "timestamp_seconds(id) AS event_time", "120 AS heart_rate"
    )
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        alerts_df = flag_sustained(aggregate_windows(readings_df)).where(
            "sustained_alert"
        )
        partition_sizes = [
            count
            for _, count in alerts_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100 * 720 - 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_baselines_scan_readings_once_without_python_udfs(
    spark, awkward_dir, capsys, monkeypatch
):
    def explain_and_materialise(df):
        df.explain()
        return materialise(df)

    monkeypatch.setattr(baseline, "materialise", explain_and_materialise)
    modelling.resting_baseline(spark, awkward_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plans)


def test_deliveries_are_written_unsorted_from_small_splits(
    spark, tmp_path, monkeypatch
):
    original_write = deliveries.write_partitioned
    captured_conf = {}

    def capture_conf_and_write(df, *args):
        captured_conf.update(df.sparkSession.conf.getAll)
        original_write(df, *args)

    monkeypatch.setattr(deliveries, "write_partitioned", capture_conf_and_write)
    readings_df = stored(spark.newSession(), make_reading_series("P", [60, 61, 62]))
    daily_deliveries = deliveries.stage_deliveries(
        readings_df, str(tmp_path), ["heart_rate"]
    )
    assert [
        daily_deliveries.read(day).count() for day in daily_deliveries.release()
    ] == [2, 1]
    assert int(captured_conf["spark.sql.maxConcurrentOutputFileWriters"]) > 1
    assert captured_conf["spark.sql.files.maxPartitionBytes"] == "16m"


def get_partitioned_plan(query, spark, data_dir, capsys, monkeypatch):
    """Run a query sized to three partitions per core and return its plan and partition count."""
    expected_count = query(spark, data_dir).count()
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    files = read_table(spark, data_dir, "vital_readings").inputFiles()
    total_bytes = sum(folders.file_size(spark, file) for file in files)
    monkeypatch.setattr(
        tables, "STORED_BYTES_PER_TASK", -(-total_bytes // num_partitions)
    )
    result_df = query(spark, data_dir)
    assert result_df.count() == expected_count
    return get_executed_plan(result_df, capsys), num_partitions


def test_window_length_sweep_partitions_scale_with_input_size(
    spark, small_dir, capsys, monkeypatch
):
    plan, num_partitions = get_partitioned_plan(
        reporting.window_length_sweep, spark, small_dir, capsys, monkeypatch
    )
    assert re.search(
        rf"hashpartitioning\(patient_id#\d+, block#\w+, {num_partitions}\)", plan
    )


def test_merge_readings_shuffles_and_sorts_once(spark, tmp_path, capsys, monkeypatch):
    original_write = versioned.write_partitioned
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df, capsys))
        original_write(df, *args)

    monkeypatch.setattr(versioned, "write_partitioned", capture_plan_and_write)
    merge.merge_readings(
        stored(spark, make_reading_series("P", [60, 61, 62]) * 2),
        START.date(),
        str(tmp_path),
    )
    assert [(plan.count("- Exchange "), plan.count(" Sort [")) for plan in plans] == [
        (1, 1)
    ]
    assert merge.open_readings_table(spark, str(tmp_path)).read().count() == 3


def test_resampling_partitions_scale_with_input_size(
    spark, small_dir, capsys, monkeypatch
):
    plan, num_partitions = get_partitioned_plan(
        intake.resampled_vitals, spark, small_dir, capsys, monkeypatch
    )
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        == [str(num_partitions)] * 2
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_sliding_window_partitions_scale_with_input_size(
    spark, small_dir, capsys, monkeypatch
):
    plan, num_partitions = get_partitioned_plan(
        reporting.sliding_only_alerts, spark, small_dir, capsys, monkeypatch
    )
    assert re.search(
        rf"hashpartitioning\(patient_id#\d+, block#\w+, {num_partitions}\)", plan
    )
