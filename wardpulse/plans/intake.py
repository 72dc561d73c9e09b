"""Ingestion queries: feed files, cleaning, data quality and daily delivery merges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.jobs import merge
from wardpulse.jobs.backfill import quarantine_rejects
from wardpulse.jobs.ingest import IngestJob
from wardpulse.jobs.reading_store import RAW_RETENTION_DAYS, ReadingStore
from wardpulse.operators.cleaning import filter_timestamped_readings
from wardpulse.operators.resampling import resample
from wardpulse.operators.windows import window_columns
from wardpulse.plans.inputs import (
    MONITORED_COLUMNS,
    stage_daily_deliveries,
    load_raw_readings,
    load_valid_readings,
)
from wardpulse.reports import files, identity, quality, workload
from wardpulse.settings import Pace
from wardpulse.sources.feed import read_feed, restore_feed
from wardpulse.sources.schemas import LABELS, VITALS
from wardpulse.sources.scratch import new_work_dir
from wardpulse.sources.tables import read_table

# Target number of triggers for ingesting the full archive.
_INGEST_TRIGGERS = 3


def feed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived feed files in one batch, with unparseable values as null."""
    feed_dir = new_work_dir(spark, "feed")
    restore_feed(read_table(spark, data_dir, "feed_files"), feed_dir)
    return read_feed(spark, feed_dir)


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived feed over several triggers and aggregate accepted readings by date."""
    work_dir = new_work_dir(spark, "ingest")
    n_files = restore_feed(
        read_table(spark, data_dir, "feed_files"), f"{work_dir}/feed"
    ).count()
    pace = Pace(
        trigger_seconds=None,
        files_per_trigger=math.ceil(n_files / _INGEST_TRIGGERS) or 1,
    )
    job = IngestJob(
        spark,
        f"{work_dir}/feed",
        f"{work_dir}/landing",
        f"{work_dir}/checkpoint",
        pace,
        name=work_dir,
    )
    job.run()
    return (
        job.accepted()
        .groupBy("reading_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.sum("heart_rate").alias("heart_rate_sum"),
        )
    )


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed file: row count, high readings, time range and header validity."""
    return files.profile_files(read_table(spark, data_dir, "feed_files"))


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files that duplicate an earlier file under a new ID, double-counting its rows."""
    return files.find_duplicate_files(read_table(spark, data_dir, "feed_files"))


def feed_backlog_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the monitor's backlog under each files-per-trigger limit."""
    return files.sweep_file_limits(read_table(spark, data_dir, "feed_files"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored readings with their parsed event time."""
    readings = load_valid_readings(spark, data_dir)
    return readings.select("arrival_id", "event_time", "patient_id", *VITALS, *LABELS)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid stored readings, each with all its rejection reasons."""
    table_path = f"{new_work_dir(spark, 'rejects')}/quarantine"
    rejects = quarantine_rejects(load_raw_readings(spark, data_dir), table_path)
    return rejects.select("arrival_id", *MONITORED_COLUMNS, "reasons")


def daily_readings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each date: valid readings, patients, share of high heart rates and time range."""
    return workload.summarise_days(load_valid_readings(spark, data_dir))


def vitals_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw readings by arrival date and vital: missing values, range and spread."""
    return quality.profile_vitals(load_raw_readings(spark, data_dir))


def monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each patient's readings into sessions at 10-minute gaps and report their coverage."""
    return quality.find_sessions(load_valid_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a sensor repeats the same heart rate, and the alerts that depend on them."""
    return quality.find_stuck_sensors(load_valid_readings(spark, data_dir))


def sensor_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts caused or masked by implausible heart rates, such as 0 or 300."""
    return quality.find_sensor_fault_alerts(load_valid_readings(spark, data_dir))


def split_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of an ID that split a patient's readings."""
    return identity.find_id_variants(load_valid_readings(spark, data_dir))


def shared_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by several monitors at once, where one patient's readings mask another's."""
    return identity.find_shared_ids(load_valid_readings(spark, data_dir))


def resent_reading_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily deliveries into a table with one reading per patient and second."""
    work_dir = new_work_dir(spark, "merge")
    columns = ("arrival_id", "received_at", "time_text", "patient_id", *VITALS)
    deliveries = stage_daily_deliveries(spark, data_dir, work_dir, columns)
    for day in deliveries.release():
        merge.merge_readings(deliveries.read(day), day, f"{work_dir}/readings")
    merged = merge.open_readings_table(spark, f"{work_dir}/readings").read()
    return merged.select(
        "patient_id", "event_time", "arrival_id", *VITALS, "version_count"
    )


def window_table_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily deliveries, including all late-arriving readings, into the window table."""
    work_dir = new_work_dir(spark, "merge")
    deliveries = stage_daily_deliveries(spark, data_dir, work_dir)
    for day in deliveries.release():
        merge.merge_windows(deliveries.read(day), day, f"{work_dir}/windows")
    merged = merge.open_windows_table(spark, f"{work_dir}/windows").read()
    return merged.select(*window_columns(), "last_delivery", "delivery_count")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined readings in other timestamp formats and return the changed windows."""
    store = _build_reading_store(spark, data_dir)
    store.repair()
    return quality.find_repair_changes(store.readings())


def readings_retention(
    spark: SparkSession, data_dir: str, full_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Roll up old readings into window summaries, retaining raw data for recent days and alerts."""
    store = _build_reading_store(spark, data_dir)
    store.thin(full_days)
    return store.windows().select(
        "patient_id",
        "window_start",
        "tier",
        "raw_count",
        "reading_count",
        "avg_heart_rate",
        "max_heart_rate",
        "min_heart_rate",
    )


def resampled_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each patient's five vitals every 10 seconds, filling gaps of up to 2 minutes."""
    return resample(filter_timestamped_readings(load_raw_readings(spark, data_dir)))


def _build_reading_store(spark: SparkSession, data_dir: str) -> ReadingStore:
    store = ReadingStore(spark, new_work_dir(spark, "store"))
    store.add(load_raw_readings(spark, data_dir), "all")
    return store
