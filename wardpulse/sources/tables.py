"""Batch and streaming readers for the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardpulse.settings import Pace
from wardpulse.sources import folders
from wardpulse.sources.file_streams import watch
from wardpulse.sources.schemas import TABLE_SCHEMAS

STORED_BYTES_PER_TASK = 4 * 1024 * 1024

# Maximum number of files sampled to estimate a table's size.
_MEASURED_FILES = 256


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``NAME.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate the partition count for a stage that needs many times its on-disk size in memory.

    Spark sizes tasks by compressed input alone and never exceeds the session's partition count.
    Returns None to defer to Spark when the input is small or not file-based.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sample = files[:: len(files) // _MEASURED_FILES + 1]
    total_bytes = sum(
        folders.file_size(spark, file) * len(files) // len(sample) for file in sample
    )
    num_partitions = -(-total_bytes // STORED_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a stream whose first micro-batch contains all existing rows."""
    # The file stream source rejects a single file's path but accepts a glob that matches it.
    glob_pattern = get_table_path(data_dir, "{" + name + "}")
    return watch(spark).schema(TABLE_SCHEMAS[name]).parquet(glob_pattern)


def read_readings_stream(spark: SparkSession, folder: str, pace: Pace) -> DataFrame:
    """Stream readings from Parquet files as they arrive in a directory."""
    reader = watch(spark, pace).schema(TABLE_SCHEMAS["vital_readings"])
    return reader.parquet(folder, recursiveFileLookup=True)
