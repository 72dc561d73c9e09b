"""Staged overwrites of outputs that other tools read as plain directories.

New output is written to a hidden staging directory and renamed into place once complete, so a
failed run leaves the previous output intact. Between archiving the old output and promoting the new
one, this library's readers fall back to the pending output. Nothing is deleted: replaced output is
archived in a hidden sibling ``_replaced`` directory, subject to the site's retention policy.
Each output assumes a single writer at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardpulse.sources import folders

# Readers split files at row group boundaries. By default, rows this narrow give one group per file.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 250_000}


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new staging directory path that replaces ``target`` on success."""
    target = folders.qualify_path(spark, target)
    _promote_staged_output(spark, target)
    staging_dir = f"{posixpath.dirname(target)}/_staging/{_unique_suffix()}"
    yield staging_dir
    folders.move(spark, staging_dir, _waiting(target))
    _promote_staged_output(spark, target)


def resolve_published_path(spark: SparkSession, target: str) -> str:
    """Return an output's readable path, even if a swap is in progress or was interrupted."""
    pending_path = _waiting(folders.qualify_path(spark, target))
    is_mid_swap = not folders.exists(spark, target) and folders.exists(
        spark, pending_path
    )
    return pending_path if is_mid_swap else target


def publish_table(rows: DataFrame, table: str, *partition_by: str) -> DataFrame:
    """Create or replace a Parquet table from ``rows`` and return the published table."""
    with replacing(rows.sparkSession, table) as staging_dir:
        write_partitioned(rows, staging_dir, *partition_by)
    return read_published(rows.sparkSession, table, rows.schema)


def write_partitioned(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write rows as Parquet to a new directory, partitioned by the given columns."""
    rows.write.options(**_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(folder)


def read_published(
    spark: SparkSession, table: str, schema: StructType | str
) -> DataFrame:
    """Read a published Parquet table, or return an empty DataFrame if it does not exist yet."""
    table = resolve_published_path(spark, table)
    if not folders.exists(spark, table):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(table)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimiser skip execution."""
    return spark.createDataFrame([], schema).limit(0)


def _promote_staged_output(spark: SparkSession, target: str) -> None:
    if folders.exists(spark, _waiting(target)):
        if folders.exists(spark, target):
            parent, name = posixpath.split(target)
            folders.move(spark, target, f"{parent}/_replaced/{_unique_suffix()}/{name}")
        folders.move(spark, _waiting(target), target)


def _waiting(target: str) -> str:
    parent, name = posixpath.split(target)
    return f"{parent}/_complete/{name}"


def _unique_suffix() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
