"""Read and write folders of CSV files with headers, using options that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardpulse.functions.clock import TIME_FORMAT
from wardpulse.sources import folders
from wardpulse.sources.file_streams import watch
from wardpulse.sources.publish import resolve_published_path, replacing

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}
WRITE_OPTIONS = _DIALECT
# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is non-empty, so use U+FFFF, a noncharacter reserved for such sentinels.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "nullValue": "\uffff",
    "recursiveFileLookup": "true",
}


def publish_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV, replacing any previous output, and return the result read back."""
    spark = df.sparkSession
    with replacing(spark, folder) as staging_path:
        df.write.options(**WRITE_OPTIONS).csv(staging_path)
    return read_csv(spark, folder, df.schema)


def append_csv_idempotent(df: DataFrame, folder: str, batch_id: int) -> None:
    """Atomically write a micro-batch to its own subfolder, unless it is empty or already written."""
    spark = df.sparkSession
    batch_path = f"{folder}/trigger-{batch_id:08d}"
    if not folders.exists(spark, batch_path) and not df.isEmpty():
        with folders.appearing(spark, batch_path) as staging_path:
            df.hint("rebalance").write.options(**WRITE_OPTIONS).csv(staging_path)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder or file with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .csv(resolve_published_path(spark, folder))
    )


def stream_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the rows that another job appends to a CSV folder."""
    return watch(spark).schema(schema).options(**READ_OPTIONS).csv(folder)
