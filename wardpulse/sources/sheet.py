"""Reader for the source spreadsheet, whose measurements have no timestamp or patient ID yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.sources import folders
from wardpulse.sources.schemas import (
    FEED_FIELDS,
    SHEET_COLUMN_MAPPING,
    SHEET_HEADER_MAPPING,
    TABLE_SCHEMAS,
)
from wardpulse.sources.scratch import materialise


def read_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Read the spreadsheet as ``row_no`` plus eight measurement and label columns with feed names.

    ``source`` is the stored Parquet table or a single ``.csv`` export with the original headers.
    """
    if not folders.exists(spark, source):
        raise FileNotFoundError(
            f"No spreadsheet at {source}. Give the Parquet table or a CSV export of the sheet."
        )
    if source.lower().endswith(".csv"):
        return _read_csv_export(spark, source)
    sheet_df = spark.read.schema(TABLE_SCHEMAS["vitals_sheet"]).parquet(source)
    return sheet_df.withColumnsRenamed(SHEET_COLUMN_MAPPING)


def _read_csv_export(spark: SparkSession, source: str) -> DataFrame:
    raw_df = spark.read.csv(source, header=True, escape='"')
    missing_headers = [
        header for header in SHEET_HEADER_MAPPING if header not in raw_df.columns
    ]
    if missing_headers:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing_headers)}")
    # A single file's splits are numbered in file order, so these IDs increase with the line number.
    # Checkpoint them, as a re-read with a different executor count could split the file differently.
    numbered_df = raw_df.select(
        F.monotonically_increasing_id().alias("row_no"),
        *(
            F.col(f"`{header}`").try_cast(FEED_FIELDS[name]).alias(name)
            for header, name in SHEET_HEADER_MAPPING.items()
        ),
    )
    return materialise(numbered_df)
