"""Shared reader configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardpulse.settings import CATCH_UP, Pace

# By default Spark skips files more than a week older than the newest one it has seen. That would
# drop backlogs and any files arriving after one with a bad timestamp. This is one million years.
_UNLIMITED_FILE_AGE = "365250000d"


def watch(spark: SparkSession, pace: Pace = CATCH_UP) -> DataStreamReader:
    """Return a stream reader that reads each file once regardless of age, limited by ``pace``."""
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_FILE_AGE, **pace.source_options
    )
