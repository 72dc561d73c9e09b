"""Replay stored data as daily deliveries, ordered by arrival date."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse.functions.clock import utc_date, ntz_to_timestamp
from wardpulse.session import bind_to_session, create_isolated_session
from wardpulse.sources import folders
from wardpulse.sources.file_streams import watch
from wardpulse.sources.publish import write_partitioned

_PARTITION = "delivery"

# Each task writes its date partitions concurrently and only sorts if it exceeds the writer limit.
# Sorted rows take about 20x their on-disk size in memory, so keep input partitions small.
_UNSORTED_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class Deliveries:
    """Daily Parquet deliveries, staged under ``folder`` until they are released to its inbox."""

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def inbox(self) -> str:
        """Input folder for the streaming source."""
        return f"{self.folder}/inbox"

    @property
    def waiting(self) -> str:
        """Staging folder for deliveries that have not been released."""
        return f"{self.folder}/waiting"

    def days(self) -> list[date]:
        """Return the dates of pending deliveries, in order."""
        names = folders.list_subfolders(self.spark, self.waiting)
        return [
            date.fromisoformat(name.removeprefix(f"{_PARTITION}=")) for name in names
        ]

    def deliver(self, day: date) -> None:
        """Move the delivery for ``day`` into the inbox, if it exists."""
        partition_path = f"{self.waiting}/{_PARTITION}={day}"
        if folders.exists(self.spark, partition_path):
            folders.move(self.spark, partition_path, f"{self.inbox}/{day}")

    def release(self) -> Iterator[date]:
        """Move one delivery into the inbox per iteration and yield its date."""
        for day in self.days():
            self.deliver(day)
            yield day

    def stream(self) -> DataFrame:
        """Read the released deliveries as a stream."""
        return (
            watch(self.spark)
            .schema(self.schema)
            .parquet(self.inbox, recursiveFileLookup=True)
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read the released delivery for ``day``, or all released deliveries if omitted."""
        folder = f"{self.inbox}/{day}" if day else self.inbox
        return self.spark.read.schema(self.schema).parquet(
            folder, recursiveFileLookup=True
        )


def stage_deliveries(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str],
    arrival_col: str = "received_at",
) -> Deliveries:
    """Stage the selected columns as deliveries, partitioned by the date of ``arrival_col``."""
    deliveries = Deliveries(rows.sparkSession, folder, rows.select(*columns).schema)
    dated_rows = rows.select(
        *columns, utc_date(ntz_to_timestamp(F.col(arrival_col))).alias(_PARTITION)
    )
    session = create_isolated_session(rows.sparkSession, _UNSORTED_WRITE)
    write_partitioned(
        bind_to_session(session, dated_rows), deliveries.waiting, _PARTITION
    )
    folders.create(deliveries.spark, deliveries.inbox)
    return deliveries
