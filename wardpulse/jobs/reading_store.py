"""Tiered storage for raw readings, with quarantine repair and downsampling of old partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import (
    parse_time_lenient,
    timestamp_to_slot,
    utc_date,
    ntz_to_timestamp,
)
from wardpulse.operators.cleaning import with_event_time
from wardpulse.operators.joins import lookup_join
from wardpulse.operators.sustained import is_run_end
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import (
    with_derived_window_columns,
    measure_columns,
    merged_measures,
)
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import TABLE_SCHEMAS
from wardpulse.sources.scratch import materialise
from wardpulse.sources.versioned import VersionedTable

RAW_RETENTION_DAYS = 2

_SCHEMA = f"""{TABLE_SCHEMAS["vital_readings"]}, event_time timestamp,
    reading_count bigint, sum_heart_rate bigint, max_heart_rate int, min_heart_rate int,
    tier string, reading_date date"""


class ReadingStore:
    """A single readings table partitioned by ``tier`` and date, so moves between tiers are atomic.

    Valid readings start in ``recent`` and invalid ones in ``quarantine``. Downsampling moves old
    readings to ``evidence`` if an alert depends on them, and aggregates the rest into one
    ``summary`` row per window.
    """

    def __init__(
        self, spark: SparkSession, path: str, condition: Condition = HIGH_HEART_RATE
    ):
        self._condition = condition
        self._table = VersionedTable(spark, path, _SCHEMA, ("tier", "reading_date"))

    def add(self, raw_readings: DataFrame, delivery_id: str) -> bool:
        """Append raw readings and return whether ``delivery_id`` was new."""
        return self._table.add(
            _with_partition_columns(with_event_time(raw_readings)), delivery_id
        )

    def readings(self) -> DataFrame:
        """Return the valid readings that are stored at full resolution."""
        df = self._table.read().filter(F.col("tier").isin("recent", "evidence"))
        return df.drop(*measure_columns(self._condition))

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows."""
        df = self._table.read().filter("tier = 'quarantine'")
        return df.drop(*measure_columns(self._condition))

    def windows(self) -> DataFrame:
        """Return all windows, downsampled or not, with ``tier`` and a ``raw_count`` of readings."""
        return self._windows_of(self._table.read())

    def repair(self) -> None:
        """Recover readings quarantined only for their timestamp format, keeping ``time_text``."""
        event_time = parse_time_lenient(F.col("time_text"))
        reparsed = self.quarantine().withColumn("event_time", event_time)
        self._table.add(
            _with_partition_columns(reparsed),
            replacing=lambda part: part["tier"] == "quarantine",
        )

    def thin(self, retention_days: int = RAW_RETENTION_DAYS) -> None:
        """Downsample partitions dated at least ``retention_days`` before the latest arrival.

        Partitions that are already downsampled are left unchanged.
        """
        if retention_days < 1:
            raise ValueError("full_days must be positive")
        df = self._table.read()
        condition = self._condition
        (as_of,) = df.agg(utc_date(ntz_to_timestamp(F.max("received_at")))).first()
        recent_dates = (
            p["reading_date"] for p in self._table.partitions() if p["tier"] == "recent"
        )
        expired_dates = {
            day
            for day in recent_dates
            if as_of - date.fromisoformat(day) >= timedelta(retention_days)
        }
        if not expired_dates:
            return

        slot = timestamp_to_slot("event_time", condition.window_seconds)
        expired = df.filter(
            (F.col("tier") == "recent") & F.col("reading_date").isin(*expired_dates)
        )
        windows = materialise(
            self._windows_of(expired).join(
                self._evidence(df, expired_dates), ["patient_id", "slot"], "left"
            )
        )
        evidence_windows = windows.filter("is_evidence").select(
            "patient_id", "slot", "raw_count"
        )
        evidence = lookup_join(
            expired.withColumn("slot", slot),
            evidence_windows,
            ["patient_id", "slot"],
            fact_count="raw_count",
            spread_by="arrival_id",
        )
        summaries = windows.filter("is_evidence IS NULL").select(
            "patient_id",
            "received_at",
            F.col("window_start").alias("event_time"),
            *measure_columns(condition),
            F.lit("summary").alias("tier"),
            utc_date("window_start").alias("reading_date"),
        )
        retained = evidence.drop("slot").withColumn("tier", F.lit("evidence"))
        self._table.add(
            retained.unionByName(summaries, allowMissingColumns=True),
            replacing=lambda part: part["tier"] == "recent"
            and part["reading_date"] in expired_dates,
        )

    def _evidence(self, df: DataFrame, dates: set[str]) -> DataFrame:
        """Return the windows on or near ``dates`` that belong to a run that raised an alert."""
        condition = self._condition
        max_offset = self._condition.run_windows - 1
        margin_days = (
            timedelta(seconds=condition.run_windows * condition.window_seconds).days + 1
        )
        is_in_range = F.exists(
            F.lit(sorted(dates)),
            lambda day: F.abs(F.date_diff("reading_date", day)) <= margin_days,
        )
        timeline = Timeline("patient_id", back=max_offset, ahead=max_offset)
        flagged = timeline.annotate(
            self._windows_of(df.filter(is_in_range)).filter("elevated"),
            is_alert=is_run_end(timeline, condition.run_windows),
            is_evidence=timeline.count("is_alert", 0, max_offset) > 0,
        )
        return flagged.filter("is_evidence").select("patient_id", "slot", "is_evidence")

    def _windows_of(self, df: DataFrame) -> DataFrame:
        condition = self._condition
        measure_defaults = dict.fromkeys(
            measure_columns(condition), F.col("heart_rate")
        )
        measure_defaults["reading_count"] = F.lit(1)
        windows = (
            df.filter("tier != 'quarantine'")
            .withColumns(
                {
                    name: F.coalesce(name, value)
                    for name, value in measure_defaults.items()
                }
            )
            .groupBy(
                "patient_id",
                timestamp_to_slot("event_time", condition.window_seconds).alias("slot"),
            )
            .agg(
                *merged_measures(condition),
                F.max("received_at").alias("received_at"),
                F.expr("count_if(tier != 'summary') AS raw_count"),
                F.expr(
                    """CASE WHEN any(tier = 'recent') THEN 'recent'
                    WHEN any(tier = 'evidence') THEN 'evidence' ELSE 'summary' END AS tier"""
                ),
            )
        )
        return with_derived_window_columns(windows, condition)


def _with_partition_columns(readings: DataFrame) -> DataFrame:
    not_null_checks = (
        F.col(name).isNotNull() for name in ("patient_id", "heart_rate", "event_time")
    )
    is_valid = F.least(*not_null_checks)
    return readings.withColumns(
        {
            "tier": F.when(is_valid, "recent").otherwise("quarantine"),
            "reading_date": F.when(is_valid, utc_date("event_time")),
        }
    )
