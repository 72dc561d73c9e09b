"""Live monitor that generates alerts from a stream of readings.

By default, a single streaming query writes alerts to a CSV directory. With ``window_table`` there
are two queries: the first appends closed windows to the table, and the second streams from it and
appends the alerts. Readings are then aggregated once regardless of the number of consumers, and
each query can restart independently. With ``bridge_gaps``, a single query maintains a flag history
and writes the alerts for each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.clock import utc_date
from wardpulse.jobs.flag_history import (
    RetentionPolicy,
    FlagHistory,
    TriggerTime,
    wall_clock,
)
from wardpulse.operators.alerts import ALERT_SCHEMA, format_alert_feed
from wardpulse.operators.cleaning import filter_valid_readings
from wardpulse.operators.sustained import require_two_window_run
from wardpulse.operators.windows import window_columns
from wardpulse.settings import HIGH_HEART_RATE, LIVE, Condition, Pace
from wardpulse.sources.csv_folder import append_csv_idempotent
from wardpulse.sources.feed import stream_feed
from wardpulse.streaming.running import (
    ensure_checkpoint_compatible,
    await_queries,
    validate_output_matches_checkpoint,
    run_until_interrupted,
)
from wardpulse.streaming.sinks import FileSink, start_console_sink, print_trigger
from wardpulse.streaming.sustained import flag_sustained_alerts, detect_sustained_alerts
from wardpulse.streaming.windows import closed_windows

# Maximum trigger interval for downstream queries, so they add little to alert latency.
_DOWNSTREAM_TRIGGER_SECONDS = 5


@dataclass(frozen=True)
class MonitorSettings:
    """Configuration for a monitor.

    A checkpoint can only be reused with the same ``condition`` and ``layout``.

    Attributes:
        bridge_gaps: compare each window with the patient's previous window, even across a gap.
        forget_after_seconds: with ``bridge_gaps``, the idle timeout after which a flag expires.
        clock: time source for the idle timeout.
        console: also print windows and alerts to the console. This uses a window table.
        window_table: path of the flagged window table, partitioned by date. Defaults to a path
            under the checkpoint directory when a table is needed.
        name: prefix for the streaming query names.
    """

    condition: Condition = HIGH_HEART_RATE
    pace: Pace = LIVE
    bridge_gaps: bool = False
    forget_after_seconds: float | None = None
    clock: Callable[[int], TriggerTime] = wall_clock
    console: bool = False
    window_table: str | None = None
    name: str = "monitor"

    def __post_init__(self) -> None:
        if self.bridge_gaps:
            require_two_window_run(self.condition)
        elif self.forget_after_seconds:
            raise ValueError("Only a monitor that bridges gaps has a flag to forget")

    @property
    def layout(self) -> str:
        """The query topology these settings select: ``direct``, ``staged`` or ``bridging``."""
        if self.bridge_gaps:
            return "bridging"
        return "staged" if self.window_table or self.console else "direct"


class Monitor:
    """Runs the queries that turn a stream of valid readings into an alert feed in ``output``."""

    def __init__(
        self,
        readings: DataFrame,
        output: str,
        checkpoint: str,
        settings: MonitorSettings | None = None,
    ):
        self.settings = settings = settings or MonitorSettings()
        self._spark = readings.sparkSession
        self._checkpoint = checkpoint
        self._closed = closed_windows(readings, settings.condition)
        self._alert_sink = FileSink(
            f"{settings.name}-alerts", output, f"{checkpoint}/alerts", "csv"
        )
        self._window_sink = FileSink(
            f"{settings.name}-windows",
            settings.window_table or f"{checkpoint}/window_table",
            f"{checkpoint}/windows",
            partition_by=("window_date",),
        )
        if settings.bridge_gaps:
            ttl_seconds = settings.forget_after_seconds
            self.history = FlagHistory(
                readings,
                checkpoint,
                settings.condition,
                self._alert_sink.name,
                expiry=(
                    RetentionPolicy(ttl_seconds, settings.clock)
                    if ttl_seconds
                    else None
                ),
                table=settings.window_table,
                publish=self._publish,
            )

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        feed: str,
        output: str,
        checkpoint: str,
        settings: MonitorSettings | None = None,
        *,
        decompress: bool = True,
    ) -> Monitor:
        """Create a monitor that watches a directory of CSV files and skips invalid records."""
        settings = settings or MonitorSettings()
        raw_readings = stream_feed(spark, feed, settings.pace, decompress=decompress)
        return cls(
            filter_valid_readings(raw_readings, "timestamp"),
            output,
            checkpoint,
            settings,
        )

    def run(self) -> None:
        """Run until interrupted in live mode, otherwise until all available input is processed."""
        if self.settings.pace.is_live:
            run_until_interrupted(self.start())
        else:
            for query in self.start():
                await_queries(query)

    def start(self) -> Iterator[StreamingQuery]:
        """Start and yield the queries one at a time, in dependency order."""
        is_staged = self.settings.layout == "staged"
        if is_staged:
            yield self.start_windows()
        yield self.start_alerts()
        if is_staged and self.settings.console:
            windows = self._followed_windows().select(
                *window_columns(self.settings.condition)
            )
            yield self._view("window", windows)
            yield self._view(
                "alert", self._alert_sink.follow(self._spark, ALERT_SCHEMA)
            )

    def start_windows(self) -> StreamingQuery:
        """Start the query that writes the window table. Requires the ``staged`` layout."""
        self._claim_checkpoint()
        return self._window_sink.start(self._table_rows(), self.settings.pace)

    def start_alerts(self) -> StreamingQuery:
        """Start the query that writes the alert feed."""
        self._claim_checkpoint()
        condition = self.settings.condition
        pace = self.settings.pace
        if self.settings.layout == "bridging":
            validate_output_matches_checkpoint(
                self._spark, self._alert_sink.path, "", self.history.checkpoint
            )
            return self.history.start(pace)
        if self.settings.layout == "staged":
            sustained = self._followed_windows().filter("sustained_alert")
            pace = self._follower_pace()
        else:
            sustained = detect_sustained_alerts(self._closed, condition)
        return self._alert_sink.start(format_alert_feed(sustained, condition), pace)

    def windows(self) -> DataFrame:
        """Return the current contents of the window table, including the three flags."""
        if self.settings.layout == "bridging":
            return self.history.read()
        return self._window_sink.read(self._spark, self._table_rows().schema)

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alert_sink.read(self._spark, ALERT_SCHEMA)

    def _publish(self, flagged: DataFrame, trigger_no: int) -> None:
        settings = self.settings
        alerts = format_alert_feed(
            flagged.filter("sustained_alert"), settings.condition
        )
        append_csv_idempotent(alerts, self._alert_sink.path, trigger_no)
        if settings.console:
            windows = flagged.select(*window_columns(settings.condition))
            print_trigger(f"{settings.name}-window_view", windows, trigger_no)
            print_trigger(f"{settings.name}-alert_view", alerts, trigger_no)

    def _table_rows(self) -> DataFrame:
        if self.settings.layout != "staged":
            raise ValueError("This monitor has no stream for a window table")
        flagged = flag_sustained_alerts(self._closed, self.settings.condition)
        return flagged.withColumn("window_date", utc_date("window_start"))

    def _followed_windows(self) -> DataFrame:
        return self._window_sink.follow(self._spark, self._table_rows().schema)

    def _follower_pace(self) -> Pace:
        pace = self.settings.pace
        if not pace.is_live:
            return pace
        return replace(
            pace, trigger_seconds=min(pace.trigger_seconds, _DOWNSTREAM_TRIGGER_SECONDS)
        )

    def _view(self, kind: str, df: DataFrame) -> StreamingQuery:
        name = f"{self.settings.name}-{kind}_view"
        checkpoint = f"{self._checkpoint}/{kind}_view"
        return start_console_sink(df, name, checkpoint, self._follower_pace())

    def _claim_checkpoint(self) -> None:
        settings = self.settings
        ensure_checkpoint_compatible(
            self._spark, self._checkpoint, settings.layout, settings.condition
        )
