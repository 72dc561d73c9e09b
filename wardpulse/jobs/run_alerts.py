"""Streaming alerts driven by staff-maintained tables: rules for all vitals and per-patient limits.

Both count consecutive breaching windows. Each run is stored as one state row, holding its latest
window and first slot, so a rule's cost does not depend on the run length it requires. Only runs
that can still be extended are kept, and they are committed together with the micro-batch's alerts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.clock import utc_date
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.operators.limits import apply_limits
from wardpulse.operators.rules import RULE_ALERT_COLUMNS, RuleSet
from wardpulse.operators.scans import MAX, with_prefix_scan
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import with_window_bounds
from wardpulse.settings import CATCH_UP, HIGH_HEART_RATE, Condition, Pace
from wardpulse.sources.scratch import materialise
from wardpulse.sources.versioned import MANIFESTS, Transform, VersionedTable
from wardpulse.streaming.rules import detect_rule_breaches
from wardpulse.streaming.running import validate_output_matches_checkpoint
from wardpulse.streaming.sinks import start_foreach_batch
from wardpulse.streaming.windows import closed_windows


class ConsecutiveBreachAlerts:
    """A table of closed windows that end a run of ``run_windows`` consecutive breaches per key.

    ``windows`` is a stream with the key columns, ``slot``, ``window_seconds`` and ``run_windows``.
    ``breach_filter`` selects a micro-batch's breaching windows and may populate their other columns.
    """

    def __init__(
        self,
        windows: DataFrame,
        keys: Sequence[str],
        output_columns: Sequence[str],
        table: str,
        breach_filter: Transform | None = None,
    ):
        self._windows = windows
        self._keys = keys
        self._shown = output_columns
        self._judge = breach_filter
        schema = f"{windows.schema.toDDL()}, first_slot bigint, kind string, window_date date"
        self._table = VersionedTable(
            windows.sparkSession, table, schema, ("kind", "window_date")
        )

    def start(
        self, name: str, checkpoint: str, pace: Pace = CATCH_UP
    ) -> StreamingQuery:
        """Start the streaming query that appends alerts, resuming from the checkpoint."""
        validate_output_matches_checkpoint(
            self._table.spark, self._table.path, MANIFESTS, checkpoint
        )
        return start_foreach_batch(self._windows, self.apply, name, checkpoint, pace)

    def apply(self, windows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's alerts and update the open runs. A replayed batch is a no-op."""
        if self._table.has(batch_id):
            return
        breaches = (
            self._judge(windows).select(*windows.columns) if self._judge else windows
        )
        combined = breaches.withColumn("is_new", F.lit(True)).unionByName(
            self.open_runs(), allowMissingColumns=True
        )
        runs = materialise(self._with_first_slot(combined))

        alerts = runs.filter("is_new AND slot - first_slot + 1 >= run_windows")
        latest_slots = runs.groupBy("window_seconds").agg(F.max("slot").alias("slot"))
        open_runs = runs.join(
            broadcast_if_small(latest_slots), ["window_seconds", "slot"], "semi"
        )
        output_df = alerts.withColumn("kind", F.lit("alert")).unionByName(
            open_runs.withColumn("kind", F.lit("open"))
        )
        output_df = with_window_bounds(output_df, F.col("window_seconds")).select(
            *windows.columns,
            "first_slot",
            "kind",
            utc_date("window_start").alias("window_date"),
        )
        self._table.add(
            output_df, batch_id, replacing=lambda partition: partition["kind"] == "open"
        )

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        alerts = self._table.read().filter("kind = 'alert'")
        return with_window_bounds(alerts, F.col("window_seconds")).select(*self._shown)

    def open_runs(self) -> DataFrame:
        """Return the stored state: the latest window of each run that can still be extended."""
        return self._table.read().filter("kind = 'open'").drop("kind", "window_date")

    def _with_first_slot(self, breaches: DataFrame) -> DataFrame:
        timeline = Timeline(*self._keys, back=1)
        run_start_slot = F.when(
            timeline.at(-1, "slot").isNull(), F.coalesce("first_slot", "slot")
        )
        annotated = timeline.annotate(breaches, opening=run_start_slot).drop("block")
        scanned = with_prefix_scan(
            annotated, "opened", MAX, F.col("opening"), keys=self._keys, order="slot"
        )
        return scanned.withColumn("first_slot", F.coalesce("opening", "opened"))


def rule_alerts(
    readings: DataFrame,
    rule_set: RuleSet,
    table: str,
    delay_seconds: int = HIGH_HEART_RATE.delay_seconds,
) -> ConsecutiveBreachAlerts:
    """Build alerts for every rule in a rule set from one stream of timestamped readings."""
    keys = ("rule_id", "patient_id")
    breaches = detect_rule_breaches(readings, rule_set, delay_seconds).select(
        *keys, "slot", "window_seconds", "run_windows", "avg_value", "reading_count"
    )
    return ConsecutiveBreachAlerts(breaches, keys, RULE_ALERT_COLUMNS, table)


def limit_alerts(
    readings: DataFrame,
    load_limits: Callable[[], DataFrame],
    table: str,
    condition: Condition = HIGH_HEART_RATE,
) -> ConsecutiveBreachAlerts:
    """Build alerts for per-patient limits, including the breached ``hr_limit`` and ``limit_id``.

    Each window is evaluated once, when it closes, against the limits ``load_limits`` returns at
    that time, so new limits take effect without a restart. Only limits for the micro-batch's
    patients are shuffled, and the cost per patient is O(limits + windows), not O(limits * windows).
    """

    def filter_breaches(windows: DataFrame) -> DataFrame:
        batch_patients = broadcast_if_small(windows.select("patient_id"))
        limits = load_limits().join(batch_patients, "patient_id", "semi")
        evaluated = apply_limits(
            windows.drop("hr_limit", "limit_id"), limits, condition
        )
        return evaluated.filter("elevated")

    metric_columns = (condition.column("avg"), "reading_count")
    windows = closed_windows(readings, condition).select(
        "patient_id",
        "slot",
        F.lit(condition.window_seconds).alias("window_seconds"),
        F.lit(condition.run_windows).alias("run_windows"),
        *metric_columns,
        F.lit(condition.threshold).alias("hr_limit"),
        F.lit(None).cast("long").alias("limit_id"),
    )
    output_columns = (
        "patient_id",
        "window_start",
        "window_end",
        *metric_columns,
        "hr_limit",
        "limit_id",
    )
    return ConsecutiveBreachAlerts(
        windows, ("patient_id",), output_columns, table, filter_breaches
    )
