"""Detect sustained conditions from a table of rules, each with its own vital, window and run length.

The readings are scanned once for all rules. They are aggregated per distinct window length, with
separate columns for each monitored vital, and only then joined to the rules.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot
from wardpulse.functions.values import finite_or_null, explode_named_rows
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import with_window_bounds
from wardpulse.settings import TOLERANCE
from wardpulse.sources.schemas import VITALS
from wardpulse.sources.scratch import materialise

log = logging.getLogger(__name__)

RULE_ALERT_COLUMNS = (
    "rule_id",
    "patient_id",
    "window_start",
    "window_end",
    "avg_value",
    "reading_count",
)


@dataclass(frozen=True)
class RuleSet:
    """A validated snapshot of the rule table. Later edits do not affect a running job."""

    applied: DataFrame
    skipped: DataFrame
    vitals: list[str]
    window_lengths: list[int]
    longest_run: int


def load_rules(rules: DataFrame) -> RuleSet:
    """Validate a rule table and log each skipped rule with all its ``problems``."""
    checks = {
        "inactive": F.col("is_active"),
        "unknown_metric": F.col("metric").isin(*VITALS),
        "unknown_direction": F.col("direction").isin("above", "below"),
        "bad_threshold": finite_or_null("threshold").isNotNull(),
        "bad_window_seconds": F.col("window_seconds") > 0,
        "bad_run_windows": F.col("run_windows") > 0,
    }
    problems = (
        F.when(has_passed, None).otherwise(name) for name, has_passed in checks.items()
    )
    checked = materialise(rules.withColumn("problems", F.concat_ws(",", *problems)))

    skipped = checked.filter(F.col("problems") != "")
    for rule in skipped.toLocalIterator():
        log.warning("Rule %s is skipped: %s", rule.rule_id, rule.problems)

    applied = checked.filter(F.col("problems") == "").drop("problems", "is_active")
    metrics, window_lengths, longest_run = applied.agg(
        F.collect_set("metric"), F.collect_set("window_seconds"), F.max("run_windows")
    ).first()
    return RuleSet(
        applied=broadcast_if_small(applied),
        skipped=skipped,
        vitals=sorted(metrics or VITALS),
        window_lengths=sorted(window_lengths),
        longest_run=longest_run or 1,
    )


def with_rule_slots(readings: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Explode each reading into one row per ``window_seconds`` in use, with its ``slot``."""
    window_lengths = F.lit(rule_set.window_lengths).cast("array<int>")
    return readings.withColumn("window_seconds", F.explode(window_lengths)).withColumn(
        "slot", timestamp_to_slot("event_time", F.col("window_seconds"))
    )


def find_breaching_windows(
    slotted_readings: DataFrame, rule_set: RuleSet, *extra_keys: str
) -> DataFrame:
    """Return one row per rule and window whose mean breaches the rule's threshold."""
    windows = slotted_readings.groupBy(
        "patient_id", "window_seconds", "slot", *extra_keys
    ).agg(
        *(
            F.sum(finite_or_null(vital)).alias(f"sum_{vital}")
            for vital in rule_set.vitals
        ),
        *(
            F.count(finite_or_null(vital)).alias(f"count_{vital}")
            for vital in rule_set.vitals
        ),
    )
    stats_by_vital = {
        vital: {
            "avg_value": F.try_divide(f"sum_{vital}", f"count_{vital}"),
            "reading_count": F.col(f"count_{vital}"),
        }
        for vital in rule_set.vitals
    }
    excess = F.col("avg_value") - F.col("threshold")
    return (
        windows.select(
            "patient_id",
            "window_seconds",
            "slot",
            explode_named_rows("metric", stats_by_vital),
        )
        .join(rule_set.applied, ["window_seconds", "metric"])
        .filter(
            F.when(F.col("direction") == "above", excess).otherwise(-excess) > TOLERANCE
        )
    )


def apply_rules(readings: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return one alert per rule and window that ends ``run_windows`` consecutive breaches."""
    timeline = Timeline("rule_id", "patient_id", back=rule_set.longest_run - 1)
    is_run_start = timeline.at(-1, "slot").isNull()
    run_start_slot = F.max(F.when(is_run_start, F.col("slot"))).over(timeline.order)
    runs = timeline.annotate(
        find_breaching_windows(with_rule_slots(readings, rule_set), rule_set),
        run_length=F.col("slot") - run_start_slot + 1,
    )
    alerts = runs.filter(F.col("run_length") >= F.col("run_windows"))
    return with_window_bounds(alerts, F.col("window_seconds")).select(
        *RULE_ALERT_COLUMNS
    )
