"""Reports for tuning alert parameters. Each scans the readings once for all parameter values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.values import (
    PLAUSIBLE_RANGES,
    explode_named_rows,
    normalize_label,
)
from wardpulse.operators.joins import fill_grid
from wardpulse.operators.limits import apply_limits
from wardpulse.operators.sustained import is_run_end, flag_sustained
from wardpulse.operators.timeline import BLOCK_SLOTS, Timeline
from wardpulse.operators.windows import (
    merged_measures,
    aggregate_windows,
    with_window_bounds,
    with_mean,
)
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.tables import estimate_partition_count


def sweep_thresholds(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    thresholds: Sequence[float] = range(90, 131, 5),
    run_lengths: Sequence[int] = range(1, 6),
) -> DataFrame:
    """Count alerts, episodes and alerted patients for each threshold and run length.

    For run length ``k``, a window alerts if the minimum of the last ``k`` means exceeds the
    threshold. It is the first alert of its episode if the mean preceding those does not.
    """
    mean_col = condition.column("avg")
    timeline = Timeline(condition.entity, back=max(run_lengths))
    lag_cols = [f"mean_{lag}" for lag in range(max(run_lengths) + 1)]
    history = timeline.annotate(
        aggregate_windows(readings, condition).filter(
            F.col(mean_col) > min(thresholds)
        ),
        **{
            name: F.coalesce(timeline.at(-lag, mean_col), F.lit(-math.inf))
            for lag, name in enumerate(lag_cols)
        },
    )
    run_stats = {
        k: {"lowest": F.least(mean_col, *lag_cols[:k]), "before": F.col(lag_cols[k])}
        for k in run_lengths
    }
    effective_threshold = F.col("threshold") + condition.tolerance
    counts = (
        history.select(condition.entity, explode_named_rows("run_windows", run_stats))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(F.col("lowest") > effective_threshold)
        .groupBy("threshold", "run_windows")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(F.col("before") <= effective_threshold).alias("episode_count"),
            F.count_distinct(condition.entity).alias("patient_count"),
        )
    )
    return fill_grid(counts, {"threshold": thresholds, "run_windows": run_lengths})


def sweep_window_lengths(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    window_lengths: Sequence[int] = (30, 60, 120, 300, 600),
) -> DataFrame:
    """Report window sparsity and alert counts for each window length.

    Readings are pre-aggregated into panes whose size divides every length, then merged into windows.
    """
    pane_seconds = math.gcd(*window_lengths)
    lookback = (condition.run_windows - 1) * max(window_lengths) // pane_seconds
    # Align blocks so that no window of any length crosses a block boundary.
    alignment = math.lcm(*window_lengths) // pane_seconds
    timeline = Timeline(
        condition.entity,
        back=lookback,
        block_slots=alignment * math.ceil(max(BLOCK_SLOTS, lookback) / alignment),
    )
    panes = timeline.split(
        aggregate_windows(readings, replace(condition, window_seconds=pane_seconds)),
        estimate_partition_count(readings),
    )

    panes_per_window = (F.col("window_seconds") / pane_seconds).cast("long")
    windows = _merge_panes(
        panes.withColumn("window_seconds", F.explode(F.lit(list(window_lengths)))),
        condition,
        F.floor(F.col("slot") / panes_per_window),
        "window_seconds",
    )
    is_alert = is_run_end(
        Timeline(condition.entity, "window_seconds"), condition.run_windows
    )
    flagged = windows.withColumn("is_alert", is_alert).withColumn(
        "slot", F.col("slot") * panes_per_window
    )
    counts = (
        timeline.rejoin(flagged)
        .groupBy("window_seconds")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(F.col("reading_count") == 1).alias("single_reading_windows"),
            F.count_if("elevated").alias("elevated_count"),
            F.count_if("is_alert").alias("alert_count"),
            F.count_distinct(F.when(F.col("is_alert"), F.col(condition.entity))).alias(
                "patient_count"
            ),
        )
    )
    return fill_grid(counts, {"window_seconds": window_lengths})


def compare_sliding_windows(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE, slide_seconds: int = 30
) -> DataFrame:
    """Count sliding-window, tumbling-window and unconfirmed alerts per patient.

    A sliding alert is unconfirmed if its window overlaps none of the windows that make up a
    tumbling alert.
    """
    panes_per_window, remainder = divmod(condition.window_seconds, slide_seconds)
    if remainder:
        raise ValueError("slide_seconds must divide the window length")
    run_length = condition.run_windows
    # Each slot is one slide interval here, and a window is keyed by its first pane.
    lookback = run_length * panes_per_window - 1
    timeline = Timeline(
        condition.entity, back=lookback, ahead=lookback + panes_per_window - 1
    )
    panes = timeline.split(
        aggregate_windows(readings, replace(condition, window_seconds=slide_seconds)),
        estimate_partition_count(readings),
    )
    windows = _merge_panes(
        panes.withColumn("shift", F.explode(F.lit(list(range(panes_per_window))))),
        condition,
        F.col("slot") - F.col("shift"),
    )

    tumbling_elevated = F.col("elevated") & (F.col("slot") % panes_per_window == 0)
    flagged = windows.withColumns(
        {
            "sliding": is_run_end(timeline, run_length),
            "tumbling": tumbling_elevated
            & (
                timeline.count(
                    tumbling_elevated, (1 - run_length) * panes_per_window, 0
                )
                == run_length
            ),
        }
    ).withColumn(
        "confirmed", timeline.count("tumbling", 1 - panes_per_window, lookback) > 0
    )
    return (
        timeline.rejoin(flagged)
        .groupBy(condition.entity)
        .agg(
            F.count_if("sliding").alias("sliding_alerts"),
            F.count_if("tumbling").alias("tumbling_alerts"),
            F.count_if(F.col("sliding") & ~F.col("confirmed")).alias(
                "unconfirmed_alerts"
            ),
        )
    )


def find_suppressed_spikes(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return windows with a high reading that are not part of a sustained run, with their peak."""
    window_seconds = condition.window_seconds
    peak_col = condition.column("max")
    # Encode value and time in one number whose maximum is the earliest occurrence of the peak.
    # Unlike a struct, it can be aggregated without sorting the readings.
    offset_seconds = F.pmod(F.unix_seconds("event_time"), F.lit(window_seconds))
    spike_windows = aggregate_windows(
        readings,
        condition,
        peak_rank=F.max(
            F.col(condition.metric).cast("long") * window_seconds - offset_seconds
        ),
        high_count=F.count_if(condition.exceeded_by(condition.metric)),
    ).filter(condition.exceeded_by(peak_col))

    context_windows = condition.run_windows - 1
    timeline = Timeline(condition.entity, back=context_windows, ahead=context_windows)
    suppressed = timeline.annotate(
        spike_windows,
        is_alert=is_run_end(timeline, condition.run_windows),
        is_sustained=timeline.count("is_alert", 0, context_windows) > 0,
    ).filter(~F.col("is_sustained"))
    peak_epoch_seconds = (F.col("slot") + F.col(peak_col)) * window_seconds - F.col(
        "peak_rank"
    )
    return with_window_bounds(suppressed, window_seconds).select(
        condition.entity,
        "window_start",
        F.when(F.col("elevated"), "lone_window")
        .otherwise("averaged_out")
        .alias("spike_kind"),
        "reading_count",
        "high_count",
        condition.column("avg"),
        F.col(peak_col).alias(condition.column("peak")),
        F.timestamp_seconds(peak_epoch_seconds).alias("peak_time"),
    )


def score_detectors(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of three detectors against device labels.

    A window is positive if most of its labelled readings are high. Unlabelled windows are excluded.
    """
    label = normalize_label("heart_rate_alert")
    vote = F.when(label == "high", 1).when(label == "normal", -1)
    windows = flag_sustained(
        aggregate_windows(readings, condition, votes=F.sum(vote)), condition
    )

    actual = F.col("votes") > 0
    detectors = {
        "any_reading": condition.exceeded_by(condition.column("max")),
        "window_mean": F.col("this_elevated"),
        "sustained": F.col("sustained_alert"),
    }
    totals = windows.agg(
        *(
            F.struct(
                F.count_if(predicted & actual).alias("true_positives"),
                F.count_if(predicted & ~actual).alias("false_positives"),
                F.count_if(~predicted & actual).alias("false_negatives"),
                F.count_if(~predicted & ~actual).alias("true_negatives"),
            ).alias(name)
            for name, predicted in detectors.items()
        )
    )
    detector_rows = explode_named_rows(
        "detector", {name: {"counts": F.col(name)} for name in detectors}
    )
    tp = F.col("counts.true_positives")
    return totals.select(detector_rows).select(
        "detector",
        "counts.*",
        F.try_divide(tp, tp + F.col("counts.false_positives")).alias("precision_share"),
        F.try_divide(tp, tp + F.col("counts.false_negatives")).alias("recall_share"),
    )


def audit_limits(
    readings: DataFrame, limits: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Count the windows each patient-specific limit applied to and the alerts it added or silenced.

    The baseline is the condition's default threshold. ``finding`` is ``incomplete`` if the patient
    or effective time is missing, ``implausible`` if the limit is outside the plausible heart rate
    range, ``unused`` if it applied to no window, and null for a valid entry.
    """
    run_length = condition.run_windows
    timeline = Timeline(condition.entity, back=run_length - 1)
    limit_stats = (
        timeline.annotate(
            apply_limits(aggregate_windows(readings, condition), limits, condition),
            by_limit=is_run_end(timeline, run_length),
            by_default=is_run_end(
                timeline, run_length, condition.exceeded_by(condition.column("avg"))
            ),
        )
        .groupBy("limit_id")
        .agg(
            F.count("*").alias("window_count"),
            F.count_if(F.col("by_limit") & ~F.col("by_default")).alias("added_alerts"),
            F.count_if(F.col("by_default") & ~F.col("by_limit")).alias(
                "silenced_alerts"
            ),
        )
    )
    finding = (
        F.when(F.isnull("patient_id") | F.isnull("effective_at"), "incomplete")
        .when(
            ~F.col("hr_limit").between(*PLAUSIBLE_RANGES["heart_rate"]), "implausible"
        )
        .when(F.isnull("window_count"), "unused")
    )
    return limits.join(limit_stats, "limit_id", "left").select(
        "limit_id",
        "patient_id",
        "hr_limit",
        *(
            F.zeroifnull(name).alias(name)
            for name in limit_stats.drop("limit_id").columns
        ),
        finding.alias("finding"),
    )


def _merge_panes(
    panes: DataFrame, condition: Condition, slot: Column, *extra_keys: str
) -> DataFrame:
    """Aggregate the panes of a split timeline into windows within each block."""
    merged = panes.groupBy(
        condition.entity, "block", *extra_keys, slot.alias("slot")
    ).agg(*merged_measures(condition))
    return with_mean(merged, condition).withColumn(
        "elevated", condition.exceeded_by(condition.column("avg"))
    )
