"""Clinical alert review reports: episodes, supporting readings and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.clock import timestamp_to_slot, slot_start
from wardpulse.functions.values import is_fall, plausible_or_null
from wardpulse.operators.joins import lookup_join
from wardpulse.operators.scans import MAX, SUM, with_prefix_scan
from wardpulse.operators.spans import merge_spans
from wardpulse.operators.sustained import is_run_end, flag_sustained
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import aggregate_windows, with_mean
from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import VITALS
from wardpulse.sources.scratch import materialise


def find_episodes(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return one row per run of consecutive elevated windows long enough to raise an alert.

    ``ended_by`` is ``recovery`` if a window immediately follows the run, otherwise ``no_data``.
    """
    entity = condition.entity
    window_seconds = condition.window_seconds
    timeline = Timeline(entity, ahead=1)
    windows = timeline.annotate(
        aggregate_windows(readings, condition), next_slot=timeline.at(1, "slot")
    )
    runs = merge_spans(
        windows.filter("elevated").withColumns(
            {"first": F.col("slot"), "last": F.col("slot")}
        ),
        [entity],
        {
            "reading_count": F.sum,
            condition.column("sum"): F.sum,
            condition.column("max"): F.max,
            "next_slot": F.max,
        },
        reach=1,
        block_size=timeline.block_slots,
    )
    window_count = F.col("last") - F.col("first") + 1
    episodes = materialise(
        runs.filter(window_count >= condition.run_windows).drop("longest_gap")
    )
    numbered = with_prefix_scan(
        episodes, "earlier", SUM, F.lit(1), keys=[entity], order="first"
    )
    has_recovered = F.col("next_slot") > F.col("last")
    return with_mean(numbered, condition).select(
        entity,
        slot_start(F.col("first"), window_seconds).alias("episode_start"),
        slot_start(F.col("last") + 1, window_seconds).alias("episode_end"),
        (F.coalesce("earlier", F.lit(0)) + 1).alias("episode_no"),
        window_count.alias("window_count"),
        "reading_count",
        condition.column("avg"),
        F.col(condition.column("max")).alias(condition.column("peak")),
        F.when(has_recovered, "recovery").otherwise("no_data").alias("ended_by"),
    )


def find_first_alerts(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return the elapsed time and monitored time until each patient's first alert."""
    entity = condition.entity
    windows = aggregate_windows(
        readings, condition, first_reading_at=F.min("event_time")
    )
    is_alert = F.col("sustained_alert")
    block_stats = (
        flag_sustained(windows, condition)
        .withColumn("place", F.row_number().over(Timeline(entity).order))
        .groupBy(entity, "block")
        .agg(
            F.min("first_reading_at").alias("first_reading_at"),
            F.min(F.when(is_alert, F.col("window_end"))).alias("first_alert_at"),
            F.coalesce(F.min(F.when(is_alert, F.col("place"))), F.count("*")).alias(
                "windows"
            ),
        )
    )
    prior_blocks = (
        Window.partitionBy(entity)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    started_at = F.min("first_reading_at")
    alerted_at = F.min("first_alert_at")
    return (
        block_stats.withColumn(
            "alerted_before", F.count("first_alert_at").over(prior_blocks) > 0
        )
        .filter(~F.col("alerted_before"))
        .groupBy(entity)
        .agg(
            started_at.alias("first_reading_at"),
            alerted_at.alias("first_alert_at"),
            (F.unix_seconds(alerted_at) - F.unix_seconds(started_at)).alias(
                "seconds_to_alert"
            ),
            condition.minutes(F.sum("windows")).alias("monitored_minutes"),
        )
    )


def profile_episode_onsets(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    context_windows: int = 5,
) -> DataFrame:
    """Average each vital around episode onset, grouped by ``offset_seconds`` from the onset.

    ``episode_count`` is the number of episodes whose patient has a window at that offset. The means
    weight these windows equally and exclude sensor faults.
    """
    run_length = condition.run_windows
    timeline = Timeline(
        condition.entity,
        back=context_windows + 1,
        ahead=context_windows + run_length - 1,
    )
    is_run_start = ~F.coalesce(timeline.at(-1, "elevated"), F.lit(False))
    is_onset = is_run_start & (
        timeline.count("elevated", 0, run_length - 1) == run_length
    )
    windows = timeline.annotate(
        aggregate_windows(
            readings,
            condition,
            **{f"sound_{v}": F.avg(plausible_or_null(v)) for v in VITALS},
        ),
        onset=F.when(is_onset, F.col("slot")),
        onsets=F.collect_list("onset").over(
            timeline.between(-context_windows, context_windows)
        ),
    )
    offset = (F.col("slot") - F.col("onset")) * condition.window_seconds
    return (
        windows.withColumn("onset", F.explode("onsets"))
        .groupBy(offset.alias("offset_seconds"))
        .agg(
            F.count("*").alias("episode_count"),
            *(F.avg(f"sound_{vital}").alias(f"avg_{vital}") for vital in VITALS),
        )
    )


def find_alert_evidence(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Return one row per alert and contributing reading.

    Adds the alert's ``window_start`` and a ``window_role``, which is ``current`` for a reading in
    the alert's own window, otherwise ``previous``.
    """
    entity = condition.entity
    window_seconds = condition.window_seconds
    run_length = condition.run_windows
    timeline = Timeline(entity, back=run_length - 1, ahead=run_length - 1)
    evidence_windows = (
        timeline.annotate(
            aggregate_windows(readings, condition).filter("elevated"),
            alert_slot=F.when(is_run_end(timeline, run_length), F.col("slot")),
            first_alert=F.min("alert_slot").over(timeline.between(0, run_length - 1)),
            last_alert=F.max("alert_slot").over(timeline.between(0, run_length - 1)),
        )
        .filter(F.col("first_alert").isNotNull())
        .select(entity, "slot", "first_alert", "last_alert", "reading_count")
    )
    slotted = readings.withColumn(
        "slot", timestamp_to_slot("event_time", window_seconds)
    )
    role = F.when(F.col("alert_slot") == F.col("slot"), "current").otherwise("previous")
    return (
        lookup_join(
            slotted,
            evidence_windows,
            [entity, "slot"],
            fact_count="reading_count",
            spread_by="arrival_id",
        )
        .withColumn("alert_slot", F.explode(F.sequence("first_alert", "last_alert")))
        .select(
            *readings.columns,
            slot_start(F.col("alert_slot"), window_seconds).alias("window_start"),
            role.alias("window_role"),
        )
    )


def find_alerts_before_falls(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    lookback_windows: int = 5,
) -> DataFrame:
    """Return each detected fall with the patient's latest prior alert and recent alert count.

    An alert's timestamp is the end of its window. It counts as recent if it is at most
    ``lookback_windows`` window lengths before the fall. Results are precomputed per window to
    avoid a many-to-many join between falls and alerts.
    """
    entity = condition.entity
    window_seconds = condition.window_seconds
    has_falls = F.col("falls") > 0
    windows = aggregate_windows(readings, condition, falls=F.count_if(is_fall()))

    timeline = Timeline(entity, back=condition.run_windows + lookback_windows)
    annotated = timeline.annotate(
        windows.filter(F.col("elevated") | has_falls),
        is_alert=is_run_end(timeline, condition.run_windows),
        recent=timeline.count("is_alert", -lookback_windows, -1),
        recent_at_start=timeline.count("is_alert", -lookback_windows - 1, -1),
    )
    alert_or_fall_windows = materialise(
        annotated.filter(F.col("is_alert") | has_falls).select(
            entity, "slot", "is_alert", "falls", "recent", "recent_at_start"
        )
    )
    alert_time = F.when(
        F.col("is_alert"), slot_start(F.col("slot") + 1, window_seconds)
    )
    alert_history = with_prefix_scan(
        alert_or_fall_windows,
        "last_alert_at",
        MAX,
        alert_time,
        keys=[entity],
        order="slot",
    ).filter(has_falls)

    falls = readings.filter(is_fall()).withColumn(
        "slot", timestamp_to_slot("event_time", window_seconds)
    )
    at_window_start = F.col("event_time") == slot_start(F.col("slot"), window_seconds)
    recent_count = F.when(at_window_start, F.col("recent_at_start")).otherwise(
        F.col("recent")
    )
    return lookup_join(
        falls,
        alert_history,
        [entity, "slot"],
        fact_count="falls",
        spread_by="arrival_id",
    ).select(
        "arrival_id",
        entity,
        F.col("event_time").alias("fall_time"),
        "last_alert_at",
        recent_count.alias("recent_alert_count"),
    )
