"""Throttle alerts to at most one notification per entity per cooldown period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.sustained import is_run_end
from wardpulse.operators.timeline import Timeline, scan_blocks
from wardpulse.operators.windows import with_window_bounds
from wardpulse.settings import HIGH_HEART_RATE, Condition

COOLDOWN_SECONDS = 600


def apply_cooldown(
    windows: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return alerts at least one cooldown after the previous notification, with ``muted_count``.

    Each notification depends on the previous one. However, the only state a timeline block needs is
    the cooldown remaining at its start, which has only a few possible values. Each block is
    therefore evaluated for every possible state, and the results are chained afterwards.
    """
    if cooldown_seconds <= condition.window_seconds:
        raise ValueError("A cooldown must be longer than one window to mute anything")
    entity = condition.entity
    mean_column = condition.column("avg")
    cooldown_slots = condition.windows_in(cooldown_seconds)

    timeline = Timeline(
        entity, back=condition.run_windows - 1, ahead=cooldown_slots - 1
    )
    alerts = timeline.annotate(
        windows.filter("elevated"),
        is_alert=is_run_end(timeline, condition.run_windows),
        muted_count=timeline.count("is_alert", 1, cooldown_slots - 1),
    ).filter("is_alert")
    blocks = alerts.groupBy(entity, "block").agg(
        F.sort_array(
            F.collect_list(F.struct("slot", mean_column, "muted_count"))
        ).alias("alerts")
    )

    def select_notifications(cooldown_end: Column) -> Column:
        def append_if_allowed(acc: Column, alert: Column) -> Column:
            earliest_slot = F.coalesce(
                F.try_element_at(acc, F.lit(-1))["slot"] + cooldown_slots, cooldown_end
            )
            return F.when(alert["slot"] < earliest_slot, acc).otherwise(
                F.array_append(acc, alert)
            )

        return F.aggregate(
            "alerts", F.array().cast(dict(blocks.dtypes)["alerts"]), append_if_allowed
        )

    def get_next_cooldown_end(cooldown_end: Column) -> Column:
        last_notification = F.try_element_at(
            select_notifications(cooldown_end), F.lit(-1)
        )
        return F.coalesce(last_notification["slot"] + cooldown_slots, cooldown_end)

    def apply_transition(cooldown_end: Column, summary: Column) -> Column:
        remaining_slots = F.greatest(cooldown_end - summary["start"], F.lit(0))
        return F.get(summary["outcomes"], remaining_slots.cast("int"))

    block_start = F.col("block") * timeline.block_slots
    outcomes = F.transform(
        F.sequence(block_start, block_start + cooldown_slots - 1), get_next_cooldown_end
    )
    summaries = blocks.withColumn(
        "summary", F.struct(block_start.alias("start"), outcomes.alias("outcomes"))
    )
    incoming_states = scan_blocks(
        summaries, [entity], F.lit(None).cast("long"), apply_transition
    )
    notifications = blocks.join(incoming_states, [entity, "block"]).select(
        entity, F.inline(select_notifications(F.col("carried")))
    )
    return with_window_bounds(notifications, condition.window_seconds).select(
        entity, "window_start", mean_column, "muted_count"
    )
