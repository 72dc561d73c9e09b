"""Format the staff-facing alert feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.settings import HIGH_HEART_RATE, Condition
from wardpulse.sources.schemas import parse_column_names

# Alert message text. Downstream consumers match on these exact strings.
ALERT_TYPE = ">>> CLINICAL ALERT <<<"
_REASON_TEMPLATE = "Avg HR > {threshold:g} bpm sustained across {windows} consecutive {minutes:g}-min windows"

ALERT_SCHEMA = """
    alert_type string, patient_id string, window_start timestamp, window_end timestamp,
    avg_hr_bpm double, reading_count bigint, max_hr_bpm int, reason string"""


def format_alert_feed(
    alerts: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Convert batch or streaming sustained heart-rate windows to ``ALERT_SCHEMA``.

    The mean is rounded only here, because double rounding would turn 112.449 into 112.5.
    """
    reason = _REASON_TEMPLATE.format(
        threshold=condition.threshold,
        windows=condition.run_windows,
        minutes=condition.window_seconds / 60,
    )
    return alerts.withColumns(
        {
            "alert_type": F.lit(ALERT_TYPE),
            "avg_hr_bpm": F.round(condition.column("avg"), 1),
            "max_hr_bpm": F.col(condition.column("max")),
            "reason": F.lit(reason),
        }
    ).select(*parse_column_names(ALERT_SCHEMA))
