"""Throttling of a live alert feed to at most one notification per patient per cooldown period."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardpulse.operators.cooldown import COOLDOWN_SECONDS

PandasFrameIterator = Iterator[pd.DataFrame]

# A faulty clock can produce timestamps before Spark's initial watermark or out of bounds for pandas.
# The event time that drives state eviction is clamped to this range.
_MIN_TIMESTAMP = datetime(1970, 1, 2, tzinfo=timezone.utc)
_MAX_TIMESTAMP = datetime(2262, 1, 1, tzinfo=timezone.utc)


def apply_alert_cooldown(
    alerts_df: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Keep alerts that occur at least ``cooldown_seconds`` after the patient's last notification.

    ``alerts_df`` streams a monitor's output, where each micro-batch's alerts are later than all
    previous ones. Each group holds one patient's alerts for one micro-batch, at most one per window.
    A patient's state is evicted once the watermark passes the end of the cooldown.
    """
    if cooldown_seconds < 1:
        raise ValueError("cooldown_seconds must be positive")

    def throttle_alerts(
        _: tuple, pdf_iter: PandasFrameIterator, state: GroupState
    ) -> PandasFrameIterator:
        if state.hasTimedOut:
            state.remove()
            return
        alerts_pdf = pd.concat(pdf_iter, ignore_index=True, copy=False)
        (cooldown_end,) = state.getOption or (alerts_pdf["second"].min(),)
        emit_indices = []
        for epoch_seconds, index in sorted(zip(alerts_pdf["second"], alerts_pdf.index)):
            if epoch_seconds >= cooldown_end:
                emit_indices.append(index)
                cooldown_end = epoch_seconds + cooldown_seconds
        state.update((cooldown_end,))
        state.setTimeoutTimestamp(
            max(cooldown_end, int(_MIN_TIMESTAMP.timestamp())) * 1000
        )
        if emit_indices:
            yield alerts_pdf.take(emit_indices).drop(columns="clock")

    watermarked_df = alerts_df.select(
        "patient_id",
        F.unix_seconds("window_end").alias("second"),
        "avg_hr_bpm",
        F.least(
            F.greatest("window_end", F.lit(_MIN_TIMESTAMP)), F.lit(_MAX_TIMESTAMP)
        ).alias("clock"),
    ).withWatermark("clock", "1 second")
    throttled_df = watermarked_df.groupBy("patient_id").applyInPandasWithState(
        throttle_alerts,
        outputStructType=watermarked_df.drop("clock").schema,
        stateStructType="free_from bigint",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    window_end = F.timestamp_seconds("second").alias("window_end")
    return throttled_df.select("patient_id", window_end, "avg_hr_bpm")
