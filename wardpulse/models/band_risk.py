"""Estimate alert probability by heart-rate band using a Markov chain over consecutive windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.sustained import is_run_end
from wardpulse.operators.timeline import Timeline
from wardpulse.operators.windows import aggregate_windows
from wardpulse.settings import HIGH_HEART_RATE, Condition

BANDS = range(50, 151, 5)

# Absorbing states: the next window is either an alert or missing.
_ALERT, _SILENCE = -1, -2


def count_band_transitions(
    readings: DataFrame, condition: Condition = HIGH_HEART_RATE
) -> DataFrame:
    """Count transitions from non-alert windows by source ``band_bpm`` and ``target`` state."""
    rounded_up = F.ceil(F.col(condition.column("avg")) / BANDS.step) * BANDS.step
    band = F.least(F.greatest(rounded_up, F.lit(BANDS[0])), F.lit(BANDS[-1])).cast(
        "int"
    )
    timeline = Timeline(condition.entity, back=condition.run_windows - 1, ahead=1)
    transitions = timeline.annotate(
        aggregate_windows(readings, condition),
        band_bpm=F.when(is_run_end(timeline, condition.run_windows), _ALERT).otherwise(
            band
        ),
        target=F.coalesce(timeline.at(1, "band_bpm"), F.lit(_SILENCE)),
    )
    return (
        transitions.filter(F.col("band_bpm") != _ALERT)
        .groupBy("band_bpm", "target")
        .count()
    )


def estimate_risk_by_band(
    readings: DataFrame,
    condition: Condition = HIGH_HEART_RATE,
    horizon_seconds: int = 600,
) -> DataFrame:
    """Estimate each band's probability of reaching an alert within the horizon and eventually.

    Spark counts the transitions, and the band-by-band system is solved exactly on the driver.
    """
    transitions = count_band_transitions(readings, condition).collect()
    bands = sorted({band for band, _, _ in transitions})
    state_index = {
        state: index for index, state in enumerate([*bands, _ALERT, _SILENCE])
    }
    counts = np.zeros((len(bands), len(state_index)), dtype=np.int64)
    for band, target, count in transitions:
        counts[state_index[band], state_index[target]] = count

    window_counts = counts.sum(axis=1)
    transition_probs = counts / window_counts[:, np.newaxis]
    band_probs = transition_probs[:, : len(bands)]
    alert_probs = transition_probs[:, state_index[_ALERT]]
    horizon_risk = np.zeros(len(bands))
    for _ in range(condition.windows_in(horizon_seconds)):
        horizon_risk = alert_probs + band_probs @ horizon_risk
    # Every series is finite, so every band reaches an absorbing state and the solution is unique.
    eventual_risk = np.linalg.solve(np.eye(len(bands)) - band_probs, alert_probs).clip(
        horizon_risk, 1
    )

    risks = {
        "band_bpm": pa.array(bands, pa.int32()),
        "window_count": window_counts,
        "risk_10min": horizon_risk,
        "risk_ever": eventual_risk,
    }
    return readings.sparkSession.createDataFrame(pa.table(risks))
