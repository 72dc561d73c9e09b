"""Kaplan-Meier survival analysis of the time to a patient's first alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.operators.scans import PRODUCT, SUM, with_global_prefix_scan
from wardpulse.sources.scratch import materialise


def estimate_survival_curve(first_alerts: DataFrame) -> DataFrame:
    """Estimate the fraction of patients who remain alert-free, by ``monitored_minutes``.

    Return one row for each time at which patients had their first alert (``alerted``) or were
    right-censored (``ended``). Censored patients count as ``at_risk`` until then, so short stays do
    not bias the alert rate downwards.
    """
    event_table = materialise(
        first_alerts.groupBy("monitored_minutes").agg(
            F.count("*").alias("patients"), F.count("first_alert_at").alias("alerted")
        )
    ).withColumn("backwards", -F.col("monitored_minutes"))
    event_table = with_global_prefix_scan(
        event_table, "staying", SUM, F.col("patients"), order="backwards"
    )
    event_table = materialise(
        event_table.withColumn("at_risk", F.col("patients") + F.zeroifnull("staying"))
    )

    conditional_survival = 1 - F.col("alerted") / F.col("at_risk")
    curve = with_global_prefix_scan(
        event_table, "before", PRODUCT, conditional_survival, order="monitored_minutes"
    )
    return curve.select(
        "monitored_minutes",
        "at_risk",
        "alerted",
        (F.col("patients") - F.col("alerted")).alias("ended"),
        PRODUCT.join(F.col("before"), conditional_survival).alias("alert_free_share"),
    )
