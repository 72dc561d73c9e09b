"""Compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import to_pandas, load_reference_frame
from wardpulse.plans import lateness, modelling
from wardpulse.reports.estimates import (
    estimate_active_patients,
    build_hourly_patient_sketches,
)
from wardpulse.sources.schemas import VITALS


def assert_rank_within_error(values, estimate, quantile, relative_error):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target_rank = quantile * len(values)
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert (
        abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
        <= relative_error * len(values) + 1
    )


def test_hourly_percentiles(spark, data_dir):
    readings = load_reference_frame(data_dir, "timed")
    values = readings.assign(hour=readings.event_time.dt.floor("h")).melt(
        "hour", list(VITALS)
    )
    groups = values[np.isfinite(values.value)].groupby(["hour", "variable"]).value

    actual = to_pandas(modelling.approx_vital_percentiles(spark, data_dir))
    assert len(actual) == groups.ngroups
    for row in actual.itertuples():
        group = groups.get_group((row.hour_start, row.metric))
        assert row.value_count == len(group)
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert_rank_within_error(group, estimate, quantile, 0.01)


def test_arrival_delays(spark, data_dir):
    readings = load_reference_frame(data_dir)
    delays = (
        readings.received_at.dt.floor("s") - readings.event_time
    ).dt.total_seconds()
    delays_by_day = delays.groupby(readings.received_at.dt.date)

    actual = to_pandas(lateness.approx_arrival_delays(spark, data_dir))
    assert len(actual) == delays_by_day.ngroups
    for day, count, over_minute_count, *estimates in actual.itertuples(index=False):
        group = delays_by_day.get_group(day)
        assert (count, over_minute_count) == (len(group), (group > 60).sum())
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            assert_rank_within_error(group, estimate, quantile, 0.001)


def test_active_patients(spark, data_dir):
    readings = load_reference_frame(data_dir)
    periods = pd.concat(
        readings.assign(grain=grain, start=readings.event_time.dt.floor(unit))
        for grain, unit in [("hour", "h"), ("day", "D")]
    ).groupby(["grain", "start"])

    actual = to_pandas(modelling.approx_active_patients(spark, data_dir))
    assert len(actual) == periods.ngroups
    for grain, start, count, *estimates in actual.itertuples(index=False):
        period = periods.get_group((grain, start))
        exact = [
            period.patient_id.nunique(),
            period.patient_id[period.heart_rate > 100].nunique(),
        ]
        assert count == len(period)
        assert estimates == pytest.approx(exact, rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    readings_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS patient_id",
        "timestamp_seconds(id div 300000 * 3600) AS event_time",
        "70 AS heart_rate",
    )
    sketches_df = build_hourly_patient_sketches(readings_df)
    assert all(len(row.monitored) < 17_000 for row in sketches_df.collect())
    day = estimate_active_patients(sketches_df).where("grain = 'day'").first()
    assert (day.monitored_patients, day.high_patients) == pytest.approx(
        (400_000, 0), rel=0.03
    )
