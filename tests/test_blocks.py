"""Compare block-partitioned operators with plain Python loops over each patient's full history."""

import itertools
import statistics

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_reading,
    make_reading_series,
    table,
    to_sorted_tuples,
    make_usable_df,
)
from wardpulse.operators.cooldown import apply_cooldown
from wardpulse.operators.medians import compute_median_bounds
from wardpulse.operators.scans import MAX, SUM, with_prefix_scan, with_row_index
from wardpulse.operators.smoothing import smooth_windows
from wardpulse.operators.spans import merge_spans
from wardpulse.operators.timeline import BLOCK_SLOTS, Timeline
from wardpulse.operators.windows import aggregate_windows
from wardpulse.reports.quality import find_sessions


def per_patient(values):
    return st.fixed_dictionaries(dict.fromkeys("ABCDEF", values))


SLOTS = per_patient(st.sets(st.integers(-20, 20), min_size=1).map(sorted))
RATES = per_patient(
    st.lists(st.sampled_from([None, 80, 110, 120, 130]), min_size=25, max_size=50)
)

# One continuous three-day episode, offset per patient to vary its alignment with block boundaries.
THREE_DAYS = {
    patient: [None] * offset + [101 + step % 37 for step in range(3 * BLOCK_SLOTS)]
    for offset, patient in enumerate("ABCDE")
}


def make_slot_df(spark, slots):
    rows = [(key, slot) for key in slots for slot in slots[key]]
    return table(spark, rows, "key string, slot bigint")


def make_windows_df(spark, rates, first_window=-15):
    readings = (
        row
        for key in rates
        for row in make_reading_series(key, rates[key], first_window)
    )
    return aggregate_windows(make_usable_df(spark, readings))


def split_at_gaps(positions, max_gap):
    runs = [[positions[0]]]
    for previous, position in itertools.pairwise(positions):
        if position - previous > max_gap:
            runs.append([])
        runs[-1].append(position)
    return runs


def longest_gap(run):
    return max((b - a for a, b in itertools.pairwise(run)), default=0)


@given(SLOTS)
def test_timeline_reads_neighbours_across_block_boundaries(spark, slots):
    timeline = Timeline("key", back=5, ahead=1, block_slots=3)
    actual_df = timeline.annotate(
        make_slot_df(spark, slots),
        before=timeline.count(F.lit(True), -5, -1),
        has_next=timeline.at(1, "slot").isNotNull(),
    )
    assert to_sorted_tuples(actual_df, "key", "slot", "before", "has_next") == [
        (
            key,
            slot,
            sum(slot - 5 <= other < slot for other in key_slots),
            slot + 1 in key_slots,
        )
        for key, key_slots in sorted(slots.items())
        for slot in key_slots
    ]


@pytest.mark.parametrize("fold, plain", [(SUM, sum), (MAX, max)])
@given(SLOTS)
def test_prefix_scan_over_two_block_levels(spark, fold, plain, slots):
    df = make_slot_df(spark, slots)
    value = F.col("slot")
    actual_df = with_prefix_scan(
        df, "x", fold, value, keys=["key"], order="slot", block_sizes=(2, 3)
    )
    assert to_sorted_tuples(actual_df, "key", "slot", "x") == [
        (key, slot, plain(key_slots[:index]) if index else None)
        for key, key_slots in sorted(slots.items())
        for index, slot in enumerate(key_slots)
    ]


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(-9_000, 9_000), min_size=20)
)
def test_row_index_has_no_gaps(spark, numbers):
    indexed_df = with_row_index(table(spark, [(n,) for n in numbers], "n bigint"), "n")
    assert to_sorted_tuples(indexed_df, "row_index", "n") == list(
        enumerate(sorted(numbers))
    )


@given(SLOTS, st.integers(1, 6))
def test_spans_merge_across_blocks(spark, slots, max_gap):
    spans_df = make_slot_df(spark, slots).selectExpr(
        "*", "slot AS first", "slot AS last", "1 AS size"
    )
    blocks_df = Timeline("key", block_slots=4).split(spans_df)
    merged_df = merge_spans(
        blocks_df, ["key"], {"size": F.sum}, reach=max_gap, block_size=4
    )
    assert to_sorted_tuples(
        merged_df, "key", "first", "last", "size", "longest_gap"
    ) == [
        (key, run[0], run[-1], len(run), longest_gap(run))
        for key, key_slots in sorted(slots.items())
        for run in split_at_gaps(key_slots, max_gap)
    ]


@given(
    per_patient(
        st.lists(st.sampled_from([0, 1, 59, 60, 61, 119, 600, 601]), min_size=8)
    )
)
def test_bitmap_sessions_match_sessions_from_sorted_readings(spark, gaps):
    seconds = {
        key: list(itertools.accumulate(key_gaps, initial=-500))
        for key, key_gaps in gaps.items()
    }
    readings = (
        make_reading(key, at(0, second), 70)
        for key in seconds
        for second in seconds[key]
    )
    actual_df = find_sessions(make_usable_df(spark, readings)).drop(
        "empty_window_count"
    )
    assert to_sorted_tuples(actual_df) == [
        (
            key,
            at(0, s[0]),
            at(0, s[-1]),
            len(s),
            longest_gap(s),
            len({x // 120 for x in s}),
        )
        for key, key_seconds in sorted(seconds.items())
        for s in split_at_gaps(key_seconds, 600)
    ]


@given(
    per_patient(
        st.lists(st.integers(-3, 3) | st.integers(-(10**12), 10**12), min_size=1)
    )
)
def test_medians_are_exact(spark, values):
    df = table(
        spark, [(k, v) for k in values for v in values[k]], "key string, value bigint"
    )
    histogram_df = df.groupBy("key", "value").agg(F.count("*").alias("frequency"))
    assert to_sorted_tuples(compute_median_bounds(histogram_df, ["key"])) == [
        (key, len(group), statistics.median_low(group), statistics.median_high(group))
        for key, group in sorted(values.items())
    ]


@given(RATES, st.sampled_from([2, 5]))
@example(THREE_DAYS, 7)
def test_cooldown_persists_across_midnight(spark, rates, cooldown_windows):
    notifications = []
    for key, key_rates in sorted(rates.items()):
        cooldown_end = -99
        for window, pair in enumerate(itertools.pairwise(key_rates), -14):
            if all(rate and rate > 100 for rate in pair):
                if window >= cooldown_end:
                    notifications.append([key, at(window), pair[1], 0])
                    cooldown_end = window + cooldown_windows
                else:
                    notifications[-1][-1] += 1
    actual_df = apply_cooldown(
        make_windows_df(spark, rates), cooldown_seconds=120 * cooldown_windows
    )
    assert to_sorted_tuples(actual_df) == [
        tuple(notification) for notification in notifications
    ]


@given(RATES, st.sampled_from([0.25, 0.9]))
@example(THREE_DAYS, 0.25)
@example(THREE_DAYS, 0.001)
@example(THREE_DAYS, 0.999)
def test_smoothing_matches_ewma_recurrence(spark, rates, weight):
    means, steps = [], []
    for _, series in sorted(rates.items()):
        non_empty_windows = [window for window, rate in enumerate(series) if rate]
        for run in split_at_gaps(non_empty_windows, 2) if non_empty_windows else []:
            means += itertools.accumulate(
                (series[w] for w in run), lambda acc, x: acc + weight * (x - acc)
            )
            steps += range(1, len(run) + 1)
    smoothed_df = smooth_windows(
        make_windows_df(spark, rates), weight=weight, idle_seconds=240
    )
    actual = smoothed_df.orderBy("patient_id", "slot").collect()
    assert [row.step_no for row in actual] == steps
    assert [row.smoothed for row in actual] == pytest.approx(means, rel=1e-11)


def test_smoothing_does_not_chain_sparse_readings_spanning_centuries(spark):
    readings_df = spark.range(100_000).selectExpr(
        "'P' AS patient_id",
        "timestamp_seconds(id * 3 * 86400) AS event_time",
        "70 AS heart_rate",
    )
    steps_df = (
        smooth_windows(aggregate_windows(readings_df))
        .groupBy("step_no", "smoothed")
        .count()
    )
    assert to_sorted_tuples(steps_df) == [(1, 70, 100_000)]
