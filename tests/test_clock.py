"""Timestamps are parsed, formatted and bucketed in UTC, regardless of the session time zone."""

import itertools
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.builders import setting, table, to_sorted_tuples
from wardpulse.functions.clock import (
    format_time,
    parse_time,
    timestamp_to_slot,
    utc_date,
    to_epoch_seconds,
)

VALID_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00",
    "9999-12-31 23:59:59",
]


def make_text_df(spark, values):
    return table(spark, [(value,) for value in values], "text string").repartition(2)


def test_valid_timestamps_parse_as_utc_and_round_trip(spark):
    parsed_df = make_text_df(spark, VALID_TIMESTAMPS).withColumn(
        "time", parse_time(F.col("text"))
    )
    actual = to_sorted_tuples(
        parsed_df.select(format_time(F.col("time")).alias("a"), F.unix_seconds("time"))
    )
    assert actual == [
        (text, datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())
        for text in VALID_TIMESTAMPS
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_timestamps_parse_to_null_without_raising(spark, ansi):
    with setting(spark, {"spark.sql.ansi.enabled": ansi}):
        invalid_df = make_text_df(
            spark, [*INVALID_TIMESTAMPS, "0000-01-01 00:00:00", "+025-03-01 00:00:00"]
        )
        assert invalid_df.filter(parse_time(F.col("text")).isNotNull()).collect() == []


def test_validation_matches_python_for_all_two_character_mutations(spark):
    def is_valid_timestamp(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat(" ") == text
        except ValueError:
            return False

    tokens = ["", *"019 -:+.TZ\t\x7fé", "00"]
    mutations = set()
    for original in ("2025-03-01 10:20:30", "0001-10-31 00:00:00"):
        for positions in itertools.combinations(range(len(original)), 2):
            for replacements in itertools.product(tokens, repeat=2):
                edits = dict(zip(positions, replacements))
                mutations.add(
                    "".join(
                        edits.get(*indexed_char) for indexed_char in enumerate(original)
                    )
                )
    accepted_df = make_text_df(spark, mutations).filter(
        parse_time(F.col("text")).isNotNull()
    )
    assert {text for (text,) in accepted_df.collect()} == set(
        filter(is_valid_timestamp, mutations)
    )


def test_fractional_seconds_and_slots_round_down_before_and_after_epoch(spark):
    times = [datetime(1969, 12, 31, 23, 58), datetime(1969, 12, 31, 23, 59, 59, 1)]
    times += [datetime(1970, 1, 1, 0, 1, 59, 999_999), datetime(1970, 1, 1, 0, 2)]
    df = table(spark, [(time,) for time in times], "time timestamp_ntz")
    epoch_seconds = to_epoch_seconds(F.col("time"))
    timestamp = F.timestamp_seconds(epoch_seconds)
    assert to_sorted_tuples(
        df.select(
            epoch_seconds, timestamp_to_slot(timestamp, 120), utc_date(timestamp)
        ).toDF(*"abc")
    ) == [
        (-120, -1, date(1969, 12, 31)),
        (-1, -1, date(1969, 12, 31)),
        (119, 0, date(1970, 1, 1)),
        (120, 1, date(1970, 1, 1)),
    ]
