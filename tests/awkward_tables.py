"""Small test tables covering edge cases. All patients and texts are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardpulse.sources.schemas import FEED_HEADER, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

MIDNIGHT = datetime(2025, 3, 1)
LAST_ARRIVAL = MIDNIGHT + timedelta(hours=26)

EDGE_CASE_IDS = [
    "",
    " ",
    "p1",
    "P1 ",
    "a,b",
    '"q"',
    "two\nlines",
    "a\\b",
    "null",
    "#1",
    "Ünï",
    "😀",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "no sync",
    "2025-03-01 27:46:30",
    "2025-03-01 24:00:00",
    "2025-03-01 00:00:60",
    "2025-02-29 10:00:00",
    "2025-3-1 0:0:0",
    " 2025-03-01 00:00:00",
    "2025-03-01 00:00:00\n",
    "2025-03-01T00:00:00",
    "2025-03-01 00:00:00.5",
    "2025-03-01T00:02:00.250Z ",
    "2025-03-01 00:04",
    "28/02/2025 23:58",
    "02/28/2025 23:58",
    "٢٠٢٥-03-01 00:00:00",
]
INVALID_HEART_RATES = [None, 0, -1, 255, 300, 2**31 - 1, -(2**31)]
TEMPERATURES = [
    36.5,
    36.9,
    38.2,
    38.4,
    39.1,
    98.6,
    -0.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
ALERT_LABELS = ["High", "Normal", " high ", "NORMAL", "High\t", "", "unsure", None]
FALL_LABELS = ["No"] * 20 + ["Yes", " YES ", "yes\t", "", None]
DISEASES = [
    "Asthma",
    "asthma ",
    "Healthy",
    "Diabète",
    'says "ouch", twice',
    " ",
    "",
    None,
]


def write(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to a Parquet file in ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        fields = [field.split() for field in schema.split(",")]
        columns = {
            column: pa.array(
                [row[index] for row in tables.get(name, [])], _ARROW_TYPES[dtype]
            )
            for index, (column, dtype) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "vital_readings": list(_readings(rng)),
        "feed_files": list(_generate_feed_files(rng)),
        "vitals_sheet": list(_generate_sheet_rows(rng)),
        "patient_limits": list(_generate_limits(rng)),
        "monitor_rules": [(rule_id, *rule) for rule_id, rule in enumerate(_RULES)],
        "events": list(_generate_events(rng)),
        "limit_updates": list(_generate_limit_updates(rng)),
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _generate_heart_rate_series(
    rng: random.Random, start: datetime, n_windows: int
) -> Iterator[tuple[datetime, int]]:
    """Yield (time, heart rate) pairs near the threshold, with ties, gaps and constant runs."""
    baseline, noise = 104, 3
    for _ in range(n_windows):
        if rng.random() < 0.3:
            baseline = rng.choice([60, 85, 100, 101, 104, 112, 131])
            noise = rng.choice([0, 3, 20])
        for _ in range(rng.choice([1, 3, 4, 8])):
            second = rng.choice([0, 119, rng.randrange(120), rng.randrange(120)])
            yield start + timedelta(seconds=second), baseline + rng.randint(
                -noise, noise
            )
        start += timedelta(minutes=2 * rng.choice([1] * 20 + [2, 4, 5, 6, 7]))


def _generate_measurements(
    rng: random.Random,
) -> Iterator[tuple[str | None, datetime, int | None]]:
    # One continuous episode that spans a full day and crosses both day boundaries.
    for window in range(-13, 740):
        yield "endless", MIDNIGHT + timedelta(minutes=2 * window), 105 + window % 9

    starts = [MIDNIGHT + timedelta(minutes=minutes) for minutes in (-30, 24 * 60 - 24)]
    stays = [
        (patient, start)
        for patient in ["P1", "P2", None, *EDGE_CASE_IDS]
        for start in starts
    ]
    stays += [("shared", starts[0])] * 15
    stays += [("P1", datetime(2000, 1, 1)), ("reset", datetime(1969, 12, 31, 23, 30))]
    for patient, start in stays:
        for time, rate in _generate_heart_rate_series(rng, start, 22):
            yield patient, time, (
                rng.choice(INVALID_HEART_RATES) if rng.random() < 0.01 else rate
            )
    yield "once", MIDNIGHT, 150


def _generate_other_fields(rng: random.Random) -> tuple:
    spo2_and_bp = (rng.choice([None, 0, 85, 90, 91, 97, 160]) for _ in range(3))
    field_choices = (TEMPERATURES, ALERT_LABELS, FALL_LABELS, DISEASES)
    return (*spo2_and_bp, *map(rng.choice, field_choices))


def _readings(rng: random.Random) -> Iterator[tuple]:
    ids = iter(rng.sample(range(-1_000, 1_000_000), 20_000))
    delays = [0, 0.5, 2, 29.999] * 25 + [
        60,
        60.5,
        61,
        200,
        700,
        4_000,
        90_000,
        -60,
        -60.5,
        -400,
    ]
    for patient, time, rate in _generate_measurements(rng):
        is_malformed = rng.random() < 0.02 and patient != "endless"
        time_text = rng.choice(INVALID_TIMESTAMPS) if is_malformed else str(time)
        sent_at = (
            time if time.year == MIDNIGHT.year else MIDNIGHT - timedelta(minutes=5)
        )
        for reported_rate in [rate] + rng.choice(
            [[]] * 30 + [[rate], [rate, rate], [140]]
        ):
            received_at = min(
                sent_at + timedelta(seconds=rng.choice(delays)), LAST_ARRIVAL
            )
            yield next(
                ids
            ), received_at, time_text, patient, reported_rate, *_generate_other_fields(
                rng
            )


def _generate_feed_files(rng: random.Random) -> Iterator[tuple]:
    trailing_fields = ["97,120,80,36.6,High,No,Asthma"] * 8 + [
        '98.0,--,4294967295,"36,9",,"","says ""ouch"", twice"',
        "97,120,80,NaN,High,No,back\\slash,extra,fields",
        "97",
    ]
    lines = [
        f"{time},{patient},{rng.choice([rate] * 30 + ['', '120.0', '4294967295'])},"
        + rng.choice(trailing_fields)
        for patient in [
            "P1",
            "p1",
            " P1",
            "",
            '"P1"',
            '"a,b"',
            "Ünï",
            "shared",
            "shared",
        ]
        for time, rate in _generate_heart_rate_series(
            rng, MIDNIGHT - timedelta(minutes=10), 12
        )
    ]
    lines += ["\t", f"{MIDNIGHT},P\r1,120"]
    lines += [
        "",
        "   ",
        FEED_HEADER,
        "# restarted",
        ",,,",
        "2025-03-01 27:46:30,P1,150",
    ] * 3
    rng.shuffle(lines)

    headers = [
        "",
        FEED_HEADER.upper(),
        *(prefix + FEED_HEADER for prefix in ("", "\ufeff", "\n  \n")),
    ]
    texts = [
        newline.join([header, *lines[index::10], rng.choice(["", "2025-03-01 00:0"])])
        for index, (header, newline) in enumerate(zip(headers * 2, ["\n", "\r\n"] * 5))
    ]
    texts += ["", "\n", FEED_HEADER, texts[0]]
    for file_id, text in zip([-7, 0, 2**62, *range(99_995, 100_010)], texts):
        row = file_id, MIDNIGHT + timedelta(minutes=rng.randint(-5, 30)), text
        yield from [row] * rng.choice([1, 1, 3])


def _generate_sheet_rows(rng: random.Random) -> Iterator[tuple]:
    boundary_values = [-(2**63), -(2**63) + 1, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1]
    for row_no in [*boundary_values, *rng.sample(range(-9_000, 9_000), 400)]:
        rate = rng.choice([*INVALID_HEART_RATES, *range(95, 125)])
        yield row_no, rate, *_generate_other_fields(rng)
    yield 10_000, *[None] * 8
    yield 10_001, 130, 97, 120, 80, 36.6, "High", "No", "two\nlines\r\n2024-06-01 00:00:00,P001,999"


def _generate_limits(rng: random.Random) -> Iterator[tuple]:
    offsets = [-9_000, -240, -120, -0.5, 0, 0.000001, 120, 600, 86_400]
    times = [None, *(MIDNIGHT + timedelta(seconds=offset) for offset in offsets)]
    for limit_id in range(60):
        patient = rng.choice(["P1", "p1", "", "shared", "endless", "never seen", None])
        yield limit_id, patient, rng.choice(times), rng.choice(
            [None, 11, 80, 104, 110, 1100]
        )


def _generate_limit_updates(rng: random.Random) -> Iterator[tuple]:
    times = [
        MIDNIGHT + timedelta(hours=hours) for hours in (-80, -1, -1e-9, 0, 0, 25, 99)
    ]
    for update_id, *limit_fields in _generate_limits(rng):
        yield update_id, rng.choice(times), *limit_fields


_RULES = [
    ("heart_rate", "above", 100.0, 120, 2, True),
    ("heart_rate", "above", 100.0, 120, 2, True),
    ("heart_rate", "above", 100.0, 120, 730, True),
    ("heart_rate", "below", 90.0, 7, 1, True),
    ("spo2", "below", 91.0, 420, 3, True),
    ("temperature", "above", 38.2, 60, 2, True),
    ("diastolic_bp", "above", 10.0, 86_400, 2, True),
    ("heart_rate", "above", 90.0, 120, 2, False),
    ("heart_rate", "above", 90.0, 120, 2, None),
    ("Heart_Rate", "above", 90.0, 120, 2, True),
    ("heart_rate", "over", 90.0, 120, 2, True),
    ("heart_rate", "below", math.nan, 120, 2, True),
    ("heart_rate", "below", math.inf, 120, 2, True),
    ("heart_rate", "above", 90.0, 0, 2, True),
    ("heart_rate", "above", 90.0, 120, -1, True),
    (None, None, None, None, None, True),
]


def _generate_events(rng: random.Random) -> Iterator[tuple]:
    values = [0.1, 49.9, 50.0, 50.1, 70.3, 99.9, None, math.nan, math.inf]
    for _ in range(900):
        step = rng.choice([timedelta(minutes=7.5), timedelta(hours=9, microseconds=1)])
        time = MIDNIGHT + rng.randrange(90) * step if rng.random() < 0.97 else None
        user_id = rng.choice([1, 2, -3, None])
        event_type = rng.choice(["view", "View", "", None])
        event = rng.randrange(500), time, user_id, event_type, rng.choice(values)
        yield from [event] * rng.randint(1, 2)
