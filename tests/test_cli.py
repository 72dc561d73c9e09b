"""End-to-end tests for each CLI command, from arguments to output files."""

import pytest

from tests.builders import (
    at,
    make_reading,
    make_reading_series,
    stored,
    make_watermark_readings,
)
from wardpulse import cli
from wardpulse.sources.versioned import MANIFESTS, VersionedTable


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a command in the test session. ``@`` expands to ``tmp_path``."""
    monkeypatch.setattr(cli, "open_session", lambda *_: spark)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


@pytest.fixture
def rows_in(spark, tmp_path):
    def count_rows(folder):
        if (tmp_path / folder / MANIFESTS).exists():
            table = VersionedTable(
                spark, str(tmp_path / folder), "patient_id string, kind string"
            )
            return table.read().filter("kind IS DISTINCT FROM 'open'").count()
        file_format = "csv" if any((tmp_path / folder).glob("*.csv")) else "parquet"
        return spark.read.load(str(tmp_path / folder), file_format, header=True).count()

    return count_rows


def test_spreadsheet_to_alerts_pipeline(run, rows_in, sheet_export, capsys):
    source = sheet_export([120] * 61)
    run(f"prepare {source} @prepared --patients 1")
    assert "|61       |1            |61            |100.0" in capsys.readouterr().out

    run(f"export-slices {source} @slices --patients 1 --slice-rows 10")
    run("monitor @slices @alerts @state --once")
    run("notify @alerts @notices @pager --once")
    assert list(map(rows_in, ["prepared", "slices", "alerts", "notices"])) == [
        61,
        61,
        3,
        1,
    ]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("ingest @feed @out @state --once", {"out": 4}),
        ("watch episodes @feed @out @state --once", {"out": 1}),
        (
            "watch-limits {tables}/patient_limits.parquet @feed @out @state --once",
            {"out": 2},
        ),
        (
            "watch-rules {tables}/monitor_rules.parquet @feed @out @state --once",
            {"out": 4},
        ),
        ("status-board @feed @out @state --once", {"out": 1}),
        ("flag-history @feed @out --once", {"out/flagged": 3}),
        ("guard-clocks @stored @out --once", {"out/alerts": 2}),
        (
            f"hand-over @stored @out {at(2).isoformat()} --once",
            {"out/backfill": 1, "out/stream": 1},
        ),
        ("backfill-windows @stored @out --date 2025-02-28", {"out": 2}),
        ("backfill-alerts @stored @out --run-windows 3", {"out": 1}),
        ("quarantine @stored @out", {"out": 0}),
        ("merge-readings 2025-03-01 @stored @out", {"out": 4}),
        ("merge-windows 2025-03-01 @stored @out --window-seconds 240", {"out": 3}),
        ("query threshold_sweep {tables} --output @out", {"out": 45}),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_row_counts(
    spark, run, rows_in, feed, tmp_path, awkward_dir, line, expected
):
    readings = make_reading_series("P", [120, 120, 120]) + make_watermark_readings(9)
    feed.drop(readings)
    stored(spark, readings).coalesce(1).write.parquet(f"{tmp_path}/stored")
    run(line.format(tables=awkward_dir))
    assert {folder: rows_in(folder) for folder in expected} == expected


def test_store_is_repaired_downsampled_compacted_and_exported(
    spark, run, rows_in, tmp_path, capsys
):
    readings = [
        make_reading("P", "28/02/2025 23:56", 80),
        *make_reading_series("P", [70]),
        *make_watermark_readings(9_000),
    ]
    stored(spark, readings).write.parquet(f"{tmp_path}/stored")
    run("store-readings 2025-03-01 @stored @store")
    run("repair-readings @store")
    run("thin-readings @store")
    run("compact-table @store")
    run("export-table @store @plain")
    assert rows_in("plain") == 2
    assert len(capsys.readouterr().out.split()) == 3


def test_exporting_multi_version_table_requires_kind(
    spark, run, rows_in, tmp_path, capsys
):
    stored(spark, make_reading_series("P", [70])).write.parquet(f"{tmp_path}/stored")
    for day in ("2025-03-01", "2025-03-02"):
        run(f"merge-windows {day} @stored @merged")
    with pytest.raises(SystemExit, match="1"):
        run("export-table @merged @plain")
    assert "its kind must be named" in capsys.readouterr().err
    run("export-table @merged @plain --kind merge-windows")
    assert rows_in("plain") == 1


def test_landing_zone_can_be_read_as_stored_readings(run, rows_in, feed):
    feed.drop(
        make_reading_series("P", [120] * 3, -3)
        + make_watermark_readings(0)
        + make_reading_series("fast clock", [120] * 2, 9)
    )
    run("ingest @feed @landing @state --once")
    run("backfill-alerts @landing @all")
    run("guard-clocks @landing @guarded --once")
    assert list(map(rows_in, ["all", "guarded/alerts", "guarded/quarantine"])) == [
        3,
        2,
        2,
    ]


@pytest.mark.parametrize("command", ["monitor", "status-board"])
def test_rejects_new_checkpoint_with_existing_output(run, feed, capsys, command):
    feed.drop(make_reading_series("P", [120, 120]) + make_watermark_readings(2))
    run(f"{command} @feed @out @state --once")
    with pytest.raises(SystemExit, match="1"):
        run(f"{command} @feed @out @new-state --once")
    assert "Use a new output folder" in capsys.readouterr().err


def test_missing_source_exits_with_clear_error(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("prepare @nowhere @out")
    assert "wardpulse: No spreadsheet at" in capsys.readouterr().err
