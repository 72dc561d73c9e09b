"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from tests import awkward_tables
from tests.builders import FeedDirectory
from wardpulse.session import FAST_CHECKPOINT_CONF, open_session
from wardpulse.sources.schemas import SHEET_HEADER_MAPPING

# Each example runs a Spark job, so use few examples with several patients in each.
hypothesis_settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, so pin it to UTC. The session time zone
    # deliberately has a half-hour offset and DST to verify that no result depends on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        **FAST_CHECKPOINT_CONF,
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = open_session("local[*]", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def feed(tmp_path):
    return FeedDirectory(tmp_path / "feed")


@pytest.fixture
def sheet_export(tmp_path):
    """Return a function that writes a synthetic spreadsheet CSV export with the given heart rates."""

    def write_csv(rates):
        rows = (f"1,{rate},97,120,80,36.6,Normal,No,Healthy" for rate in rates)
        path = tmp_path / f"sheet-{len(rates)}.csv"
        path.write_text(
            "\n".join([",".join(["Ward", *SHEET_HEADER_MAPPING]), *rows]),
            encoding="utf-8",
        )
        return str(path)

    return write_csv


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)
