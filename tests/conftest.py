import os
from pathlib import Path

import pytest

from landfall.session import build_session
from landfall.sources.xsd import Xsd
from tests.support import awkward
from tests.support.layouts import XSDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a fractional-hour offset, to expose code that assumes UTC.

    Failed tasks are retried, as on a cluster. The JVM is tuned for many short jobs.
    """
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("landfall-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        awkward.generate_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(
        {name: [] for name in awkward.generate_tables()},
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize query tests over realistic sample tables, small edge-case tables and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def xsds():
    """Return the customer XSDs, keyed by schema name."""
    return {name: Xsd(text) for name, text in XSDS.items()}
