import os
from pathlib import Path

import pytest

from tests import odd_tables
from tillcast import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving to verify that results don't depend on it.
            "spark.sql.session.timeZone": "Europe/Amsterdam",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the supplied sample tables at scale factor 0.01 (about 600 customers)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small tables containing edge-case and malformed rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory in which every table except the run calendar is empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
