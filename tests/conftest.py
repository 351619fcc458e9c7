import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session, create_isolated_session
from ledgerloom.sources.warehouse import Warehouse
from tests.sample_data import write_edge_case_extracts, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unmerged_spark(spark):
    """A session with AQE partition coalescing disabled, to mimic the partitioning of large datasets."""
    return create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(test_data, tmp_path_factory) -> dict[str, str]:
    """Extract directories by scenario: realistic data, edge cases (nulls, duplicates and ties), and empty tables."""
    return {
        "realistic": str(test_data / "sf0.01"),
        "awkward": write_edge_case_extracts(tmp_path_factory.mktemp("awkward")),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir
