import os

import pytest

from reelyard.session import build_session
from tests.catalogs import generate_edge_case_tables, write_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST, which must not affect the feed's timestamp_ntz values.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a small edge-case catalog with nulls, duplicates, ties and malformed lines."""
    return write_catalog(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a catalog with empty tables."""
    return write_catalog(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty catalogs."""
    return request.getfixturevalue(f"{request.param}_dir")
