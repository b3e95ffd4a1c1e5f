import os
from pathlib import Path

import hypothesis
import pytest

from mergewright.session import build_session, spark_settings
from mergewright.sources.target import Target
from tests.support import LARGE_DATA_SETTINGS

# Each example runs a Spark job, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def at_scale(spark):
    """Disable broadcast joins and partition coalescing so small tables use large-table query plans."""
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        yield
