import os
from pathlib import Path

import pytest

from tallyhouse import Warehouse, build_session
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests import odd_books
from tests.support import settings, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny plans, for which the C2 JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), odd_books.tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins, so every join uses the code path for large dimension tables."""
    broadcast_limits = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_limits):
        yield
