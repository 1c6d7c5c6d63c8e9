import os
from pathlib import Path

import pytest

from areascope.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, so small inputs still span multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
