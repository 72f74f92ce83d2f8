import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from brewflow.plans.workspace import Workspace
from brewflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "brewflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory containing the test datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Workspace:
    return Workspace(spark, str(tmp_path_factory.mktemp("work")))
