import os
from pathlib import Path

import pytest

from docferry.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings

# Disable the C2 JIT compiler, whose overhead does not pay off for hundreds of short queries. The
# thread stack size is the smallest commonly used on executors.
JVM_OPTIONS = (
    "-Xss1m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "docferry tests",
        {
            "spark.master": "local[4, 2]",
            "spark.sql.shuffle.partitions": 4,
            "spark.checkpoint.dir": base_dir / "shared",
            "spark.sql.warehouse.dir": base_dir / "warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Disable broadcast joins and partition coalescing so small inputs run like large ones."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
