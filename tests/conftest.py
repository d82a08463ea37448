import os

import pytest

from tests.odd_city import write_edge_case_datasets
from zonelytics.operators.joins import BROADCAST_BYTES_KEY
from zonelytics.session import get_spark_session, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = get_spark_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    with setting(spark, BROADCAST_BYTES_KEY, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd_city"))
