import os

import pytest

from calltally.session import BLOCK_EDGES, BROADCAST_ROWS, HOT_KEY_ROWS, build_session
from tests.made_up import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that rejects implicit cross joins."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so plan formatting and code compilation dominate the runtime.
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Force small inputs through the large-input code paths and override the library's session defaults."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            HOT_KEY_ROWS.key: 5,
            BROADCAST_ROWS.key: 0,
            BLOCK_EDGES.key: 64,
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over regular data, synthetic edge cases (using the large-input code paths), and empty tables."""
    if request.param == "odd_dir":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)
