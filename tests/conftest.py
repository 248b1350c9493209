import os

import pytest

from tests.odd_wiki import write_edge_case_wiki
from tests.support import settings
from wikisift.operators.skew import BROADCAST_BYTES, HOT_KEY_ROWS
from wikisift.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wikisift-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_wiki():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_wiki():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_wiki():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_wiki(tmp_path_factory):
    return write_edge_case_wiki(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_wiki(tmp_path_factory):
    return write_edge_case_wiki(tmp_path_factory.mktemp("empty"), seed=1, empty=True)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out put")


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: salting, slicing and no broadcast joins.

    The time zone has a half-hour UTC offset and a DST transition within the test data's date range.
    """
    large_table_conf = {
        HOT_KEY_ROWS: "3",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
