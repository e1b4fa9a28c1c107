import os

import pytest

from statharbor.session import build_session
from tests import awkward_tables
from tests.support import Dataset, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks, as on a cluster.

    The unusual time zone verifies that results do not depend on the session time zone.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated():
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES)


@pytest.fixture(params=["generated", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
