import os
from pathlib import Path

import pytest

from rollbook.session import start_session
from tests.support.college import ReferenceDatabase
from tests.support.made_up import generate_tables
from tests.support.tables import read_database, write_database


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.rollbook.keySegments": "4",
        # A zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("rollbook tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Lower the size thresholds so small inputs exercise the code paths for large tables and hot keys."""
    configure(
        {"spark.rollbook.slice.minRows": 3, "spark.rollbook.smallInput.bytesPerCore": 0}
    )


@pytest.fixture(scope="session")
def sample_database():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample database sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_database(tmp_path_factory):
    return write_database(tmp_path_factory.mktemp("dirty"), **generate_tables(seed=1))


@pytest.fixture
def college(dirty_database):
    """Load the dirty database into the row-by-row reference implementation."""
    return ReferenceDatabase(read_database(dirty_database))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
