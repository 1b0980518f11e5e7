import os
from pathlib import Path

import pytest

from rehearsal.session import start_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The log spans a DST transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Return a directory containing the small dataset plus edge-case rows."""
    return awkward_tables.write(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """Return a directory containing an empty copy of every input table."""
    return awkward_tables.write_empty_tables(
        small_dir, tmp_path_factory.mktemp("empty")
    )
