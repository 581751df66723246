import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from fundlake.plans.warehouse import Warehouse
from fundlake.session import build_session, session_setting, temporary_scratch


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a snapshot of a few hundred funds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to a snapshot of a few thousand funds, large enough for model tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def configure(spark):
    """Yield ``configure(name, value)``, which overrides a Spark setting until the test ends."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse")).create()
