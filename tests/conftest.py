import os
from datetime import date

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.small_chain import make_small_tables
from tests.support import write_extracts
from tillhouse.layers import Warehouse
from tillhouse.model import DEFAULT_AS_OF
from tillhouse.plans.refresh import refresh
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing and automatic broadcast joins so small tables are shuffled like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def extracts() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse(spark, extracts, tmp_path_factory) -> Warehouse:
    """Build a warehouse with a full refresh of ``extracts``. Tests must treat it as read-only."""
    return refresh(
        spark, extracts, str(tmp_path_factory.mktemp("warehouse")), DEFAULT_AS_OF
    )


@pytest.fixture(scope="session")
def small_warehouse(spark, tmp_path_factory) -> str:
    """Run a full refresh of the small dataset as of 2030 and return the warehouse URI. Tests only read or copy it."""
    source_dir = write_extracts(tmp_path_factory.mktemp("small"), **make_small_tables())
    return refresh(
        spark,
        source_dir,
        str(tmp_path_factory.mktemp("small_warehouse")),
        date(2030, 1, 1),
    ).root.uri
