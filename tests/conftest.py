import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanbook.session import build_session
from loanbook.sources.scratch import CHECKPOINT_SETTING
from loanbook.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.costs import build_event_log_config
from tests.support.rows import write_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_SETTING: tmp_path_factory.mktemp("scratch").as_uri(),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            **build_event_log_config(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of a test."""
    original_values = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample deliveries at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    """Return input directories with both deliveries: the smallest sample, an edge-case dataset and an empty one."""
    return {
        "sample": str(sample_data / "sf0.001"),
        "awkward": write_input_files(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_input_files(tmp_path_factory.mktemp("empty")),
    }
