import os
from pathlib import Path

import pytest

from reelshelf.catalog import ATTRIBUTES
from reelshelf.session import get_session
from tests import catalogs


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Each plan runs once on a few rows, so full JIT optimization is not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("reelshelf-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return catalogs.write_tables(
        tmp_path_factory.mktemp("awkward"), catalogs.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return catalogs.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def distinct_links_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with the link tables deduplicated."""
    tables = catalogs.generate_edge_case_tables()
    for name in (attribute.link_table for attribute in ATTRIBUTES):
        tables[name] = list(
            {tuple(link.values()): link for link in tables[name]}.values()
        )
    return catalogs.write_tables(tmp_path_factory.mktemp("distinct"), tables)
