from __future__ import annotations

import os
from contextlib import chdir

import pytest

from sitecast.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The test tables are tiny, so query planning and JVM warm-up dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        # Use a time zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Mimic a cluster: failed tasks are retried once, and workers cannot import the library from their working directory.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
