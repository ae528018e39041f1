"""Shared fixtures for the local Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airloom.session import build_session
from tests.awkward import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # The jobs are tiny, so use small memory pages and large code caches.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        }
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run the slow part of each selected case of a parametrised test in a thread pool.

    Tiny Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    The yielded function returns a future for each case, keyed by its ``case`` parameter.
    """

    def submit_cases(test_func, run_case):
        selected_items = (
            item for item in request.session.items if item.function is test_func
        )
        cases = (item.callspec.params["case"] for item in selected_items)
        return {case: pool.submit(run_case, case) for case in cases}

    pool = ThreadPoolExecutor(6)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def network_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
