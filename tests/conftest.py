"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from basketlens.session import build_session
from basketlens.sources import storage
from basketlens.sources.storage import CHECKPOINT_SETTING, list_names
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def new_work_folders(spark) -> Callable[[], list[str]]:
    """Return a function listing the labels of work folders created during the test that still exist."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    initial_folders = set(list_names(spark, checkpoint_dir))

    def list_labels() -> list[str]:
        new_folders = set(list_names(spark, checkpoint_dir)) - initial_folders
        return sorted(name.partition("-")[2].rpartition("-")[0] for name in new_folders)

    return list_labels


@pytest.fixture
def watch_stored(monkeypatch) -> Callable[[Callable[[DataFrame], object]], list]:
    """Return a function that spies on ``storage.store``, recording a callback's result for each DataFrame."""

    def install_spy(callback: Callable[[DataFrame], object]) -> list:
        recorded, original_store = [], storage.store

        def record_and_store(df: DataFrame, *args) -> DataFrame:
            recorded.append(callback(df))
            return original_store(df, *args)

        monkeypatch.setattr(storage, "store", record_and_store)
        return recorded

    return install_spy


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no-rows"))
