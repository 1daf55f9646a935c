from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import SparkConf

from cotista.operators.skew import HOT_KEY_ROWS_CONF
from cotista.session import build_session
from cotista.storage.folder import Folder
from cotista.storage.lake import Lake
from tests.messy import generate_messy_tables
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_raw_tables(
        spark, tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_raw_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Lower the hot-key threshold to a few rows and disable AQE partition coalescing."""
    configure(
        {
            HOT_KEY_ROWS_CONF: "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def failing_commits(monkeypatch):
    """Return a context manager that makes jobs fail just before, or just after, they commit."""
    original_create_text = Folder.create_text

    @contextmanager
    def inject_failure(after: bool = False):
        def failing_create_text(folder, name, text):
            if after:
                original_create_text(folder, name, text)
            raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return inject_failure
