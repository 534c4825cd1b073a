from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest

from reeltrail.session import build_session, temporary_settings
from reeltrail.sources.database import Database
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC, with daylight saving time, to expose time zone dependencies.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # The JVM's optimizing JIT compiler costs more time than it saves on tiny tables.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC"
    )
    # Start in a temp directory so Python workers cannot import the package, as on a stock cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("reeltrail tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir, odd_tables.build())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(data_dir, {})
    return str(data_dir)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database.embedded(spark, str(tmp_path))


@pytest.fixture
def shared_folder_as_uri(tmp_path, monkeypatch) -> None:
    """Set the shared folder to a ``file:///`` URI, as is common for ``spark.checkpoint.dir``."""
    monkeypatch.setattr(
        "reeltrail.storage.shared_folder", lambda _: f"file://{tmp_path}"
    )


@pytest.fixture
def without_broadcast(spark):
    """Make every broadcast size check fail to exercise the code paths for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
