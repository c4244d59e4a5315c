from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwise.jobs.archive import Archive
from shelfwise.session import build_session
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import ParquetTopic
from shelfwise.streaming.batches import StreamRun
from tests.builders import messages


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "shelfwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional UTC offset to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory of raw tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def archive(spark: SparkSession, tmp_path: Path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def run(tmp_path: Path) -> StreamRun:
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def new_topic(spark: SparkSession, tmp_path: Path) -> Callable[..., ParquetTopic]:
    """Return a factory that creates topics seeded with ``(seconds, payload)`` pairs."""
    topic_ids = itertools.count()

    def make_topic(*events: tuple[float, object]) -> ParquetTopic:
        topic = ParquetTopic(spark, str(tmp_path / f"topic-{next(topic_ids)}"))
        topic.create()
        if events:
            topic.forward(messages(spark, events), "initial")
        return topic

    return make_topic
