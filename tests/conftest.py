from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from platewise.session import session_builder
from platewise.sources.changes import ChangelogTable
from platewise.sources.folders import Folder
from tests.messy_platform import generate_messy_tables
from tests.rows import values, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Days and hours must be in UTC regardless of the session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        session_builder("platewise tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def export(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes lists of rows to a new input directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def watch(monkeypatch):
    """Return a function that spies on a table's reads and records the ``seq`` of every row returned."""

    def spy_on_reads(table: ChangelogTable) -> set[int]:
        original_read, read_seqs = table.read, set()

        def recording_read(scope=None):
            df = original_read(scope)
            read_seqs.update(values(df, "seq"))
            return df

        monkeypatch.setattr(table, "read", recording_read)
        return read_seqs

    return spy_on_reads


@pytest.fixture
def lose_commit(monkeypatch):
    """Return a function that makes the first matching commit rename fail, simulating an application crash."""

    def inject_failure(pattern: str) -> None:
        original_rename = Folder.rename
        failed_targets = []

        def flaky_rename(folder: Folder, target: str) -> None:
            if re.search(pattern, target) and not failed_targets:
                failed_targets.append(target)
                raise OSError("stopped by the test")
            original_rename(folder, target)

        monkeypatch.setattr(Folder, "rename", flaky_rename)

    return inject_failure
