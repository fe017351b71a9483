import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starbasket.limits import (
    MAX_BASKET_ITEMS,
    FILES_PER_BATCH,
    HOT_KEY_ROWS,
    MAX_MATRIX_ITEMS,
    MAX_TASK_CELLS,
    TILE_ITEMS,
)
from starbasket.session import PREFERRED_SETTINGS, build_session
from starbasket.sources.files import Location
from starbasket.sources.part_folder import MANIFEST_FILE
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The tests run thousands of tiny, distinct jobs, so JIT compilation beyond C1 is not worth its cost.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        ),
    }
    return build_session("starbasket tests", settings)


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with limits low enough that small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, value in {
        HOT_KEY_ROWS: 10,
        MAX_BASKET_ITEMS: 14,
        MAX_TASK_CELLS: 300,
        MAX_MATRIX_ITEMS: 5,
        TILE_ITEMS: 2,
    }.items():
        session.conf.set(limit.key, str(value))
    return session


@pytest.fixture(scope="session")
def file_by_file(spark) -> SparkSession:
    """Return a session whose streams read one file per micro-batch."""
    session = spark.newSession()
    for key, value in (PREFERRED_SETTINGS | {FILES_PER_BATCH.key: "1"}).items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def _is_commit_path(path: str) -> bool:
    return "/_published/" in path or path.endswith(MANIFEST_FILE)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a function that runs a job and simulates a crash just before or after its n-th commit."""

    def run(n: int, job, *args, after: bool = False, **kwargs) -> None:
        original_write_text = Location.write_text
        commit_paths = []

        def write_text_with_crash(
            location: Location, text: str, replace: bool = True
        ) -> None:
            commit_paths.extend(
                [location.path] if _is_commit_path(location.path) else []
            )
            if len(commit_paths) < n or after:
                original_write_text(location, text, replace)
            if len(commit_paths) == n:
                raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Location, "write_text", write_text_with_crash)
            job(*args, **kwargs)

    return run
