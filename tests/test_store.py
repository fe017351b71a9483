"""Tests for atomic publishing and for storing intermediate tables in the shared directory."""

import subprocess
import sys
import tempfile
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starbasket.sources import store as store_module
from starbasket.sources.files import Location
from starbasket.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
    get_shared_folder,
)
from starbasket.sources.store import Store
from starbasket.sources.tables import literal_table
from tests.compare import rows_of


def test_failed_transaction_publishes_no_tables(spark, out):
    store = Store(spark, out)
    with store.publishing(step=1):
        store.replace("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.publishing(step=2):
        store.append("numbers", spark.range(5))
        store.replace("others", spark.range(1 // 0))

    for reader in (store, Store(spark, out)):
        assert (reader.facts, rows_of(reader.read("numbers")), "others" in reader) == (
            {"step": 1},
            [(0,)],
            False,
        )
    assert spark.read.parquet(*store.unused_folders()).count() == 5


def test_compaction_preserves_appended_and_upserted_rows(spark, out, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    written_rows = []
    for step, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"], ["b"]], 1):
        rows = [(key, step) for key in keys]
        written_rows += rows
        store = Store(spark, out)
        with store.publishing():
            store.append("log", literal_table(spark, rows, "key string, n int"))
            store.upsert(
                "latest", literal_table(spark, rows, "key string, n int"), ["key"]
            )
        assert Counter(rows_of(store.read("log"))) == Counter(written_rows)
        assert Counter(rows_of(store.read("latest"))) == Counter(
            dict(written_rows).items()
        )
        assert (
            len(store.folders("log"))
            == len(store.folders("latest"))
            == step.bit_count()
        )


def test_conflicting_write_fails_without_overwriting_first_commit(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    with first_writer.publishing(writer=1):
        pass
    with pytest.raises(Py4JJavaError, match="exists"), second_writer.publishing(
        writer=2
    ):
        pass
    assert Store(spark, out).facts == {"writer": 1}


def test_reading_missing_table_uses_fallback_schema_or_raises(spark, out):
    assert Store(spark, out).read("t", if_absent="n int").dtypes == [("n", "int")]
    with pytest.raises(FileNotFoundError):
        Store(spark, out).read("t")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        == f"file://{tempfile.gettempdir()}"
    )


def test_checkpoints_and_scratch_tables_are_deleted_on_application_exit(tmp_path):
    script = f"""
from starbasket.session import build_session
from starbasket.sources.scratch import materialize, pin_partitions
settings = {{"spark.master": "local[1]", "spark.ui.enabled": "false", "spark.checkpoint.dir": "{tmp_path}"}}
print(materialize(pin_partitions(build_session("short", settings).range(3))).count())
"""
    root = Path(__file__).parents[1]
    assert subprocess.run(
        [sys.executable, "-c", script], cwd=root, capture_output=True
    ).stdout.split() == [b"3"]
    assert [entry for entry in tmp_path.rglob("*") if entry.is_file()] == []


def test_iteration_retains_at_most_two_intermediate_tables(spark):
    locations = []

    def drop_smallest_id(df):
        df, metrics = materialize_with_metrics(
            df.filter(f"id > {len(locations)}"), n=F.count("*")
        )
        locations.append(Location(spark, df.inputFiles()[0]))
        assert sum(location.exists() for location in locations) <= 2
        return df, metrics["n"] == 1

    assert rows_of(iterate_until_converged(spark.range(5), drop_smallest_id)) == [(4,)]
    assert [location.exists() for location in locations] == [False, False, False, True]
