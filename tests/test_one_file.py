"""Test that part files merge into a single file that is replaced atomically and can be read in parallel."""

import csv
import json
import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starbasket.limits import REPORT_PART_BYTES
from starbasket.sources.extracts import (
    read_extract,
    read_extract_or_delivery,
    write_extract,
    write_state_extracts,
)
from starbasket.sources.files import Location
from starbasket.sources.json_report import JsonList, read_grouped_sets, write_report
from starbasket.sources.tables import SCHEMAS, literal_table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import SimulatedCrash
from tests.tables import EDGE_CASE_IDS


def pairs(spark, version: str, n_parts: int):
    df = spark.range(50 * n_parts, numPartitions=n_parts)
    return df.selectExpr(f"'{version}' AS user_id", "string(id) AS business_id")


def read_with_standard_readers(spark, path: Path) -> list[tuple]:
    """Return sorted rows, asserting that the Python and Spark CSV readers agree. Spark also verifies checksums."""
    rows = []
    for file in [path] if path.is_file() else path.glob("*.csv"):
        with file.open(newline="") as stream:
            header, *file_rows = csv.reader(stream)
        assert header == ["user_id", "business_id"]
        rows += map(tuple, file_rows)
    assert sorted(rows) == sorted(
        rows_of(spark.read.schema(SCHEMAS["interactions"]).csv(str(path), header=True))
    )
    return sorted(rows)


def finishes_within_renames(max_renames: int, job, *args) -> bool:
    """Run a job and return whether it finished, simulating a crash if it attempts more than `max_renames` renames."""
    rename_counter = count()
    original_replace = os.replace

    def replace_or_crash(source: str, target: str) -> None:
        if next(rename_counter) == max_renames:
            raise SimulatedCrash
        original_replace(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(os, "replace", replace_or_crash)
        try:
            job(*args)
        except SimulatedCrash:
            return False
    return True


@pytest.mark.parametrize("name", ["extract.csv", "extract"])
def test_overwrite_is_atomic_on_crash_at_any_rename(spark, tmp_path, name):
    path = tmp_path / name
    old_df = pairs(spark, "old", 6)
    new_df = pairs(spark, "new", 4)
    write_extract(old_df, str(path))
    assert path.is_file() == name.endswith(".csv")
    versions = [sorted(rows_of(old_df)), sorted(rows_of(new_df))]
    seen = []
    while not finishes_within_renames(len(seen), write_extract, new_df, str(path)):
        seen.append(versions.index(read_with_standard_readers(spark, path)))
        assert (
            sorted(rows_of(read_extract_or_delivery(spark, str(path))))
            == versions[seen[-1]]
        )
    assert seen == sorted(seen) and set(seen) == {0, 1}
    assert read_with_standard_readers(spark, path) == versions[1]


def test_each_state_updates_atomically_and_removed_state_keeps_header(spark, tmp_path):
    def create_state_df(version: str, *states: str):
        return pairs(spark, version, 3).withColumn(
            "state", F.explode(F.lit(list(states)))
        )

    versions = [sorted(rows_of(pairs(spark, version, 3))) for version in ("old", "new")]
    write_state_extracts(create_state_df("old", "AZ", "NV", "OH"), str(tmp_path))
    for max_renames in count(4):
        if finishes_within_renames(
            max_renames,
            write_state_extracts,
            create_state_df("new", "AZ", "NV"),
            str(tmp_path),
        ):
            break
        assert all(
            read_with_standard_readers(spark, tmp_path / f"state={state}") in versions
            for state in ("AZ", "NV")
        )
    assert [
        read_with_standard_readers(spark, tmp_path / f"state={state}")
        for state in ("NV", "OH")
    ] == [versions[1], []]


def test_reader_rejects_incomplete_extract(spark, out, stopped_at):
    stopped_at(1, write_extract, pairs(spark, "first", 2), out, after=True)
    with pytest.raises(FileNotFoundError, match="has not finished"):
        read_extract_or_delivery(spark, out)


def test_file_with_existing_checksum_is_readable_after_overwrite(spark, tmp_path):
    pairs(spark, "old", 1).write.csv(str(tmp_path / "foreign"), header=True)
    (path,) = tmp_path.glob("foreign/*.csv")
    write_extract(pairs(spark, "new", 2), str(path))
    assert read_with_standard_readers(spark, path) == sorted(
        rows_of(pairs(spark, "new", 2))
    )


def test_single_file_with_multiline_ids_is_splittable(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "extract.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "499")
    ids = [
        *EDGE_CASE_IDS,
        '\n\n"\n',
        "x\nuser_id,business_id\n" * 9,
        "business_id",
        "a,b\r",
    ]
    rows = [(user, business) for user in ids for business in ids]
    write_extract(
        literal_table(session, rows, SCHEMAS["interactions"]).repartition(3), str(path)
    )
    assert session.read.text(str(path)).rdd.getNumPartitions() > 20
    assert sorted(rows_of(read_extract(session, str(path)))) == sorted(rows)
    with path.open(newline="") as stream:
        assert sorted(map(tuple, csv.reader(stream))) == sorted(
            [("user_id", "business_id"), *rows]
        )


@pytest.fixture
def in_small_parts(spark):
    session = spark.newSession()
    session.conf.set(REPORT_PART_BYTES.key, "500")
    return session


def write_numbers(spark, path: Path) -> None:
    itemsets_df = spark.range(1000, 1600).selectExpr(
        "array(string(id)) AS items", "int(id DIV 250) AS size"
    )
    write_report(
        spark,
        str(path),
        {
            "sets": JsonList(
                itemsets_df, F.to_json("items"), F.col("items"), F.col("size")
            ),
            "n": 1,
        },
    )
    groups = [
        [[str(n)] for n in range(start, min(start + 250, 1600))]
        for start in (1000, 1250, 1500)
    ]
    assert json.loads(path.read_text()) == {"sets": groups, "n": 1}
    assert_same_rows(
        read_grouped_sets(spark, str(path), "sets").selectExpr("items[0]"),
        itemsets_df.selectExpr("items[0]"),
    )


def test_tasks_merge_parts_on_mounted_file_system(
    in_small_parts, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "stream_from")
    write_numbers(in_small_parts, tmp_path / "report.json")


def test_merge_uses_native_concat_when_supported(in_small_parts, tmp_path, monkeypatch):
    # Hadoop's raw local file system (no checksums) supports the same concat API as HDFS.
    original_init = Location.__init__
    merged_parts = []
    original_concat = Location.concat_from

    def init_with_raw_fs(location: Location, *args) -> None:
        original_init(location, *args)
        location._fs = (
            location._hadoop("fs.FileSystem").getLocal(location._conf).getRaw()
        )

    monkeypatch.setattr(Location, "__init__", init_with_raw_fs)
    monkeypatch.setattr(
        Location,
        "concat_from",
        lambda file, parts: original_concat(file, parts) or merged_parts.extend(parts),
    )
    monkeypatch.setattr(Location, "mounted_path", lambda location: None)
    monkeypatch.delattr(Location, "stream_from")
    write_numbers(in_small_parts, tmp_path / "report.json")
    assert len(merged_parts) > 5


def test_merge_falls_back_to_streaming_when_concat_fails(
    in_small_parts, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "can_concat", lambda location: True)
    monkeypatch.setattr(Location, "mounted_path", lambda location: None)
    write_numbers(in_small_parts, tmp_path / "report.json")
