"""Tests for CSV extracts: lossless round trips, overwrites and restarts."""

import json
from collections import Counter
from pathlib import Path

import pytest

from starbasket.plans import deliveries_sql
from starbasket.plans.deliveries import delivery_to_reports, run_extract_refresh
from starbasket.plans.extracts import (
    all_state_extracts,
    run_state_extract,
    state_extract_to_itemsets,
)
from starbasket.plans.itemset_reports import run_qualified_itemsets
from starbasket.sources.extracts import read_extract, write_extract
from starbasket.sources.part_folder import PartFolder
from starbasket.sources.tables import SCHEMAS, literal_table
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.tables import (
    EDGE_CASE_IDS,
    append_rows,
    json_line,
    write_lines,
    write_tables,
)


def make_review(user_id: str | None, business_id: str) -> tuple:
    return f"{user_id}-{business_id}", user_id, business_id, 3.0, "2018", ""


def read_plain_csv(spark, path: str) -> list[tuple]:
    """Read rows with Spark's standard CSV reader, as an external consumer would."""
    return rows_of(spark.read.csv(path, header=True))


def get_file_mtimes(directory: Path) -> dict[str, int]:
    return {
        str(file): file.stat().st_mtime_ns
        for file in directory.rglob("*")
        if file.is_file()
    }


def test_edge_case_ids_round_trip(spark, out):
    ids = [
        *EDGE_CASE_IDS,
        "a,b",
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\t",
        "\ufeffa",
        "business_id",
    ]
    pairs_df = literal_table(
        spark,
        [(user, business) for user in ids for business in ids],
        SCHEMAS["interactions"],
    )
    write_extract(pairs_df.repartition(3), out)
    assert_same_rows(read_extract(spark, out), pairs_df)


def test_overwrite_removes_stale_rows_and_preserves_unrelated_files(
    spark, out, stopped_at
):
    def create_pairs_df(n: int):
        return spark.range(n, numPartitions=n).selectExpr(
            f"'{n}' AS user_id", "string(id) AS business_id"
        )

    notes_file = Path(write_lines(Path(out, "_notes.txt"), ["mine"]))
    write_extract(create_pairs_df(3), out)
    stopped_at(1, write_extract, create_pairs_df(2), out)
    assert read_plain_csv(spark, out) == rows_of(create_pairs_df(3))
    write_extract(create_pairs_df(2), out)
    assert read_plain_csv(spark, out) == rows_of(create_pairs_df(2))
    assert notes_file.read_text().strip() == "mine"
    assert not any(entry.is_dir() for entry in Path(out).iterdir())


def test_unmanaged_file_is_not_overwritten(spark, out):
    unmanaged_file = Path(write_lines(Path(out, "part-0000000.csv"), ["mine"]))
    with pytest.raises(FileExistsError):
        write_extract(literal_table(spark, [("u", "b")], SCHEMAS["interactions"]), out)
    assert unmanaged_file.read_text().strip() == "mine"


def test_extract_keeps_duplicates_overwrites_on_rerun_and_can_be_mined(
    spark, tmp_path, out
):
    rows = [
        make_review("u1 ", "b1"),
        make_review("u1 ", "b1"),
        make_review("u2", "b2"),
        make_review(None, "b1"),
        make_review("u3", "b3"),
    ]
    businesses = [
        ("b1", None, "NV"),
        ("b2", None, "NV"),
        ("b2", "Bars", "NV"),
        ("b3", None, "nv"),
    ]
    reviews_path = write_lines(
        tmp_path / "reviews.json", ["", *(json_line("reviews", row) for row in rows)]
    )
    businesses_path = write_lines(
        tmp_path / "listing.json", (json_line("businesses", row) for row in businesses)
    )

    assert (
        run_state_extract(spark, reviews_path, businesses_path, out).skipped_lines == 1
    )
    (part_file,) = Path(out).glob("*.csv")
    header, *lines = part_file.read_text().splitlines()
    assert (header, Counter(lines)) == (
        "user_id,business_id",
        {"u1 ,b1": 2, "u2,b2": 2},
    )

    assert rows_of(
        run_state_extract(spark, reviews_path, businesses_path, out, state="nv").rows
    ) == [("u3", "b3")]
    itemsets_df = run_qualified_itemsets(
        spark, out, str(tmp_path / "report.json"), k=0, support=1
    )
    assert rows_of(itemsets_df) == [("b3", 1, 1)]


def test_restart_reuses_only_committed_extract(spark, sample_dir, out, stopped_at):
    stopped_at(2, state_extract_to_itemsets, spark, sample_dir, out)
    assert PartFolder(spark, f"{out}/extract").facts is None
    stopped_at(2, state_extract_to_itemsets, spark, sample_dir, out, after=True)
    mtimes_before = get_file_mtimes(Path(out, "extract"))

    itemsets_df = state_extract_to_itemsets(spark, sample_dir, out)
    assert get_file_mtimes(Path(out, "extract")) == mtimes_before
    assert_same_rows(
        itemsets_df, run_sql(deliveries_sql.STATE_QUALIFIED_SETS, sample_dir)
    )
    report = json.loads(Path(out, "report.json").read_text())
    assert sum(map(len, report["Frequent Itemsets"])) == itemsets_df.count()


def test_single_state_rerun_overwrites_only_its_partition(spark, tmp_path, out):
    states = ["NV", "nv", "NV ", ""]
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[make_review("u", f"b{i}") for i in range(4)],
        businesses=[(f"b{i}", None, state) for i, state in enumerate(states)],
    )

    partition_dirs = [
        Path(out, f"state={name}") for name in ("NV", "hex-6E76", "hex-4E5620", "hex-")
    ]
    all_state_extracts(spark, data_dir, out)
    assert [read_plain_csv(spark, str(path)) for path in partition_dirs] == [
        [("u", f"b{i}")] for i in range(4)
    ]
    overwritten_dir = partition_dirs.pop(1)
    mtimes_before = [get_file_mtimes(path) for path in partition_dirs]

    append_rows(
        tmp_path / "data", "reviews", [make_review("v", "b0"), make_review("v", "b1")]
    )
    manifest_df = all_state_extracts(spark, data_dir, out, state="nv")
    assert read_plain_csv(spark, str(overwritten_dir)) == [("u", "b1"), ("v", "b1")]
    assert [get_file_mtimes(path) for path in partition_dirs] == mtimes_before
    assert len(read_plain_csv(spark, out)) == 5
    assert {row.state: row.n_rows for row in manifest_df.collect()} == {
        "NV": 1,
        "nv": 2,
        "NV ": 1,
        "": 1,
    }


def test_interrupted_refresh_preserves_extract_and_completes_on_restart(
    spark, tmp_path, out, stopped_at
):
    businesses = [("b1", None, "NV"), ("b2", None, "AZ")]
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[make_review("u", "b1"), make_review("u", "b2")],
        businesses=businesses,
    )
    reviews_path = write_lines(
        tmp_path / "reviews.json", ["{}", json_line("reviews", make_review("v", "b2"))]
    )
    business_updates = [
        json_line("businesses", row) for row in (("b1", None, "AZ"), ("b2", None, "NV"))
    ]
    args = (
        spark,
        data_dir,
        reviews_path,
        write_lines(tmp_path / "listing.json", business_updates),
        out,
    )

    stopped_at(4, run_extract_refresh, *args)
    assert read_plain_csv(spark, out) == [("u", "b1")]
    for _ in range(2):
        result_df, skipped = run_extract_refresh(*args)
        assert (rows_of(result_df), skipped) == (
            [("u", "b1", 1, 0), ("u", "b2", 0, 1), ("v", "b2", 0, 1)],
            1,
        )
        assert read_plain_csv(spark, out) == [("u", "b2"), ("v", "b2")]


def test_batch_reports_are_consistent_and_restart_reuses_completed_stages(
    spark, sample_dir, out, stopped_at
):
    stopped_at(5, delivery_to_reports, spark, sample_dir, out)
    mtimes_before = (
        get_file_mtimes(Path(out, "_merged"))
        | get_file_mtimes(Path(out, "extract"))
        | get_file_mtimes(Path(out, "_reports/summary"))
    )
    metrics = {
        (row.section, row.label): row.value
        for row in delivery_to_reports(spark, sample_dir, out).collect()
    }
    assert mtimes_before.items() <= get_file_mtimes(Path(out)).items()

    summary, categories, popular, itemsets = (
        json.loads(Path(out, f"{name}.json").read_text())
        for name in ("summary", "categories", "popular", "itemsets")
    )
    assert [summary[key] for key in "ABC"] == [
        metrics["summary", name] for name in ("reviews", "in_year", "users")
    ]
    assert len(summary["D"]) == len(summary["E"]) == len(categories["result"]) == 10
    assert all(metrics["category", name] == mean for name, mean in categories["result"])
    assert dict(popular["result"]) == {
        label: n for (section, label), n in metrics.items() if section == "popular"
    }
    reported_itemsets = {
        ",".join(items) for group in itemsets["Frequent Itemsets"] for items in group
    }
    assert reported_itemsets == {
        label for section, label in metrics if section == "itemset"
    }
