"""Tests for the second SON pass as a standalone job: restarts and validation of published reports."""

import json
from itertools import combinations
from pathlib import Path

import pytest

from starbasket.operators.candidates import SONMiner
from starbasket.plans import deliveries_sql
from starbasket.plans.deliveries import itemset_report_check
from starbasket.plans.itemset_reports import run_itemsets, run_report_check
from starbasket.sources.store import Store
from tests import brute_force
from tests.brute_force import make_skewed_baskets
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.test_reports import group_by_size, write_pairs_csv


def test_restart_verifies_stored_candidates_without_mining_again(
    spark, tmp_path, out, stopped_at, monkeypatch
):
    baskets = make_skewed_baskets(0, n_long=1)
    work_dir = str(tmp_path / "work")
    csv_path = write_pairs_csv(tmp_path, baskets)
    stopped_at(1, run_itemsets, spark, csv_path, out, work_path=work_dir, after=True)
    assert (
        not Path(out).exists()
        and "support" not in Store(spark, work_dir).read("candidates").columns
    )

    with monkeypatch.context() as patch:
        patch.delattr(SONMiner, "candidates")
        rows = run_itemsets(spark, csv_path, out, work_path=work_dir).collect()
    assert {
        tuple(row.itemset.split(",")): row.support for row in rows
    } == brute_force.frequent(baskets, 8)
    assert run_itemsets(
        spark, csv_path, out, support=5, work_path=work_dir
    ).count() == len(brute_force.frequent(baskets, 5))


@pytest.mark.parametrize("indent", [None, 2])
def test_report_check_finds_lapsed_and_missed_negative_border_itemsets(
    spark, tmp_path, indent
):
    old_baskets = make_skewed_baskets(0) | {
        f"circle{i}": set("wxyz") - {"wxyz"[i % 4]} for i in range(24)
    }
    new_baskets = make_skewed_baskets(1) | {
        f"circle{i}": set("vwxyz") for i in range(6)
    }
    reported = brute_force.frequent(old_baskets, 6)
    report_path = tmp_path / "report.json"
    report_path.write_text(
        json.dumps(
            {"Candidates": [], "Frequent Itemsets": group_by_size(reported)},
            indent=indent,
        )
    )

    statuses = {
        items: "confirmed" if brute_force.support(new_baskets, items) >= 6 else "lapsed"
        for items in reported
    }
    for items in brute_force.frequent(new_baskets, 6).keys() - reported.keys():
        if all(
            subset in reported
            for size in range(1, len(items))
            for subset in combinations(items, size)
        ):
            statuses[items] = "missed"
    assert {len(items) for items, status in statuses.items() if status == "missed"} == {
        1,
        2,
        3,
        4,
    }
    expected = [
        (",".join(key), len(key), brute_force.support(new_baskets, key), status)
        for key, status in statuses.items()
    ]
    assert sorted(
        rows_of(
            run_report_check(
                spark, str(report_path), write_pairs_csv(tmp_path, new_baskets), 0, 6
            )
        )
    ) == sorted(expected)


def test_restarted_report_check_reuses_completed_report(
    spark, sample_dir, out, stopped_at, monkeypatch
):
    stopped_at(6, itemset_report_check, spark, sample_dir, out)
    old_csv = Path(out, "extract.csv").read_text()
    report_json = Path(out, "report.json").read_text()

    monkeypatch.delattr(SONMiner, "verified")
    result_df = itemset_report_check(spark, sample_dir, out)
    assert_same_rows(result_df, run_sql(deliveries_sql.CHECKED_REPORT, sample_dir))
    new_csv = Path(out, "extract.csv").read_text()
    assert Path(out, "report.json").read_text() == report_json
    assert (
        new_csv != old_csv
        and new_csv.count("user_id,business_id\n")
        == old_csv.count("user_id,business_id\n")
        == 1
    )
