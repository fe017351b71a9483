"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from starbasket.cli import build_parser, discover_jobs, main
from tests.tables import write_lines


def test_report_job_accepts_short_options(spark, tmp_path, out):
    input_path = write_lines(
        tmp_path / "pairs.csv",
        ["user_id,business_id", "1,a", "1,b", "2,a", "2,b", "3,a"],
    )
    main(
        [
            "itemsets",
            "--c",
            "2",
            "--s",
            "2",
            "--input_file",
            input_path,
            "--output_file",
            out,
        ]
    )
    assert json.loads(Path(out).read_text())["Frequent Itemsets"] == [
        [["1"], ["2"]],
        [["1", "2"]],
    ]


def test_skipped_lines_are_reported(spark, tmp_path, out, capsys):
    reviews_path = write_lines(
        tmp_path / "reviews.json", ['{"business_id": "b"}', "not a record"]
    )
    main(
        [
            "popular_businesses",
            "--review_path",
            reviews_path,
            "--output_path",
            out,
            "--n",
            "0",
        ]
    )
    assert "skipped lines: 1" in capsys.readouterr().out


def test_table_job_writes_rows_to_parquet(spark, sample_dir, out):
    options = [
        "--data_dir",
        sample_dir,
        "--per_milles",
        "100",
        "900",
        "--rows_path",
        out,
    ]
    main(["approx_basket_size_quantiles", *options])
    assert {row.per_mille for row in spark.read.parquet(out).collect()} == {100, 900}


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in discover_jobs())], ids=" ".join
)
def test_help_is_available(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: starbasket" in capsys.readouterr().out
