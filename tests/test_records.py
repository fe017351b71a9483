"""Test parsing of raw lines and fields. The malformed lines are synthetic."""

import datetime
import json
import random

from starbasket.functions.fields import (
    parse_date_prefix,
    split_categories,
    contains_year,
    extract_year,
)
from starbasket.operators.merge import latest_per_key
from starbasket.sources.lines import read_lines
from starbasket.sources.records import parse_json_lines, parse_pair_lines
from starbasket.sources.tables import literal_table
from tests.tables import write_lines

INVALID_RECORD = (False, None, None)
JSON_LINES = {
    '{"text": "a", "stars": 4}': (True, "a", 4.0),
    ' {"stars":4.35,"text":" \\u00e9\\n\\ud83d\\ude00"}\t': (True, " é\n😀", 4.35),
    '{"\\u0074ext": "", "stars": -1E2}': (True, "", -100.0),
    '{"stars": 100000000000000000000000000000000000000000}': (True, None, 1e41),
    '{"text": 5, "stars": "5"}': (True, None, None),
    '{"text": ["a"], "stars": true}': (True, None, None),
    '{"text": {"text": "a"}, "stars": [1]}': (True, None, None),
    '{"text": null, "stars": null}': (True, None, None),
    '{"Text": "a", "reply": {"text": "b", "stars": 1}}': (True, None, None),
    '{"text": "first", "text": "last"}': (True, "last", None),
    '{"text": "a", "_end_of_line": "x"}': (True, "a", None),
    '{"stars": 2, "text": {"a": 1, "a": 2}}': (True, None, 2.0),
    '{"text": "a"},{"_end_of_line": 1}': INVALID_RECORD,
    '{"a":1}],"found":[{"text":"x"}': INVALID_RECORD,
    '{"a":1},{}],"other":[{"text":"x"}': INVALID_RECORD,
    "{}": (True, None, None),
    **dict.fromkeys(
        ["", " ", "null", "5", '"a"', "[]", '[{"text": "a"}]', "plain text"],
        INVALID_RECORD,
    ),
    **dict.fromkeys(
        ['{"text": "a"', '{"text": "a', '{"text":', '{"text": ["a"', "{"],
        INVALID_RECORD,
    ),
    **dict.fromkeys(
        ["{} x", "{}{}", "{},{}", "{},", "{}}", "{}]", "{},{}]"], INVALID_RECORD
    ),
    **dict.fromkeys(
        ["{'text': 'a'}", '{"stars": NaN}', '{"stars": 01}', '{"text": "a",}'],
        INVALID_RECORD,
    ),
}

PAIR_LINES = {
    "1,2": ("ok", "1", "2"),
    ' 01,"2" ': ("ok", " 01", '"2" '),
    " , ": ("ok", " ", " "),
    " user_id,user_id": ("ok", " user_id", "user_id"),
    **dict.fromkeys(["", "  "], ("blank", None, None)),
    **dict.fromkeys(
        ["user_id,business_id", "user_id, business_id", "user_id"],
        ("header", None, None),
    ),
    **dict.fromkeys(
        ["1", "1,", ",2", ",", "1,2,", "1,2,3", "\t"], ("malformed", None, None)
    ),
}


def evaluate_expression(spark, values, expression) -> list:
    result_df = literal_table(
        spark, [(value,) for value in values], "value string"
    ).select(expression)
    return [row[0] for row in result_df.collect()]


def test_parses_exactly_one_json_object_per_line_with_typed_fields(spark):
    lines_df = literal_table(spark, [(line,) for line in JSON_LINES], "line string")
    parsed_df = parse_json_lines(lines_df, {"text": "string", "stars": "double"})
    assert {
        row.line: (row.is_record, row.text, row.stars) for row in parsed_df.collect()
    } == JSON_LINES


def test_json_parsing_matches_strict_parser_on_fuzzed_lines(spark):
    rng = random.Random(0)
    valid_lines = [
        '{"stars": 3, "text": "q\\"\\n"}',
        '{"text":["a",{"b":1}],"stars":1e2}',
        '{"x":{"text":"n"},"text":""}',
    ]

    def corrupt(line: str) -> str:
        pos = rng.randrange(len(line) + 1)
        return (
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ \t0-.en/'])
            + line[pos + rng.randrange(2) :]
        )

    def parse_strict(line: str) -> tuple:
        try:
            text, stars = map(json.loads(line).get, ("text", "stars"))
        except (ValueError, AttributeError):
            return INVALID_RECORD
        return (
            True,
            text if type(text) is str else None,
            stars if type(stars) in (int, float) else None,
        )

    lines = {corrupt(corrupt(rng.choice(valid_lines))) for _ in range(10_000)}
    parsed_df = parse_json_lines(
        literal_table(spark, zip(lines), "line string"),
        {"text": "string", "stars": "double"},
    )
    assert [
        row
        for row in parsed_df.collect()
        if (row.is_record, row.text, row.stars) != parse_strict(row.line)
    ] == []


def test_pair_lines_are_split_without_trimming_or_unquoting(spark):
    parsed_df = parse_pair_lines(
        literal_table(spark, [(line,) for line in PAIR_LINES], "line string")
    )
    assert {
        row.line: (row.status, row.user_id, row.business_id)
        for row in parsed_df.collect()
    } == PAIR_LINES


def test_arrival_order_follows_file_and_line_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    write_lines(tmp_path / "a.csv", [f"{key},a{i}" for i in range(900) for key in "xy"])
    write_lines(tmp_path / "b.csv", ["y,b1", "y,b0"])
    pairs_df = parse_pair_lines(read_lines(session, str(tmp_path)))
    assert dict(latest_per_key(pairs_df, "user_id", ["business_id"]).collect()) == {
        "x": "a899",
        "y": "b0",
    }


def test_categories_split_at_comma_and_space_only(spark):
    actual = evaluate_expression(
        spark, ["A, B", "A,B", "A,  A, ", "", None], split_categories("value")
    )
    assert actual == [["A", "B"], ["A,B"], ["A", " A", ""], [""], None]


def test_dates_are_read_as_text(spark):
    dates = [
        "2016-02-29T01:02:03Z",
        "2018-02-30",
        "03/18/2017",
        "2018-1-2",
        "٢٠١٨",
        None,
    ]
    assert evaluate_expression(spark, dates, extract_year("value")) == [
        2016,
        2018,
        2017,
        2018,
        None,
        None,
    ]
    assert evaluate_expression(spark, dates, parse_date_prefix("value")) == [
        datetime.date(2016, 2, 29),
        *[None] * 5,
    ]
    assert evaluate_expression(spark, dates, contains_year(18, "value")) == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
