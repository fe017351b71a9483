"""Test that association rules are backtested on later baskets without producing a row per (rule, basket) pair."""

from itertools import combinations

from starbasket.operators.rules import backtest_rules
from starbasket.sources import scratch
from tests.brute_force import create_edges_df, create_materialized_df
from tests.plans import collect_plan_metric

RULES_SCHEMA = "antecedent array<string>, consequent string, support long, n_antecedent long, confidence double"


def run_backtest_with_reference(spark, rules: list[tuple], earlier: dict, later: dict):
    """Backtest (antecedent, consequent) rules and return the result with brute-force offered and followed counts."""
    rows, expected = [], {}
    for antecedent, consequent in rules:
        matching = [
            basket for basket, items in earlier.items() if items.issuperset(antecedent)
        ]
        offered = [basket for basket in matching if consequent not in earlier[basket]]
        rows.append(
            (antecedent, consequent, len(matching) - len(offered), len(matching), 0.5)
        )
        expected[antecedent, consequent] = len(offered), sum(
            consequent in later.get(basket, ()) for basket in offered
        )
    return (
        backtest_rules(
            create_materialized_df(spark, rows, RULES_SCHEMA),
            create_edges_df(spark, earlier),
            create_edges_df(spark, later),
        ),
        expected,
    )


def collect_outcomes(df) -> list:
    return sorted(
        ((tuple(row.antecedent), row.consequent), (row.n_offered, row.n_followed))
        for row in df.collect()
    )


def test_backtest_avoids_rule_basket_join_explosion(spark, monkeypatch):
    earlier = {str(index): set("abcdefg") for index in range(100)} | {
        "full": set("abcdefgz")
    }
    rules = [
        (antecedent, "z")
        for size in range(1, 8)
        for antecedent in combinations("abcdefg", size)
    ]
    join_row_counts = []
    original_write_table = scratch.write_table

    def spy_write_table(table, path):
        result = original_write_table(table, path)
        join_row_counts.extend(collect_plan_metric(table, r"\w+Join", "numOutputRows"))
        return result

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    actual, expected = run_backtest_with_reference(
        spark, rules, earlier, {str(index): {"z"} for index in range(90)}
    )
    assert collect_outcomes(actual) == sorted(expected.items())
    assert max(
        join_row_counts + collect_plan_metric(actual, r"\w+Join", "numOutputRows")
    ) <= sum(map(len, earlier.values()))


def test_chunked_counts_are_exact_for_long_baskets_and_hot_consequent(strained):
    earlier = {
        str(index): set("abcdefgz"[index % 3 : 7 + index % 2]) for index in range(200)
    }
    earlier["long"] = set("abcdefghijklmnopq")
    later = {basket: {"z", "a"} for basket in [*list(earlier)[20:], "newcomer"]}
    rules = [
        (antecedent, "z")
        for size in range(1, 8)
        for antecedent in combinations("abcdefg", size)
    ]
    actual, expected = run_backtest_with_reference(
        strained, [*rules, (("c",), "a"), (("c",), "b"), (("a",), "c")], earlier, later
    )
    assert collect_outcomes(actual) == sorted(expected.items())
