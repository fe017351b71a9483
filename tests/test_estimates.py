"""Check that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from starbasket.plans import estimates, mining_sql, statistics_sql
from starbasket.sources.store import Store
from tests.compare import rows_of, run_sql
from tests.tables import read_rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_users(spark, data_dir, out):
    exact = {
        row[:2]: row[2]
        for row in rows_of(run_sql(statistics_sql.DISTINCT_USERS, data_dir))
    }
    estimated = rows_of(estimates.approx_distinct_users(spark, data_dir, out))
    assert sorted(row[:2] for row in estimated) == sorted(exact)

    errors = [
        (abs(n - exact[category, period]), exact[category, period])
        for category, period, n in estimated
    ]
    assert all(error <= max(4, 0.15 * n) for error, n in errors)
    assert sum(error <= max(2, 0.05 * n) for error, n in errors) >= 0.99 * len(errors)
    sketches = rows_of(Store(spark, out).read("sketches"))
    assert all(len(sketch) <= 2**estimates.SKETCH_BITS + 100 for *_, sketch in sketches)


def assert_heavy_hitter_words(spark, data_dir: str) -> None:
    exact = {
        word: n for word, n, _ in rows_of(run_sql(statistics_sql.WORD_COUNTS, data_dir))
    }
    total = sum(exact.values())
    estimated = dict(rows_of(estimates.approx_heavy_words(spark, data_dir)))
    assert estimated.keys() >= {word for word, n in exact.items() if n >= total / 1000}
    assert all(
        exact[word] >= total / 2000 and abs(n - exact[word]) <= total / 2000
        for word, n in estimated.items()
    )


def test_heavy_hitter_words(spark, data_dir):
    assert_heavy_hitter_words(spark, data_dir)


def test_heavy_hitter_words_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    def make_review_text(i: int) -> str:
        return " ".join(
            [f"heavy{i % 9}", f"light{i % 21}", *(f"w{i}-{n}" for n in range(100))]
        )

    rows = [(str(i), "u", "b", 1.0, "", make_review_text(i)) for i in range(4000)]
    assert_heavy_hitter_words(spark, write_tables(tmp_path, reviews=rows))


def test_basket_size_quantiles(spark, data_dir):
    pairs = {row[1:3] for row in read_rows(data_dir, "reviews") if None not in row[1:3]}
    quantiles = sorted(rows_of(estimates.approx_basket_size_quantiles(spark, data_dir)))
    assert len(quantiles) == (10 if pairs else 0)
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[2]))
    for case, per_mille, n_items in quantiles:
        basket_sizes = list(Counter(pair[case - 1] for pair in pairs).values())
        assert n_items in basket_sizes
        assert (
            sum(size <= n_items for size in basket_sizes)
            >= len(basket_sizes) * (per_mille - 1) / 1000 - 1
        )
        assert (
            sum(size < n_items for size in basket_sizes)
            <= len(basket_sizes) * (per_mille + 1) / 1000 + 1
        )


def test_sampled_itemsets(spark, sample_dir):
    exact = defaultdict(int, rows_of(run_sql(mining_sql.REVIEWED_SETS, sample_dir)))
    rows = rows_of(estimates.sampled_itemsets(spark, sample_dir))
    estimated = {itemset: estimate for itemset, _, estimate in rows}
    high_support = [itemset for itemset, support in exact.items() if support >= 40]

    assert rows == rows_of(estimates.sampled_itemsets(spark, sample_dir))
    assert all(
        estimate >= 20 and estimate <= 2 * exact[itemset]
        for itemset, estimate in estimated.items()
    )
    assert high_support and sum(
        itemset in estimated for itemset in high_support
    ) >= 0.9 * len(high_support)
    within_tolerance = [
        abs(n - exact[itemset]) <= 4 * math.sqrt(exact[itemset])
        for itemset, n in estimated.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
