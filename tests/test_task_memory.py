"""Tests that a mining task's memory usage is bounded by the batch size (MAX_STEP_CELLS), not the table size."""

import math
import tracemalloc

import pyarrow as pa
import pytest

from starbasket.limits import MAX_STEP_CELLS
from starbasket.operators import growth, prefix_tree
from starbasket.plans import estimates, itemset_reports, itemsets
from tests.compare import rows_of
from tests.tables import write_tables

STEP = 20


@pytest.fixture(scope="module")
def n_circles(spark) -> int:
    return 100 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def circles_dir(tmp_path_factory, n_circles) -> str:
    """Write tables in which each group of three users visits the same three businesses in the same order."""
    visits = [
        (f"u{c}-{u}", f"b{c}-{b}", b + 1)
        for c in range(n_circles)
        for u in range(3)
        for b in range(3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("circles"),
        interactions=[visit[:2] for visit in visits],
        interaction_lines=[
            (n, "pairs.csv", f"{user},{business}")
            for n, (user, business, _) in enumerate(visits)
        ],
        reviews=[
            (user + business, user, business, 3.0, f"2018-01-0{day}", "")
            for user, business, day in visits
        ],
    )


@pytest.fixture
def stepwise(spark, monkeypatch):
    """Return a session with a small batch size, patching tasks to fail on batches far above that size."""
    make_mining_task = growth.task_function
    make_counting_task = prefix_tree.task_function
    max_batch_size = 10 * STEP

    class SizeLimitedMiner:
        def __init__(self, miner):
            self.miner = miner

        def mine(self, tails):
            if len(tails["items"].combine_chunks().flatten()) > max_batch_size:
                raise MemoryError("too many cells to mine at once")
            return self.miner.mine(tails)

    def make_size_limited_counting_task(*args):
        count_support = make_counting_task(*args)

        def count_with_size_limit(candidates, tails):
            if len(candidates) + len(tails) > max_batch_size:
                raise MemoryError("too many rows to count at once")
            return count_support(candidates, tails)

        return count_with_size_limit

    monkeypatch.setattr(
        growth, "task_function", lambda miner: make_mining_task(SizeLimitedMiner(miner))
    )
    monkeypatch.setattr(prefix_tree, "task_function", make_size_limited_counting_task)
    session = spark.newSession()
    session.conf.set(MAX_STEP_CELLS.key, STEP)
    return session


def test_long_patterns_do_not_copy_input_per_pattern_length():
    n_tails, items = 2_000, list("abcdefghijkl")
    tails = pa.Table.from_pylist(
        [
            {"anchor": "x", "basket": n, "weight": 1, "items": items}
            for n in range(n_tails)
        ]
    )
    n_cells = n_tails * len(items)
    miner = growth.PatternGrowthMiner(["anchor"], 1, (), math.inf, n_cells)
    # Warm up so that lazy imports are excluded from the measurement.
    list(miner.mine(tails[:1]))
    tracemalloc.start()
    n_patterns = sum(map(len, miner.mine(tails)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_patterns == 2 ** len(items) - 1
    assert peak_bytes < 700 * n_cells


def test_report_verifies_candidates_in_batches(stepwise, circles_dir, n_circles, out):
    df = itemset_reports.run_itemsets(
        stepwise, f"{circles_dir}/interaction_lines.parquet", out, case=2, support=3
    )
    assert sorted(rows_of(df.groupBy("support").count())) == [(3, 7 * n_circles)]


def test_empty_tails_are_dropped_before_buffering():
    class PassthroughMiner:
        def mine(self, tails):
            return tails.to_batches()

    batch = pa.record_batch({"items": [["later"], *[[]] * 999]})
    assert (
        sum(map(len, growth.task_function(PassthroughMiner())(iter([batch] * 5)))) == 5
    )
    assert not list(growth.task_function(PassthroughMiner())(iter([batch[1:]])))


def test_visit_sequences_are_mined_in_batches(stepwise, circles_dir, n_circles):
    df = itemsets.frequent_visit_sequences(stepwise, circles_dir, support=3)
    assert sorted(rows_of(df.groupBy("size", "support").count())) == [
        (2, 3, 3 * n_circles),
        (3, 3, n_circles),
    ]


def test_chunk_candidates_are_mined_in_batches(stepwise, circles_dir, n_circles):
    df = itemsets.chunk_candidates(stepwise, circles_dir, support=3)
    assert sorted(rows_of(df.groupBy("n_chunks", "support").count())) == [
        (2, 3, 7 * n_circles)
    ]


def test_business_sets_are_mined_in_batches(stepwise, circles_dir, n_circles):
    df = itemsets.frequent_business_sets(stepwise, circles_dir, support=3)
    assert sorted(rows_of(df.groupBy("support").count())) == [(3, 7 * n_circles)]


def test_sampled_itemsets_are_mined_in_batches(stepwise, circles_dir, n_circles):
    df = estimates.sampled_itemsets(stepwise, circles_dir, support=3, fraction=1.0)
    assert sorted(rows_of(df.groupBy("support_estimate").count())) == [
        (3, 7 * n_circles)
    ]
