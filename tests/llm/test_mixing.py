"""Test source targets against an iterative redistribution reference, and check the schedule's invariants."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starbasket.llm import jobs, mixing
from starbasket.llm.tables import read_documents
from starbasket.sources import scratch
from starbasket.sources.scratch import materialize
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import generate_text, write_corpus

SOURCES = ["big"] * 8 + ["", "Z", "é", None]
ROWS = [
    (n, generate_text(n, 20 + n % 90), None, SOURCES[n % len(SOURCES)])
    for n in range(240)
]
ROWS += [
    (300, None, None, "silent"),
    (301, " \t", None, "big"),
    (302, "a\u00a0b\x0bc", None, "tiny"),
]
ROWS += [
    (None, generate_text("long", 20_000), None, "big"),
    *[(303, "the same row", None, "Z")] * 30,
]


def compute_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: capped.get(source, words_per_weight * weights[source])
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("sources"), documents=ROWS)


def test_mix_meets_source_targets_and_is_independent_of_input_layout(
    spark, strained, data, tmp_path
):
    mix_df = materialize(jobs.source_mix(spark, data))
    rows = mix_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_target_sizes(sizes)

    assert Counter(row[:2] for row in rows) == Counter(
        (n, len((text or "").encode().split())) for n, text, *_ in ROWS
    )
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    assert all(row.taken <= 3 * row.size for row in rows) and sampled_words["tiny"] == 6
    assert rows_of(
        jobs.source_mix(strained, write_corpus(tmp_path, documents=ROWS[::-1]))
    ) == rows_of(mix_df)


def test_plan_has_equal_blocks_and_balanced_prefixes_and_materializes_whole_documents(
    strained, data
):
    docs = read_documents(strained, data)
    sizes = mixing.document_sizes(docs)
    plan_df = materialize(
        mixing.plan_mix(sizes, jobs.build_cyclic_targets(sizes), block_words=32)
    )
    blocks = sorted(
        plan_df.groupBy("slot", "key.source").agg(F.sum("n_words")).collect()
    )
    total_counts = Counter(source for _, source, _ in blocks)
    running_counts = Counter()
    assert len({slot for slot, _, _ in blocks}) == len(blocks)
    assert (
        max(Counter(source for _, source, n_words in blocks if n_words != 32).values())
        == 1
    )
    for n_slots, (_, source, _) in enumerate(blocks, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[source_name] - n_slots * n / len(blocks)) < 5
            for source_name, n in total_counts.items()
        )

    mixed_df = mixing.materialize_mix(docs, plan_df)
    copy_counts = Counter(
        row.doc_id for row in mixed_df.filter("key = place").collect()
    )
    assert mixed_df.columns == [*docs.columns, "position"]
    assert (copy_counts[302], copy_counts[300], copy_counts[301]) == (
        3,
        0,
        0,
    ) and 30 <= copy_counts[303] <= 90


def test_sources_without_positive_weight_get_zero_target(spark):
    sources = [("a", 10, 1.0), ("b", 100, 0.25), ("c", 50, None), ("d", 50, -1.0)]
    targets_df = mixing.with_targets(
        create_materialized_df(
            spark, sources, "source string, source_size long, weight double"
        ),
        2,
        120,
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "a": 20,
        "b": 100,
        "c": 0,
        "d": 0,
    }


def test_all_targets_are_capped_when_word_budget_exceeds_capacity(spark):
    sources_df = create_materialized_df(
        spark,
        [("a", 10, 1.0), ("b", 100, 0.25)],
        "source string, source_size long, weight double",
    )
    assert dict(
        mixing.with_targets(sources_df, 2, 1_000).select("source", "target").collect()
    ) == {"a": 20, "b": 200}


def test_thousands_of_sources_are_weighted_and_scheduled_without_single_partition_shuffle(
    spark, monkeypatch
):
    session = spark.newSession()
    plans = []
    write_table = scratch.write_table
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_table_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    word_counts = {
        f"host {n}" if n else None: 1 + 30_000 // (n + 1) for n in range(3_000)
    }
    rows = [
        (doc_id, "word " * n, source)
        for doc_id, (source, n) in enumerate(word_counts.items())
    ]
    sizes = mixing.document_sizes(
        create_materialized_df(session, rows, "doc_id long, text string, source string")
    )
    targets_df = jobs.build_cyclic_targets(sizes)
    sampled_words = dict(
        mixing.plan_mix(sizes, targets_df)
        .groupBy("key.source")
        .sum("n_words")
        .collect()
    )

    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        compute_target_sizes(word_counts)
    )
    assert sampled_words == pytest.approx(compute_target_sizes(word_counts), abs=0.5)
    assert not re.search(r"source.*\n.*Exchange SinglePartition", "".join(plans))
