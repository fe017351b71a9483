"""Test that per-business word aggregation keeps task size bounded as review volume grows."""

import pytest

from starbasket.limits import EXPANDED_BYTES
from starbasket.models.category_votes import business_words
from starbasket.sources.sizes import estimate_source_bytes
from tests.brute_force import create_materialized_df

SCHEMA = "business_id string, text string"


def test_partition_count_scales_with_input_size(spark):
    session = spark.newSession()
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    reviews = create_materialized_df(
        session, [(f"b{index}", f"word{index} good") for index in range(2_000)], SCHEMA
    )
    session.conf.set(EXPANDED_BYTES.key, estimate_source_bytes(reviews) // n_tasks)
    assert business_words(reviews).rdd.getNumPartitions() >= n_tasks


@pytest.mark.parametrize(("session", "longest"), [("spark", 51), ("strained", 3)])
def test_deduplicates_words_per_business_and_chunks_hot_keys(request, session, longest):
    rows = [("hot", f"Good good word{index}") for index in range(50)]
    rows += [("calm", "good, tea"), ("calm", "tea"), ("silent", None), (None, "lost")]
    actual = business_words(
        create_materialized_df(request.getfixturevalue(session), rows, SCHEMA)
    ).collect()
    expected = [
        ("calm", "good"),
        ("calm", "tea"),
        ("hot", "good"),
        *(("hot", f"word{index}") for index in range(50)),
    ]
    assert sorted(
        (row.business_id, word) for row in actual for word in row.words
    ) == sorted(expected)
    assert max(len(row.words) for row in actual) <= longest
