"""Test SimHash grouping and the pigeonhole search against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from starbasket.llm import jobs, pigeonhole
from starbasket.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    group_bits,
    hamming_pairs,
)
from starbasket.llm.simhash import remove_near_duplicates
from starbasket.llm.tables import read_documents
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import connected_components, generate_text, write_corpus


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints() -> list[int]:
    """Return a cluster of fingerprints that differ in a few bits, plus random ones that each have a near neighbour."""
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 14)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
        for _ in range(500)
    }
    for value in [rng.getrandbits(64) for _ in range(200)]:
        fingerprints |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))),
        }
    return sorted(value - 2**63 for value in fingerprints)


@pytest.mark.parametrize(
    ("session", "distance", "n_parts"),
    [("spark", 2, None), ("strained", 2, 2), ("spark", 4, 3)],
)
def test_finds_all_pairs_within_hamming_distance(
    request, monkeypatch, session, distance, n_parts
):
    monkeypatch.setattr(pigeonhole, "TILE_ROWS", 16)
    fingerprints = make_clustered_fingerprints()
    df = create_materialized_df(
        request.getfixturevalue(session), list(zip(fingerprints)), "fingerprint long"
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(rows_of(hamming_pairs(df, distance, n_parts))) == expected


def test_allocated_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in zip(costs, allocate_thresholds(costs), strict=True):
        assert (
            tuple(actual)
            == min(
                (row[range(3), np.add(allocation, 1)].sum(), allocation)
                for allocation in valid_allocations
            )[1]
        )


def test_correlated_bits_share_a_partition():
    is_correlated = np.arange(64) % 4 == 1
    assert set(
        group_bits(np.eye(64) + np.outer(is_correlated, is_correlated), 4)[0]
    ) == set(np.flatnonzero(is_correlated))


def test_probe_plan_skips_high_collision_bit_partition(spark):
    rng = random.Random(1)
    skewed_fingerprints = [rng.getrandbits(40) << 21 for _ in range(1_500)]
    df = create_materialized_df(
        spark,
        list(zip(skewed_fingerprints + [rng.getrandbits(63) for _ in range(1_500)])),
        "fingerprint long",
    )
    thresholds = allocate_thresholds(
        ProbePlan.fit(df, 2).costs(np.array(skewed_fingerprints, np.uint64))
    )
    assert (np.sort(thresholds) == [-1, 0, 1]).all()


def test_edge_case_groups_match_brute_force_and_dedup_keeps_one_row_per_group(
    spark, tmp_path
):
    base_text = generate_text("base", 2_500)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one",
        "É a",
        "é a",
        "a\u00a0b c",
        "a b\x0cc",
        generate_text("long", 70_000),
    ]
    texts += [f"{base_text} {generate_text(n, n)}" for n in range(12)]
    rows = [
        *enumerate(texts),
        *[(50, "a b c d")] * 3,
        (None, "A B C D"),
        (None, "nameless"),
        (3, "shared id"),
    ]
    data_dir = write_corpus(tmp_path, documents=[(*row, None, None) for row in rows])

    fingerprints = [simhash(text) for _, text in rows]
    groups = connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2],
    )
    docs_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
        if doc_id is not None
    ]
    min_doc_ids = {
        value: min(
            (doc_id for doc_id, fingerprint in docs_with_ids if fingerprint in group),
            default=None,
        )
        for value, group in groups.items()
    }
    expected = Counter(
        (doc_id, f"{value:016x}", min_doc_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    )
    assert max(map(len, groups.values())) > 2
    assert Counter(rows_of(jobs.simhash_groups(spark, data_dir))) == expected

    docs = read_documents(spark, data_dir)
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = Counter(
        min_doc_ids[value] for value in set(map(min, groups.values()))
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids
