"""Test Merkle manifests against a reference tree built level by level. The tampered documents are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starbasket.llm.jobs import corpus_manifest, corpus_verification
from starbasket.llm.manifest import (
    BLOCK_HEIGHT,
    build_manifest,
    proof_digest,
    verify_documents,
)
from starbasket.llm.witnesses import Frontier, tree_height
from starbasket.sources.scratch import materialize
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import generate_text, read_records, with_clashing_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int = 3
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof path, as (left siblings, right siblings) per level."""
    paths, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, path in enumerate(paths):
            node_idx = leaf_idx // subtree_size
            group_start = node_idx - node_idx % arity
            path.append(
                (
                    "".join(nodes[group_start:node_idx]),
                    "".join(nodes[node_idx + 1 : group_start + arity]),
                )
            )
        nodes, subtree_size = [
            digest(*nodes[node_idx : node_idx + arity])
            for node_idx in range(0, len(nodes), arity)
        ], subtree_size * arity
    return nodes[0], paths


def brute_force_manifest(rows: list[tuple]) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and proof path."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [[row for row in rows if row[1] == source] for source in sources]
    trees = [build_merkle_tree(list(map(leaf_of, group))) for group in groups]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, leaf_of(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    ]


def assert_manifest_matches(rows: list[tuple], manifest_df) -> None:
    actual = rows_of(
        manifest_df.select(
            "doc_id", "source", "leaf", "subroot", "root", proof_digest()
        )
    )
    expected = [
        (*row[:2], *digests, digest(*map("".join, path)))
        for row, *digests, path in brute_force_manifest(rows)
    ]
    assert Counter(actual) == Counter(expected)


def make_edge_case_rows() -> list[tuple]:
    sizes = {"hot": 100, None: 10, "": 9, "é": 1, "￿": 2, "😀": 28} | {
        f"s{n}": 1 + n % 4 for n in range(24)
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        ((n * 37) % 1000 - 20, source, "aa", n, generate_text(n, 5))
        for n, source in enumerate(sources)
    ]
    rows += [
        (None,) * 5,
        (2000, "hot", "", 0, ""),
        (2001, "hot", None, None, generate_text("long", 50_000)),
    ]
    return (
        rows
        + [(2002, "hot", "aa", 1, "copy")] * 2
        + [(2002, "hot", "aa", 1, "tied id")]
    )


@given(st.integers(1, 90), st.integers(2, 4))
def test_incremental_witnesses_match_full_tree(n_nodes, arity):
    nodes = [digest(str(i)) for i in range(n_nodes)]
    frontier = Frontier(arity, tree_height(n_nodes, arity))
    witnesses = list(map(frontier.append, nodes))
    root = frontier.close()
    paths = [
        [(step["before"], step["after"]) for step in witness] for witness in witnesses
    ]
    assert (root, paths) == build_merkle_tree(nodes, arity)


def test_witness_is_updated_when_later_sibling_completes():
    frontier = Frontier(2, 2)
    witness = frontier.append("a")
    frontier.append("b")
    frontier.append("c")
    assert witness == [{"before": "", "after": "b"}, {"before": "", "after": ""}]
    frontier.append("d")
    assert witness[1]["after"] == digest("cd")


@pytest.mark.parametrize(
    ("block_height", "broadcast_bytes"), [(7, "10m"), (2, "10m"), (2, "-1")]
)
def test_manifest_is_independent_of_block_height_and_broadcast_threshold(
    spark, block_height, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(BLOCK_HEIGHT.key, block_height)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    assert_manifest_matches(
        make_edge_case_rows(),
        build_manifest(
            with_clashing_columns(
                create_materialized_df(session, make_edge_case_rows(), SCHEMA)
            )
        ),
    )


def test_only_unchanged_documents_are_verified(spark):
    rows = make_edge_case_rows()
    manifest_df = materialize(
        build_manifest(create_materialized_df(spark, rows, SCHEMA))
    )
    tampered_rows = [
        (2000, "hot", "", 0, None),
        (2000, "s1", "", 0, ""),
        (2002, "hot", "aa", 1, "edit"),
        (9, *rows[0][1:]),
    ]
    tampered_rows += [
        (None, None, None, None, "-"),
        (7777, "hot", "aa", 1, "not listed"),
    ]
    result_df = verify_documents(
        with_clashing_columns(
            create_materialized_df(spark, rows + tampered_rows, SCHEMA)
        ),
        manifest_df,
    )
    expected = [(row[0], row not in tampered_rows) for row in rows + tampered_rows]
    assert Counter(rows_of(result_df.select("doc_id", "verified"))) == Counter(expected)


def test_single_document_is_root_and_empty_corpus_returns_no_rows(spark):
    row = (1, "s", "aa", 2, "é")
    manifest_df = build_manifest(create_materialized_df(spark, [row], SCHEMA))
    assert rows_of(manifest_df.select("subroot", "root", "witness")) == [
        (leaf_of(row), leaf_of(row), [])
    ]
    empty_df = create_materialized_df(spark, [], SCHEMA)
    assert rows_of(verify_documents(empty_df, build_manifest(empty_df))) == []


def test_jobs_publish_manifest_and_verify_corpus(spark, sample_dir, out):
    columns = [field.split()[0] for field in SCHEMA.split(",")]
    rows = [
        tuple(map(record.get, columns))
        for record in read_records(sample_dir, "documents")
    ]
    assert_manifest_matches(rows, corpus_manifest(spark, sample_dir, out))
    assert corpus_verification(spark, sample_dir, out).filter(
        "verified"
    ).count() == len(rows)
