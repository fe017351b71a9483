"""Test BWT merging against sorted suffixes, and substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starbasket.llm import anchors, suffix_dedup
from starbasket.llm.anchors import Anchors
from starbasket.llm.bwt import BwtMerge, transform
from starbasket.llm.jobs import repeated_passages
from starbasket.llm.suffix_dedup import (
    FAMILY_BYTES,
    with_repeated_spans,
    remove_repeated_spans,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_records,
    with_clashing_columns,
    write_corpus,
)

strings = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab", b"aaaaaaa"]), max_size=8
).map(b"".join)


def find_duplicate_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + width]
        for text in encoded
        for pos in range(len(text) - width + 1)
    )
    spans_per_text = [[] for _ in encoded]
    for text, spans in zip(encoded, spans_per_text):
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + width))
    return spans_per_text


def compute_dedup_stats(
    doc_id: int, text: str | None, spans: list[tuple[int, int]]
) -> tuple:
    encoded = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), len(encoded)]
    deduped = b"".join(
        encoded[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return (
        doc_id,
        len(encoded),
        len(encoded) - len(deduped),
        len(spans),
        sha256(deduped).hexdigest(),
    )


@example([[b"ab" * 30, b"b" + b"ab" * 9 + b"b"], [b"ab" * 12 + b"a" * 20]], 23)
@given(
    st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 70),
)
def test_merged_bwt_and_lcp_array_match_sorted_suffixes(shards, depth):
    texts = [string for shard in shards for string in shard]
    transforms = list(map(transform, shards))
    suffixes = sorted(
        (text[pos:], index, pos)
        for index, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    expected_bwt = [texts[index][pos - 1] if pos else 0 for _, index, pos in suffixes]
    full_merge = BwtMerge(transforms, 100)
    assert (
        np.concatenate([shard.symbols for shard in transforms])[
            full_merge.interleave
        ].tolist()
        == expected_bwt
    )
    assert transform(texts).symbols.tolist() == expected_bwt

    for min_length in (0, depth):
        merge = BwtMerge(transforms, depth, min_length)
        prefixes = [
            suffix[:depth] for suffix, _, _ in suffixes if len(suffix) >= min_length
        ]
        assert [
            texts[merge.string[row]][merge.offset[row] :][:depth]
            for row in merge.interleave
        ] == prefixes
        assert merge.common.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]


@given(
    st.lists(strings, min_size=1, max_size=6),
    st.integers(1, 6),
    st.integers(0, 6),
    st.sampled_from([3, 1000]),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes, slack, chunk_size
):
    width, anchor_by_window = anchor_bytes + slack, {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "STRETCH", chunk_size)
        actual = Anchors(width, anchor_bytes).segments(pa.array(texts)).to_pylist()
    for text, segments in zip(texts, actual, strict=True):
        start_ranges = [
            range(segment["start"], segment["stop"] - width + 1) for segment in segments
        ]
        assert [pos for starts in start_ranges for pos in starts] == list(
            range(len(text) - width + 1)
        )
        for segment, starts in zip(segments, start_ranges):
            windows = {text[pos : pos + width] for pos in starts}
            assert len(starts) <= slack + 1 and (
                segment["recurs"] or len(windows) == len(starts)
            )
            assert all(
                anchor_by_window.setdefault(window, segment["anchor"])
                == segment["anchor"]
                for window in windows
            )


def make_edge_case_rows() -> list[tuple]:
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "ab" * 5_000,
        "\0" * 300,
        "😀é" * 80,
    ]
    texts += [
        f"1{generate_text('fits', 99)[:200]}1",
        f"2{generate_text('fits', 99)[:200]}2",
    ]
    texts += [
        f"1{generate_text('nearly', 99)[:199]}1",
        f"2{generate_text('nearly', 99)[:199]}2",
    ]
    texts += [
        generate_text("split", 99)[:150],
        generate_text("split", 99)[150:300],
        generate_text("split", 99)[:300],
    ]
    texts += [
        long_text,
        f"{long_text[70_000:71_000]} and {long_text[71_005:72_000]}",
        f"{generate_text('own', 50)} twice {generate_text('own', 50)}",
    ]
    texts += [
        f"{generate_text(n, n)} {passage[n % 7 :]} {generate_text(-n, 40)}"
        for n in range(1, 60)
    ]
    return [
        *enumerate(texts),
        *[(500, generate_text("row", 60))] * 2,
        (500, generate_text("tied", 60)),
        (None, passage),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_repeated_spans_match_brute_force(request, session):
    rows = make_edge_case_rows()
    actual = with_repeated_spans(
        with_clashing_columns(documents(request.getfixturevalue(session), rows))
    )
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.spans))
        for row in actual.filter("digest = 'mine'").collect()
    )
    assert actual == Counter(
        (*row, *spans)
        for row, spans in zip(
            rows, find_duplicate_spans([text for _, text in rows], 200)
        )
    )


def test_skewed_anchors_are_split_until_within_threshold(spark, monkeypatch):
    session = spark.newSession()
    max_anchor_counts = []
    original_merged_spans = suffix_dedup._merged_spans
    session.conf.set(FAMILY_BYTES.key, 500)

    def spy_merged_spans(segments, **kwargs):
        max_anchor_counts.append(
            max(
                (row[1] for row in segments.groupBy("anchor").count().collect()),
                default=0,
            )
        )
        return original_merged_spans(segments, **kwargs)

    monkeypatch.setattr(suffix_dedup, "_merged_spans", spy_merged_spans)
    rng = random.Random(0)
    texts = [
        f"{rng.randbytes(15).hex()}{generate_text('line', 12)}{rng.randbytes(15).hex()}"
        for _ in range(600)
    ]
    actual = (
        with_repeated_spans(documents(session, enumerate(texts)), 40)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == find_duplicate_spans(
        texts, 40
    )
    assert (
        len(max_anchor_counts) > 1
        and 40 * max(max_anchor_counts) <= suffix_dedup.SKEW_THRESHOLD_FAMILIES * 500
    )


def test_span_removal_respects_utf8_character_boundaries(spark):
    # In UTF-8, the two accented letters share their first byte, and the two emoji share their first three.
    rows = [
        (1, "one shared é!"),
        (2, "two shared è?"),
        (3, "x😀 passage 😀"),
        (4, "y passage 😁z"),
        (5, None),
        (6, ""),
    ]
    actual = remove_repeated_spans(documents(spark, rows), 8).select("doc_id", "text")
    assert rows_of(actual) == [
        (1, "one!"),
        (2, "two?"),
        (3, "x😀"),
        (4, "yz"),
        (5, None),
        (6, ""),
    ]


def test_job_reports_dedup_stats_per_document(spark, sample_dir, tmp_path):
    rows = [
        (record["doc_id"], record["text"])
        for record in read_records(sample_dir, "documents")
    ]
    expected = [
        compute_dedup_stats(*row, spans)
        for row, spans in zip(
            rows, find_duplicate_spans([text for _, text in rows], 200)
        )
    ]
    assert sorted(rows_of(repeated_passages(spark, sample_dir))) == sorted(expected)
    assert {0, 1, 2} <= {n_spans for _, _, _, n_spans, _ in expected}

    edge_case_dir = write_corpus(
        tmp_path / "odd", documents=[(1, None, None, None), (2, "", "", "")]
    )
    assert rows_of(repeated_passages(spark, edge_case_dir)) == [
        compute_dedup_stats(1, None, []),
        compute_dedup_stats(2, "", []),
    ]
    assert rows_of(repeated_passages(spark, write_corpus(tmp_path / "empty"))) == []
