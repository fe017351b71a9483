"""Test that template windows are independent of chunk boundaries. All texts are synthetic."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starbasket.llm.characters import PIECE_CHARS
from starbasket.llm.templates import WindowShape, template_windows
from tests.llm.corpus import measure_peak_memory

SHAPES = [
    WindowShape(4),
    WindowShape(3, literal=True),
    WindowShape(2, literal=True, entire=True),
]
PARTS = [
    "Tom ",
    "Mary Ann ",
    "buys ",
    "rice",
    "12 ",
    "1,250.5",
    "twenty ",
    "kg ",
    "%",
    "米飯",
    "。",
    ",",
    "\n",
    "; ",
]
TEXTS = st.none() | st.lists(st.sampled_from(PARTS), max_size=40).map("".join)


def make_record_batch(texts: list[str | None]) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": range(len(texts)), "text": pa.array(texts, pa.string())}
    )


def collect_windows(
    batch: pa.RecordBatch, chunk_chars: int, shapes=SHAPES, hash_filter=None
) -> list[dict]:
    results = template_windows(shapes, hash_filter, chunk_chars, [batch])
    return sorted(
        (
            row
            for result in results
            for row in result.drop_columns("n_tokens").to_pylist()
        ),
        key=str,
    )


@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 40))
@settings(deadline=None)
def test_windows_are_independent_of_chunk_size(texts, chunk_chars):
    assert collect_windows(make_record_batch(texts), chunk_chars) == collect_windows(
        make_record_batch(texts), PIECE_CHARS
    )


def test_finds_passage_at_end_of_50mb_text_with_bounded_memory():
    filler = "quite ordinary " * 3_400_000
    passage = "Mary Ann often buys 12"
    target_hashes = np.array(
        [
            row["template"]
            for row in collect_windows(
                make_record_batch(["Tom often buys 5"]), PIECE_CHARS, SHAPES[:1]
            )
        ]
    )
    batch = make_record_batch([filler + passage])
    matches, peak_bytes = measure_peak_memory(
        lambda: collect_windows(
            batch,
            PIECE_CHARS,
            SHAPES[:1],
            lambda hashes: np.isin(hashes.view(np.int64), target_hashes),
        )
    )
    assert [(row["position"], row["span_start"]) for row in matches] == [
        (6_800_000, len(filler))
    ]
    assert peak_bytes < 3 * batch.nbytes
