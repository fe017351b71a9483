"""Test that packed token files round-trip the tokenizer's exact output for each full text."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starbasket.llm import jobs, token_files
from starbasket.llm.bit_packing import pack, unpack
from starbasket.llm.token_files import TokenFiles, write_token_files
from starbasket.llm.tokenizing import Encoder
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_records,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u2003\u3000\0,.'1aZés😀、", "'ll", "  ", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_is_little_endian_and_round_trips(bits, numbers):
    values = [number % 2**bits for number in numbers]
    packed = pack(np.array(values, np.uint32), bits)
    assert int.from_bytes(packed, "little") == sum(
        value << (index * bits) for index, value in enumerate(values)
    )
    assert len(packed) == -(-len(values) // 8) * bits
    assert unpack(packed, bits)[: len(values)].tolist() == values


def test_pack_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack(np.array([8], np.uint32), 3)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


def test_sample_documents_are_packed_contiguously_in_doc_id_order(
    spark, sample_dir, ids_of
):
    expected, start = [], 0
    for document in sorted(
        read_records(sample_dir, "documents"), key=lambda document: document["doc_id"]
    ):
        ids = ids_of(document["text"])
        expected.append(
            (document["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(rows_of(jobs.packed_tokens(spark, sample_dir))) == expected


def test_edge_case_rows_round_trip_across_files_by_document_and_offset(
    spark, out, ids_of, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (-1, None),
        (0, ""),
        (1, "!!"),
        (2, generate_text(2, 30_000)),
        *[(3, "again")] * 30,
    ]
    rows += [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(4, 90)),
        (None, "last"),
    ]
    write_token_files(
        with_clashing_columns(documents(session, rows[::-1])),
        out,
        jobs.default_tokenizer(),
        0,
        1_000,
    )

    files = TokenFiles(session, out)
    actual = files.documents().orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    stream = [token for row in actual for token in row.ids]
    for start, count in [(0, 3), (1_003, 77), (len(stream) - 5_000, 9_000), (5, 0)]:
        assert files.span(start, count).tolist() == stream[start : start + count]
    sizes = [file.stat().st_size for file in Path(out).rglob("*.bin")]
    assert files.bits == 16 and len(sizes) > 8 and sum(sizes) < 2.02 * len(stream)


def test_detects_corrupted_block(spark, out):
    files = write_token_files(
        documents(spark, [(1, "some words")]), out, jobs.default_tokenizer()
    )
    (file,) = Path(out).rglob("*.bin")
    # Simulate corruption by reversing the file's bytes.
    file.write_bytes(file.read_bytes()[::-1])
    with pytest.raises(PythonException, match="damaged"):
        files.checksums().collect()
