"""Test the pipeline end to end, and every job on empty tables. All texts are synthetic."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from starbasket import cli
from starbasket.llm import jobs
from starbasket.llm.tables import read_documents
from starbasket.llm.token_files import TokenFiles
from starbasket.sources.store import Store
from tests.llm.corpus import generate_text, write_corpus


def test_each_stage_processes_output_of_previous_stage(
    spark, tmp_path, out, monkeypatch
):
    benchmark_text = generate_text("item", 30)
    clean = [
        (n, generate_text(n, 80, lang), lang, f"source{n % 3}")
        for n in range(60)
        for lang in ["bb" if n % 2 else "aa"]
    ]
    clean += [
        (60, generate_text("long", 12_000), "aa", "source0"),
        (None, generate_text("nameless", 80), None, None),
    ]
    non_alphabetic = [
        (70, None, "aa", "source0"),
        (71, "", None, None),
        (72, "1 2 3", "bb", "source1"),
    ]
    duplicates = [
        clean[0],
        (80, clean[2][1].upper(), "aa", "source2"),
        (81, clean[60][1] + " more", "aa", "source1"),
    ]
    contaminated = [
        (90, f"{generate_text('leak', 40)} {benchmark_text}", "aa", "source1")
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=clean + non_alphabetic + duplicates + contaminated,
        benchmark=[(1, benchmark_text)],
    )

    stage_outputs = []
    write_table = corpus_pipeline.write_table

    def write_table_spy(df, path):
        stage_outputs.append(write_table(df, path))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    packed = corpus_pipeline.run(spark, data_dir, out).orderBy("start").collect()

    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_outputs
    ]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3].keys() <= id_counts[2].keys()
        and max(id_counts[3].values()) == 3
    )
    assert all(
        df.columns == read_documents(spark, data_dir).columns
        for df in stage_outputs[:-1]
    )
    assert [row.start + row.n_tokens for row in packed] == list(
        accumulate(row.n_tokens for row in packed)
    )
    assert TokenFiles(spark, out).span(packed[1].start - 1, 1).tolist() == [0]


def test_every_token_prefix_in_training_order_matches_source_weights(
    spark, tmp_path, out
):
    # Each source uses a distinct word, so a token ID identifies its source.
    words = ["apple", "house", "water"]
    rows = [
        (n, f" {words[n // 150]}" * (900 + n), "aa", words[n // 150])
        for n in range(450)
    ]
    data_dir = write_corpus(tmp_path / "data", documents=rows)
    mixed_df = corpus_pipeline.mix_sources(
        spark, read_documents(spark, data_dir), data_dir
    )
    corpus_pipeline.pack_tokens(
        spark,
        corpus_pipeline.write_table(mixed_df, str(tmp_path / "mixed")),
        data_dir,
        out,
    )

    token_ids = np.concatenate(
        [
            row.ids
            for row in TokenFiles(spark, out).documents().orderBy("start").collect()
        ]
    )
    spans = Store(spark, out).read("order").orderBy("slot", "block_offset").collect()
    positions = np.concatenate(
        [np.arange(span.start, span.start + span.n_tokens) for span in spans]
    )
    assert np.array_equal(np.sort(positions), np.arange(len(token_ids)))
    training_tokens = token_ids[positions][token_ids[positions] > 0]
    for weight, token in enumerate(dict.fromkeys(token_ids[token_ids > 0]), 1):
        assert (
            np.abs(
                np.cumsum(training_tokens == token)
                - np.arange(len(training_tokens)) * weight / 6
            ).max()
            < 4 * 2_048
            < len(training_tokens) / 50
        )


@pytest.mark.parametrize(
    "job",
    [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, tmp_path, out, job):
    data_dir = write_corpus(tmp_path / "data")
    options = {}
    if job is jobs.corpus_verification:
        jobs.corpus_manifest(spark, data_dir, options.setdefault("manifest_dir", out))
    assert job(spark, data_dir, **options).collect() == []


def test_job_runs_from_cli(spark, sample_dir, out):
    cli.main(["url_verdicts", "--data_dir", sample_dir, "--rows_path", out], [jobs])
    assert {row.verdict for row in spark.read.parquet(out).collect()} == {
        "allow",
        "block",
    }
