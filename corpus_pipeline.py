"""Pipeline from raw documents to packed token IDs: language identification, near-duplicate removal, benchmark
decontamination, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage processes texts without truncation, ignores extra columns regardless of
their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starbasket.llm.decontamination import drop_contaminated
from starbasket.llm.jobs import build_cyclic_targets, default_tokenizer
from starbasket.llm.language import fit_language_model, filter_by_language_confidence
from starbasket.llm.mixing import document_sizes, materialize_mix, plan_mix
from starbasket.llm.simhash import remove_near_duplicates
from starbasket.llm.tables import read_corpus_table, read_documents
from starbasket.llm.token_files import write_token_files
from starbasket.llm.training_order import publish_training_order
from starbasket.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_scratch,
    write_table,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``lang``.

    The filter ignores a row's own ``lang`` value, null or not, so duplicate rows are all kept or all dropped.
    Empty input produces empty output.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of texts linked by a SimHash Hamming distance of at most 2.

    Null IDs sort last. Duplicate rows form one cluster, as do all texts with no words. Empty input stays empty.
    """
    return remove_near_duplicates(docs, shingle_words=3, distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or re-parameterise an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped. Empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document up to three times, preserving its ID, to match the target source weights.

    Null is treated as a separate source, and texts with no words are excluded. Duplicate rows count as separate
    documents. Empty input produces empty output.
    """
    sizes = document_sizes(docs)
    return materialize_mix(
        docs, plan_mix(sizes, build_cyclic_targets(sizes)), position=None
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each row.

    The files are sorted by document ID, and their ``order`` table holds the low-discrepancy training schedule.
    Null texts are treated as empty, and duplicate rows are all written. Empty input produces empty output.
    """
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    checksums = materialize(
        write_token_files(docs, token_dir, default_tokenizer()).checksums()
    )
    publish_training_order(docs, checksums, token_dir)
    return checksums


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Token files are written to ``output_dir`` if provided.

    Each stage's output is written as Parquet to the shared scratch directory and read back, after which its
    intermediate tables are released.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = new_scratch_path(spark, name)
        with short_lived_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    name, last_stage = STAGES[-1]
    return write_table(
        last_stage(spark, docs, sf_dir, output_dir), new_scratch_path(spark, name)
    )
