"""Jobs that run each operator over the full tables in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.llm import mixing
from starbasket.llm.archive import add_to_archive, read_archive
from starbasket.llm.decontamination import with_contamination
from starbasket.llm.language import fit_language_model, with_language
from starbasket.llm.line_arrays import ArrayLineSimilarity
from starbasket.llm.line_dedup import without_repeated_lines
from starbasket.llm.line_minhash import LineSimilarity
from starbasket.llm.manifest import build_manifest, verify_documents
from starbasket.llm.neighbours import nearest_neighbours_by_dimension
from starbasket.llm.simhash import near_duplicate_groups
from starbasket.llm.spelling import find_spelling_variants, explode_words
from starbasket.llm.suffix_dedup import bytes_outside_spans, with_repeated_spans
from starbasket.llm.tables import read_corpus_table, read_documents
from starbasket.llm.token_files import write_token_files
from starbasket.llm.toxicity import fit_toxicity_model, with_toxicity
from starbasket.llm.url_filter import ALLOW, BLOCK, build_rule_index, with_url_verdicts
from starbasket.llm.warc import list_captures, build_page_records
from starbasket.plans.outputs import open_store, resolve_output_folder
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import literal_table

# Default rules for ``url_verdicts``.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def build_cyclic_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Build mixing targets, cycling weights 1, 2, 3 over the sources in code point order, nulls last."""
    ranked = mixing.with_cumulative_weight(mixing.source_sizes(sizes))
    return mixing.with_targets(
        ranked.selectExpr("* EXCEPT (running)", "(running - 1) % 3 + 1 AS weight"),
        max_epochs,
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the pages to a content-addressed WARC archive, then read it back and list its captures."""
    archive_dir = resolve_output_folder(spark, output_dir)
    add_to_archive(
        build_page_records(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    return list_captures(read_archive(spark, archive_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a fifth of the documents from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = with_toxicity(docs, model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Allow or block each page URL. Custom rules are read from a Parquet table of host, path and verdict."""
    default_rules = literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    rules = spark.read.parquet(rules_path) if rules_path else default_rules
    index = build_rule_index(rules, resolve_output_folder(spark, output_dir))
    verdicts = with_url_verdicts(read_corpus_table(spark, data_dir, "pages"), index)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or re-parameterised benchmark item, and report the matching span."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents as bit-packed token ids, and read back each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_token_files(
        docs,
        resolve_output_folder(spark, output_dir),
        tokenizer_path or default_tokenizer(),
    ).checksums()


def fuzzy_line_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, jvm_only: bool = True
) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus.

    By default no Python runs on the executors. Set ``jvm_only=False`` to hash shingles in numpy and save CPU time.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(
        docs, (LineSimilarity if jvm_only else ArrayLineSimilarity)(threshold)
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours_by_dimension(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3, and count the words sampled from each document."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    targets = build_cyclic_targets(sizes, max_epochs)
    return mixing.count_sampled_words(
        sizes, targets, mixing.plan_mix(sizes, targets, seed=seed)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove repeated passages of at least ``min_bytes``, and return per-document removal counts and checksums."""
    docs = with_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), min_bytes
    )
    return docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.ifnull(bytes_outside_spans(), F.lit(b"")), 256).alias("kept_sha256"),
    )


def spelling_groups(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Map each word in the documents to its likely canonical spelling, grouping variants and misspellings."""
    return find_spelling_variants(
        explode_words(read_documents(spark, data_dir)), min_length, min_count
    )


def corpus_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the corpus's Merkle ``manifest``, with an inclusion proof (``witness``) for each document."""
    store = open_store(spark, output_dir)
    with store.publishing():
        return store.replace(
            "manifest", build_manifest(read_corpus_table(spark, data_dir, "documents"))
        )


def corpus_verification(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify every document against the manifest that ``corpus_manifest`` published in ``manifest_dir``."""
    manifest = open_store(spark, manifest_dir).read("manifest")
    return verify_documents(
        read_corpus_table(spark, data_dir, "documents"), manifest
    ).drop("witness")
