"""Near-duplicate detection with SimHash: texts match if their 64-bit fingerprints are within a Hamming distance.

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as a single text.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.batches import as_bytes, apply_text_udf
from starbasket.llm.pigeonhole import N_BITS, hamming_pairs
from starbasket.llm.rows import document_key, deduplicate_by_key, unused_column_name
from starbasket.operators.graph import connected_components
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize

SEED = 42
# Maximum number of shingles per step that cannot overflow the 16-bit counters.
SHINGLES_PER_STEP = 2**16 - 1


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half of the
    XXH64 shingle hashes, including duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null texts and texts with no words have fingerprint 0.
    """
    require_at_least(1, shingle_words=shingle_words)
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_weights = np.zeros((len(texts), N_BITS), np.int64)
    for weights, text in zip(bit_weights, as_bytes(texts), strict=True):
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(SEED),
        )
        while digests := b"".join(islice(hashes, SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, N_BITS)
            weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return pa.array(np.packbits(bit_weights > 0).view(">i8").astype(np.int64))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per document, component per fingerprint and minimum key (``first``) per component."""
    require_at_least(0, distance=distance)
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    edges = materialize(hamming_pairs(nodes.select("fingerprint"), distance))
    components = connected_components(edges, "low", "high").withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = lookup_join(nodes, components, ["fingerprint"], "left")
    nodes = materialize(
        nodes.withColumn("component", F.ifnull("component", "fingerprint"))
    )
    return (
        fingerprints,
        nodes.drop("first"),
        nodes.groupBy("component").agg(F.min("first").alias("first")),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    Fingerprints that differ in at most ``distance`` bits are connected. ``component_id`` is the smallest id in the
    row's connected component, and is null only if all its ids are null. Texts with no words have fingerprint 0,
    other columns are ignored, and empty input returns no rows.
    """
    fingerprints, components, representatives = _cluster_documents(
        docs, shingle_words, distance
    )
    component_ids = lookup_join(components, representatives, ["component"]).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    return lookup_join(fingerprints, component_ids, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (smallest id, nulls last), preserving all input columns."""
    key_col = unused_column_name(docs, "key")
    _, _, representatives = _cluster_documents(docs, shingle_words, distance)
    # Map-side deduplication avoids hot keys, and the join reuses the partitioning, so texts are shuffled only once.
    unique_docs = deduplicate_by_key(docs.withColumn(key_col, document_key()), key_col)
    return unique_docs.join(
        representatives.select(F.col("first").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)
