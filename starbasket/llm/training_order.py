"""Compute a read order for token files that preserves the source proportions throughout training.

Token files are sorted by document id. Their documents are scheduled like any other mix (see ``mixing``), with sizes
in tokens instead of words and each document used once. The schedule is published with the files as the ``order`` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.llm.mixing import plan_mix, source_sizes
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize
from starbasket.sources.store import Store


def publish_training_order(
    docs: DataFrame, doc_spans: DataFrame, folder: str, block_tokens: int = 2_048
) -> DataFrame:
    """Publish ``slot``, ``block_offset``, ``start``, ``n_tokens``, ``doc_id`` and ``source`` for each segment to read.

    ``doc_spans`` holds the ``doc_id``, ``start`` and ``n_tokens`` of each row of ``docs`` in the folder's token files.
    A slot is one training block from a single source. Its segments, ordered by offset, are ranges for
    ``TokenFiles.span``. Every token belongs to exactly one segment, and repeated documents are shuffled like any
    others. Rows with a duplicate or null id are attributed to whichever of their sources sorts first. Empty input
    produces an empty table.
    """
    join_key = F.struct("doc_id").alias("name")
    doc_sources = docs.groupBy(join_key).agg(F.min(F.struct("source")).alias("origin"))
    sizes = lookup_join(
        doc_spans.select("*", join_key), doc_sources, ["name"]
    ).selectExpr(
        "struct(doc_id, origin.source, start) AS key",
        "origin",
        "n_tokens AS size",
        "start AS row",
    )
    sizes = materialize(sizes)
    plan = plan_mix(
        sizes,
        source_sizes(sizes).withColumn("target", F.col("source_size")),
        block_tokens,
    )
    segments = plan.selectExpr(
        "slot",
        "block_offset",
        "row + first_word AS start",
        "n_words AS n_tokens",
        "key.doc_id",
        "key.source",
    )
    store = Store(docs.sparkSession, folder)
    with store.publishing():
        return store.replace("order", segments)
