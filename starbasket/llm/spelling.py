"""Cluster spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.trie import one_edit_neighbours
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
)

# Matches runs of ASCII letters and the last 64 Latin-1 characters, which include the accented letters.
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Explode ``text`` into one ``word`` row per regex match, lowercasing A-Z and keeping the other columns.

    Null and empty texts produce no rows. Input rows are not deduplicated. An existing ``word`` column is replaced.
    """
    # lower() is much faster than translate() but also lowercases accented letters, so use it only for ASCII words.
    lowercased = F.when(F.length("word") == F.octet_length("word"), F.lower("word"))
    lowercased = lowercased.otherwise(
        F.translate("word", ascii_uppercase, ascii_lowercase)
    )
    exploded = docs.withColumn(
        "word", F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    return exploded.drop("text").withColumn("word", lowercased)


def find_spelling_variants(
    words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words of minimum length and count.

    ``n`` is the word count and ``n_near`` is the number of qualifying words at edit distance 1. ``form`` is the most
    frequent of those neighbours (ties broken by code point order), provided it is at least ``dominance`` times as
    frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of ``form``
    links and identifies the word's cluster.

    Only the ``word`` column is read. Nulls are ignored, duplicate rows are counted, and empty input returns no rows.
    """
    require_at_least(1, min_length=min_length, min_count=min_count)
    require_at_least(2, dominance=dominance)
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown of the length filter, which would re-evaluate the word expression per row.
    counts = materialize(
        counts.filter(f"if(length(word) >= {min_length}, n, 0) >= {min_count}")
    )
    neighbours = lookup_join(
        one_edit_neighbours(counts), counts.toDF("other", "n_other"), ["other"]
    )
    top_neighbour = F.expr("min(struct(-n_other, other, n_other)) AS best")
    top_neighbour = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbour
    )
    form = F.when(F.col("best.n_other") >= dominance * F.col("n"), F.col("best"))
    variants = counts.join(top_neighbour, "word", "left").select(
        "word",
        form["other"].alias("form"),
        F.ifnull(form["other"], F.col("word")).alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["n_other"].alias("form_n"),
        form.isNull().alias("is_rooted"),
    )
    return iterate_until_converged(materialize(variants), _jump_root_pointers).drop(
        "is_rooted"
    )


def _jump_root_pointers(words: DataFrame) -> tuple[DataFrame, bool]:
    """Run one pointer-jumping pass on ``root``. Counts grow geometrically along a chain, so few passes are needed."""
    pointers = words.filter("form IS NOT NULL").selectExpr(
        "word AS root", "root AS further", "is_rooted AS ends"
    )
    updated = lookup_join(words, pointers, ["root"], "left").withColumn(
        "root", F.ifnull("further", "root")
    )
    updated, metrics = materialize_with_metrics(
        updated.withColumn("is_rooted", F.expr("ends IS NOT FALSE")),
        n=F.expr("count_if(NOT ends)"),
    )
    return updated.select(*words.columns), not metrics["n"]
