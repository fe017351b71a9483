"""Detect benchmark items in a corpus, including variants with different numbers, names and units.

Documents and items are split into template windows (see ``templates``) and joined on the window hashes. Aligned
matches are grouped into passages. A passage is a leak if it covers most of the item's template with consistent
slot substitutions, or if it quotes enough of the item verbatim.

A *stem* is a common opening shared by many items and documents. Stems too short to be a leak on their own are
excluded from candidate generation, and are only matched for text-item pairs already found by a rarer window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbasket.llm.characters import PIECE_CHARS
from starbasket.llm.rows import unused_column_name, with_struct_fields
from starbasket.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WINDOW_SCHEMA,
    WindowShape,
    template_windows,
)
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Cap the Bloom filter at 2**22 words (32 MB). More windows than that raise the false positive rate, but the
# result is unaffected because the join removes false positives.
MAX_BLOOM_ADDRESS_BITS = 22
# Each window sets one bit of its word per shift, indexed by the six hash bits starting at that offset.
BLOOM_HASH_SHIFTS = (0, 6, 12)
# Longer than any Spark string, so items are never split: each window needs its item's total length.
NO_SPLIT_CHARS = 2**31

TOKENIZATION_KEY = ["item", "cased"]
PASSAGE_KEY = ["digest", *TOKENIZATION_KEY, "passage"]
LEAK_FIELDS = ["item_id", "coverage", "changed_slots", "span_start", "span_end"]


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a passage as a leak.

    ``window``: window size in tokens. A shorter item forms a single window and must match verbatim.
    ``min_embedded``: items with fewer tokens are treated as common phrases and only match an entire text.
    ``max_shift``: maximum number of tokens inserted or deleted at any one position in a passage.
    ``min_coverage``: minimum fraction of an item's tokens that a re-parameterised passage must match.
    ``min_consistency``: minimum ratio of the item's distinct slot values to their bindings in the passage. The
    ratio is 1 for a one-to-one substitution, e.g. every Tom becomes Ann and no other name does.
    ``min_quoted``: number of verbatim tokens that counts as a leak regardless of item length.
    """

    window: int = 6
    min_embedded: int = 4
    max_shift: int = 4
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    min_quoted: int = 13


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.ifnull("text", F.lit("")), 256))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per leaked passage in each distinct ``text``, keyed by the text's SHA-256 ``digest``.

    The benchmark must have ``item_id`` and ``text`` columns. ``coverage`` is the fraction of item tokens matched,
    ``changed_slots`` is the number of slot values replaced, and ``span_start`` and ``span_end`` are the
    passage's offsets in code points. Null and empty texts on either side never match.
    """
    item_windows, metrics = materialize_with_metrics(
        _extract_benchmark_windows(benchmark, criteria),
        n=F.count("*"),
        lengths=F.collect_set(F.size("item_tokens")),
    )
    short_shapes = [
        WindowShape(n, literal=True, entire=n < criteria.min_embedded)
        for n in metrics["lengths"]
        if n < criteria.window
    ]
    bloom_filter = partial(_bloom_might_contain, _sieve(item_windows, metrics["n"]))
    # Duplicate texts produce the same few windows, which are deduplicated map-side before the shuffle.
    texts = docs.select(_text_digest().alias("digest"), "text")
    candidates = _extract_windows(
        texts, [WindowShape(criteria.window), *short_shapes], PIECE_CHARS, bloom_filter
    )
    candidates = materialize(candidates.drop("n_tokens", "kinds").distinct())
    passages = _passages(
        _match_windows(candidates, item_windows, criteria), criteria.max_shift
    )
    matches_template = (F.col("coverage") >= criteria.min_coverage) & (
        F.col("consistency") >= criteria.min_consistency
    )
    leaks = passages.filter(
        matches_template | (F.col("n_quoted") >= criteria.min_quoted)
    )
    return leaks.withColumn("item_id", F.col("item.item_id")).select(
        "digest", *LEAK_FIELDS
    )


def _extract_windows(
    texts: DataFrame,
    shapes: Sequence[WindowShape],
    piece_chars: int,
    sieve: partial | None = None,
) -> DataFrame:
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {WINDOW_SCHEMA}"
    return texts.mapInArrow(
        partial(template_windows, shapes, sieve, piece_chars), schema
    )


def _extract_benchmark_windows(
    benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item_hash"), "text"
    ).distinct()
    short_shapes = [
        WindowShape(length, literal=True, entire=True)
        for length in range(1, criteria.window)
    ]
    return _extract_windows(
        items, [WindowShape(criteria.window), *short_shapes], NO_SPLIT_CHARS
    ).selectExpr(
        *(
            "struct(item_id, item_hash) AS item",
            "cased",
            "template",
            "n_tokens",
            "kinds",
        ),
        *("position AS item_position", "tokens AS item_tokens"),
    )


def _with_stem_flag(windows: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Add ``is_stem``, flagging each item's most common windows while they jointly cover too few tokens for a leak."""
    template_counts = windows.groupBy("template").agg(F.count("*").alias("n_holders"))
    frequency_rank = F.struct(-F.col("n_holders"), "item_position")
    ranked = lookup_join(
        windows, template_counts.filter("n_holders > 1"), ["template"]
    ).withColumn("rank", frequency_rank)
    tokens = ranked.withColumn(
        "token",
        F.expr("explode(sequence(item_position, item_position + size(kinds) - 1))"),
    )
    token_ranks = tokens.groupBy(*TOKENIZATION_KEY, "n_tokens", "token").agg(
        F.min("rank").alias("rank")
    )
    max_stem_tokens = F.expr(
        f"int(least({criteria.min_quoted}, ceil({criteria.min_coverage}D * n_tokens - 1e-9)) - 1)"
    )
    # Rank of the first window to reach the leak threshold, or null if all shared windows together stay below it.
    cutoff_rank = F.get(
        F.sort_array(F.collect_list("rank")), F.greatest(max_stem_tokens, F.lit(0))
    ).alias("telling")
    stems = ranked.join(
        token_ranks.groupBy(*TOKENIZATION_KEY, "n_tokens").agg(cutoff_rank),
        TOKENIZATION_KEY,
    )
    stems = stems.filter("telling IS NULL OR rank < telling")
    stem_flags = stems.select(
        *TOKENIZATION_KEY, "item_position", F.lit(True).alias("is_stem")
    )
    return windows.join(
        stem_flags, [*TOKENIZATION_KEY, "item_position"], "left"
    ).fillna(False, "is_stem")


def _match_windows(
    candidates: DataFrame, item_windows: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return all matching windows for text-item pairs that share at least one non-stem window."""
    item_windows, metrics = materialize_with_metrics(
        _with_stem_flag(item_windows, criteria), n_stems=F.count_if("is_stem")
    )
    hits = many_to_many_join(
        candidates, item_windows.filter("NOT is_stem"), ["template", "cased"]
    )
    if not metrics["n_stems"]:
        return hits
    hits = materialize(hits)
    stems = lookup_join(
        hits.select("digest", *TOKENIZATION_KEY).distinct(),
        item_windows.filter("is_stem"),
        TOKENIZATION_KEY,
    )
    return hits.unionByName(stems.join(candidates, ["digest", "template", "cased"]))


def _sieve(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter of the template hashes, to drop nearly all corpus windows before the shuffle."""
    address_bits = min(MAX_BLOOM_ADDRESS_BITS, n_windows.bit_length() + 2)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
        for shift in BLOOM_HASH_SHIFTS
    )
    by_word = windows.groupBy(
        F.shiftrightunsigned("template", 64 - address_bits).alias("word")
    )
    word_masks = by_word.agg(F.expr(f"bit_or({mask_sql}) AS marks")).toArrow()
    bitset = np.zeros(2**address_bits, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["marks"].to_numpy()
    return bitset.view(np.uint64)


def _bloom_might_contain(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = sieve[(hashes >> (65 - len(sieve).bit_length())).view(np.int64)]
    might_contain = np.uint64(1)
    for shift in BLOOM_HASH_SHIFTS:
        might_contain = might_contain & (words >> ((hashes >> shift) & 63))
    return might_contain


def _passages(hits: DataFrame, max_shift: int) -> DataFrame:
    """Group the aligned windows of each text-item pair into passages and compute their match metrics."""
    shift_window = Window.partitionBy(*PASSAGE_KEY[:-1]).orderBy("shift")
    aligned = (
        hits.withColumn("shift", F.col("position") - F.col("item_position"))
        .withColumn(
            "opens", F.col("shift") - F.lag("shift").over(shift_window) > max_shift
        )
        .withColumn("passage", F.count_if("opens").over(shift_window))
        .select("*", F.posexplode("kinds").alias("step", "kind"))
        .groupBy(
            *PASSAGE_KEY,
            "n_tokens",
            F.expr("item_position + step"),
            "kind",
            F.expr("item_tokens[step] AS slot"),
        )
        .agg(
            F.expr("bool_or(tokens = item_tokens) AS quoted"),
            F.expr("bool_or(tokens[step] = item_tokens[step]) AS unchanged"),
            F.expr("min(tokens[step]) AS replacement"),
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
        )
    )
    slot_binding = F.expr(
        "struct(kind, slot, if(unchanged, slot, replacement) AS value)"
    )
    passage_metrics = aligned.groupBy(*PASSAGE_KEY, "n_tokens").agg(
        (F.count("*") / F.col("n_tokens")).alias("coverage"),
        F.count_if("quoted").alias("n_quoted"),
        F.collect_set(
            F.when(F.col("kind").isin(NUMBER, UNIT, NAME), slot_binding)
        ).alias("bindings"),
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
    )
    bindings = F.col("bindings")
    name_bindings = F.filter(bindings, lambda binding: binding.kind == NAME)
    n_merged_names = F.size(name_bindings) - F.size(
        F.array_distinct(name_bindings["value"])
    )
    consistency = F.try_divide(
        F.size(F.array_distinct(bindings["slot"])), F.size(bindings) + n_merged_names
    )
    changed = F.filter(bindings, lambda binding: binding.slot != binding.value)
    return passage_metrics.withColumns(
        {
            "consistency": F.ifnull(consistency, F.lit(1.0)),
            "changed_slots": F.size(changed),
        }
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add or replace ``contaminated`` and the ``LEAK_FIELDS`` columns, using each row's highest-coverage leak.

    The leak fields are null for clean rows. Ties are broken by the smallest item id, nulls first. Null and empty
    texts are clean, duplicate rows get the same result, and texts are not truncated. Empty input returns no rows,
    and an empty benchmark marks every row as clean.
    """
    digest_col = unused_column_name(docs, "digest")
    leak_col = unused_column_name(docs, "leak")
    top_leak = F.min(F.struct((-F.col("coverage")).alias("order"), *LEAK_FIELDS)).alias(
        leak_col
    )
    leaks = materialize(
        find_leaks(docs, benchmark, criteria)
        .groupBy(F.col("digest").alias(digest_col))
        .agg(top_leak)
    )
    annotated = lookup_join(
        docs.withColumn(digest_col, _text_digest()), leaks, [digest_col], "left"
    )
    annotated = annotated.withColumn("contaminated", F.isnotnull(leak_col))
    return with_struct_fields(annotated, F.col(leak_col), LEAK_FIELDS).drop(
        digest_col, leak_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving the input schema."""
    digest_col = unused_column_name(docs, "digest")
    leak_digests = materialize(
        find_leaks(docs, benchmark, criteria)
        .select(F.col("digest").alias(digest_col))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(digest_col, _text_digest()),
        leak_digests,
        [digest_col],
        "left_anti",
    ).drop(digest_col)
