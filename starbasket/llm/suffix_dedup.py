"""Find and remove long duplicate substrings in a corpus by merging Burrows-Wheeler transforms (BWTs).

A single global merge would need many passes over the full corpus. Since identical windows have identical anchors
(see ``anchors``), suffixes can instead be partitioned by anchor into *families* that are merged independently:

1. Split texts into segments. A segment whose anchor occurs only once contains no repeat. Duplicate segments are
   collapsed into one row with a count, so a passage found in a third of all documents costs no more than any other.
2. Hash-partition the segments into shards of bounded size, and sort each shard's suffixes to build its BWT.
3. Shuffle the BWTs by family and merge them (see ``bwt``). Intervals of the merged suffix order with a long
   common prefix are the repeats, which are then joined back to the documents.

A skewed anchor with too many distinct segments for one family, such as a common short line, is split by
processing its segments recursively with longer anchors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import Limit, require_at_least
from starbasket.llm.anchors import SEGMENTS_SCHEMA, Anchors
from starbasket.llm.batches import apply_text_udf
from starbasket.llm.bwt import BwtMerge, BwtShard, transform
from starbasket.llm.rows import unused_column_name
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    short_lived_scratch,
    write_table,
)

# Target bytes of text per merge. A merge needs roughly 100 times this much memory.
FAMILY_BYTES = Limit("spark.starbasket.familyBytes", 2**18)
# Split an anchor when its distinct segments exceed the size of this many families.
SKEW_THRESHOLD_FAMILIES = 8
SHARDS_PER_FAMILY = 4

_SHARD_SCHEMA = "family bigint, symbols binary, heads array<bigint>, digests array<binary>, n_copies array<bigint>"
_SPAN_SCHEMA = "digest binary, start int, stop int"


def with_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges (``start``, exclusive ``stop``) covered by repeats.

    A repeat is a substring of ``min_bytes`` bytes that also occurs elsewhere in the same text or in another. All
    occurrences are included, even overlapping ones, and matches never cross text boundaries. Only ``text`` is read,
    so ids may be null or duplicated, and identical rows match each other. Null, empty and short texts have no spans,
    long texts are never truncated, and empty input returns no rows. An existing ``spans`` column is replaced; all
    other columns are preserved.
    """
    require_at_least(1, min_bytes=min_bytes)
    text_bytes = F.col("text").cast("binary")
    texts = docs.filter(F.octet_length("text") >= min_bytes)
    texts = texts.select(
        _digest(text_bytes).alias("digest"),
        text_bytes.alias("data"),
        F.lit(1).alias("n_copies"),
    )
    join_key = unused_column_name(docs, "digest")
    path = new_scratch_path(docs.sparkSession)
    with short_lived_scratch(docs.sparkSession):
        spans = write_table(
            _merge_overlapping_spans(
                _find_repeated_spans(texts, Anchors(min_bytes, -(-min_bytes // 4)))
            ),
            path,
        )
    joined = lookup_join(
        docs.drop("spans").withColumn(join_key, _digest(text_bytes)),
        spans.toDF(join_key, "spans"),
        [join_key],
        "left",
    )
    return joined.withColumn("spans", F.ifnull("spans", F.array())).drop(join_key)


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Apply ``with_repeated_spans`` and remove the spans from ``text``. Null texts stay null.

    Characters partially covered by a span are removed entirely, so the result is valid UTF-8.
    """
    return with_repeated_spans(docs, min_bytes).withColumn(
        "text", bytes_outside_spans(whole_characters=True).cast("string")
    )


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Concatenate the bytes of ``text`` that fall outside its ``spans``."""
    start, stop = (
        (_utf8_boundary_sql("start", "+"), _utf8_boundary_sql("stop", "-"))
        if whole_characters
        else ("start", "stop")
    )
    bounds = "array_prepend(spans.stop, 0), array_append(spans.start, length(data))"
    substrings = f"zip_with({bounds}, (start, stop) -> string(substring(data, {start} + 1, {stop} - {start})))"
    return F.expr(
        f"transform(array(binary(text)), data -> nvl2(data, binary(array_join({substrings}, '')), NULL))[0]"
    )


def _utf8_boundary_sql(offset: str, direction: str) -> str:
    """Build SQL that moves ``offset`` in ``direction`` to the nearest UTF-8 character boundary in ``data``."""
    when_clause = (
        "WHEN substring(data, {0} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {0}"
    )
    return f"CASE {' '.join(when_clause.format(f'{offset} {direction} {n}') for n in range(4))} ELSE {offset} END"


def _digest(data: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _find_repeated_spans(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """Return spans covering all repeats, given rows of ``digest``, ``data`` and occurrence count ``n_copies``."""
    spark = texts.sparkSession
    family_bytes = FAMILY_BYTES.of(texts.sparkSession)
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        occurrences = write_table(_find_candidate_segments(texts, anchors), path)
    segments, segment_metrics = materialize_with_metrics(
        occurrences.groupBy("anchor", "digest", "data").agg(
            F.sum("n_copies").alias("n_copies")
        ),
        n_bytes=F.zeroifnull(F.sum(F.length("data"))),
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(F.length("data")).alias("load"))
    skewed_anchors, skew_metrics = materialize_with_metrics(
        anchor_sizes.filter(f"load > {SKEW_THRESHOLD_FAMILIES * family_bytes}").drop(
            "load"
        ),
        n=F.count("*"),
    )
    compute_spans = partial(
        _merged_spans,
        n_families=1 + segment_metrics["n_bytes"] // family_bytes,
        depth=anchors.window_bytes,
    )
    if skew_metrics["n"] and anchors.n_choices > 1:
        spans = compute_spans(
            lookup_join(segments, skewed_anchors, ["anchor"], "left_anti")
        )
        skewed_segments = materialize(
            lookup_join(segments, skewed_anchors, ["anchor"], "left_semi").drop(
                "anchor"
            )
        )
        spans = spans.union(
            materialize(_find_repeated_spans(skewed_segments, anchors.longer()))
        )
    else:
        spans = compute_spans(segments)
    occurrence_spans = lookup_join(
        occurrences.select("digest", "owner", "offset"), spans, ["digest"]
    )
    return occurrence_spans.selectExpr(
        "owner AS digest", "offset + start AS start", "offset + stop AS stop"
    )


def _find_candidate_segments(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """Return segments that may contain a repeat, with their source text's digest (``owner``) and their ``offset``.

    A segment with a unique anchor can only contain internal repeats; ``Anchors`` flags the segments that might.
    """
    bounds = materialize(
        texts.select(
            "digest",
            "n_copies",
            apply_text_udf(anchors.segments, SEGMENTS_SCHEMA, "data").alias("cuts"),
        )
    )
    bounds = bounds.select("digest", "n_copies", F.inline("cuts"))
    anchor_counts = bounds.groupBy("anchor").agg(
        F.expr("sum(n_copies + int(recurs)) AS n")
    )
    candidates = lookup_join(
        bounds, anchor_counts.filter("n > 1").select("anchor"), ["anchor"], "left_semi"
    )
    candidates_by_text = candidates.groupBy("digest").agg(
        F.collect_set(F.struct("start", "stop", "anchor")).alias("cuts")
    )
    # The outer lambda reads the text once per row instead of once per segment.
    segment_sql = "struct(cut.anchor, cut.start AS offset, substring(whole, cut.start + 1, cut.stop - cut.start) AS data)"
    explode_sql = f"inline_outer(transform(array(data), whole -> transform(sort_array(cuts), cut -> {segment_sql}))[0])"
    segments = lookup_join(texts, candidates_by_text, ["digest"]).selectExpr(
        "digest AS owner", "n_copies", explode_sql
    )
    return segments.withColumn("digest", _digest("data"))


def _merged_spans(segments: DataFrame, n_families: int, depth: int) -> DataFrame:
    sharded_segments = segments.selectExpr(
        f"pmod(xxhash64(anchor), {n_families}) AS family",
        f"pmod(xxhash64(digest), {SHARDS_PER_FAMILY}) AS shard",
        "* EXCEPT (anchor)",
    )
    shards = sharded_segments.groupBy("family", "shard").applyInArrow(
        _build_shard_bwt, _SHARD_SCHEMA
    )
    return materialize(
        shards.groupBy("family").applyInArrow(
            lambda family: _merge_family(family, depth), _SPAN_SCHEMA
        )
    )


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so glibc reuses smaller blocks instead of requesting new pages via mmap."""
    np.empty(30 * 2**20, np.uint8)


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    _raise_mmap_threshold()
    symbols, heads = transform(segments["data"].to_pylist())
    array_columns = {
        "heads": heads,
        "digests": segments["digest"].to_pylist(),
        "n_copies": segments["n_copies"].to_numpy(),
    }
    return pa.Table.from_pylist(
        [
            {
                "family": segments["family"][0].as_py(),
                "symbols": symbols.tobytes(),
                **array_columns,
            }
        ]
    )


def _merge_family(shards: pa.Table, depth: int) -> pa.Table:
    """Merge a family's BWT shards and return one span per run of consecutive repeated windows in a segment."""
    _raise_mmap_threshold()
    serialized = zip(
        shards["symbols"].to_pylist(), shards["heads"].to_numpy(), strict=True
    )
    bwt_shards = [
        BwtShard(np.frombuffer(symbols, np.uint8), heads)
        for symbols, heads in serialized
    ]
    merge = BwtMerge(bwt_shards, depth, shortest=depth)
    digests, n_copies = (
        shards[name].combine_chunks().flatten() for name in ("digests", "n_copies")
    )
    rows = merge.repeated_rows(n_copies.to_numpy())
    windows = np.sort(merge.string[rows].astype(np.int64) << 32 | merge.offset[rows])
    run_starts = windows[np.diff(windows, prepend=-2) != 1]
    run_ends = windows[np.diff(windows, append=-2) != 1]
    spans = {
        "start": run_starts.astype(np.int32),
        "stop": run_ends.astype(np.int32) + depth,
    }
    return pa.table({"digest": digests.take(run_starts >> 32), **spans})


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans by sorting starts and stops independently and splitting at gaps."""
    return (
        spans.groupBy("digest")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .selectExpr(
            "digest",
            "stack(1, sort_array(spans.start), sort_array(spans.stop)) AS (starts, stops)",
        )
        .selectExpr(
            "digest",
            "filter(starts, (start, at) -> at = 0 OR start > get(stops, at - 1)) AS start",
            "filter(stops, (stop, at) -> at = size(stops) - 1 OR get(starts, at + 1) > stop) AS stop",
        )
        .select("digest", F.arrays_zip("start", "stop").alias("spans"))
    )
