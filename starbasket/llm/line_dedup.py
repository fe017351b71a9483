"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are merged first. The distinct lines are grouped into MinHash LSH buckets, candidate pairs are
verified by their exact Jaccard similarity, and a distributed union-find merges the matches into connected
components. The first line of each component is kept.

Buckets are not expanded into all pairs. Each member is compared with one pivot, which resolves a group of
near duplicates in linear time. Only the *outliers*, members still outside their bucket's largest component, are
then compared with the rest of the bucket, using a tiled join and an exact bitmap bound, so no match within a
bucket is missed. When a bucket has many outliers, as with templated lines, its lines are re-bucketed by their
rarest shingles (prefix filtering), once for all bands.

With a ``LineSimilarity`` everything runs in the JVM. An ``ArrayLineSimilarity`` hashes in numpy, which is cheaper.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import Limit
from starbasket.llm.line_minhash import LineSimilarity
from starbasket.llm.rows import document_key, unused_column_name
from starbasket.operators.graph import connected_components
from starbasket.operators.skew import lookup_join, split_off_hot_keys, tiled_join
from starbasket.sources.scratch import materialize, materialize_with_metrics

TRIM_CHARS = " \t\r"
# Approximate number of bitmap comparisons per task within one bucket.
COMPARISONS_PER_TILE = 4_000_000
# MinHash buckets with more outliers than this are re-bucketed. In the rest, it caps the outliers compared per line.
MAX_BUCKET_OUTLIERS = Limit("spark.starbasket.bucketStrays", 256)


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. Trimming scans the whole line, so it only runs on lines that need it."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(TRIM_CHARS))).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` and its ``place``, a position that sorts in corpus order."""
    # Wrap the key in a generator so the text is hashed once per document rather than once per line.
    keyed = docs.select(F.explode(F.array(document_key())).alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.select(
        F.struct("document", "number").alias("place"),
        _trim_line(F.col("line")).alias("line"),
    )
    return lines.filter("line != ''")


def _build_lsh_buckets(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines (``line_id``, first ``place``, ``n_copies``, ``n_shingles``) and their buckets."""
    # Group by two hashes of the line to keep its text out of the partitioning key that the signature step reuses.
    digests = {f"digest_{seed}": F.xxhash64(F.lit(seed), "line") for seed in range(2)}
    groups = _explode_lines(docs).withColumns(digests).groupBy(*digests)
    distinct = groups.agg(
        F.min("place").alias("place"),
        F.count("*").alias("n_copies"),
        F.first("line").alias("line"),
    )
    signatures = similarity.with_signature(distinct).drop(*digests)
    lines = materialize(
        signatures.withColumn("line_id", F.monotonically_increasing_id())
    )
    return lines.drop("buckets"), lines.select(
        F.explode("buckets").alias("bucket"), "line_id"
    )


def _find_candidate_buckets(
    buckets: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return ``bucket`` and ``line_id`` for buckets with more than one line. Hot buckets skip the count."""
    non_hot, hot = split_off_hot_keys(buckets, ["bucket"])
    shared = similarity.in_shared_buckets(non_hot)
    return shared if hot is None else shared.union(hot)


def _with_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Re-read the ``line`` text of a few distinct lines from the corpus, to avoid materializing every line's text."""
    by_doc = lines.groupBy(F.col("place.document").alias("document")).agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    texts = lookup_join(
        docs.select(document_key().alias("document"), "text"), by_doc, ["document"]
    )
    split = texts.select(
        "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    with_text = F.transform(
        "wanted",
        lambda row: row.withField("line", _trim_line(F.col("lines")[row.place.number])),
    )
    return split.select(F.inline(with_text)).distinct()


def _verify_pairs(
    pairs: DataFrame, suspects: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Materialize the rows of ``pairs`` whose lines ``a`` and ``b`` meet the similarity threshold."""
    texts = pairs = materialize(pairs.distinct())
    for side in "ab":
        lookup = suspects.selectExpr(
            f"line_id AS {side}", f"line AS line_{side}", f"n_shingles AS n_{side}"
        )
        texts = lookup_join(texts, lookup, [side], skewed_like=pairs)
    return materialize(similarity.alike(texts).select(*pairs.columns))


def _assign_components(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Set ``component`` to the connected component of ``node_col``. An isolated node is its own component."""
    roots = components.selectExpr(f"node AS {node_col}", "component AS root")
    return (
        lookup_join(df, roots, [node_col], "left")
        .withColumn("component", F.ifnull("root", node_col))
        .drop("root")
    )


def _with_pivots(members: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the non-pivot members with their bucket's ``n_members`` and ``pivot``.

    The pivot is the bucket's most frequent line, which is likely the original.
    """
    priority = F.struct("n_copies", F.xxhash64("line").alias("draw"), "line_id").alias(
        "merit"
    )
    ranked = lookup_join(members, suspects.select("line_id", priority), ["line_id"])
    pivots = ranked.groupBy("bucket").agg(
        F.max("merit")["line_id"].alias("pivot"), F.count("*").alias("n_members")
    )
    return lookup_join(members, pivots, ["bucket"]).filter("line_id != pivot")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the largest component ``main`` and outlier count ``n_strays``."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.expr("sum(count) - max(count) AS n_strays"),
        F.expr(
            f"ceil((sum(count) - max(count)) / {COMPARISONS_PER_TILE} * sum(count)) AS n_tiles"
        ),
    )
    return lookup_join(members, bucket_stats.filter("n_strays > 0"), ["bucket"])


def _find_unresolved_members(
    members: DataFrame, suspects: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return members of multi-component buckets, re-bucketed by rarest shingles where there are too many outliers."""
    is_oversized = F.col("n_strays") > MAX_BUCKET_OUTLIERS.of(members.sparkSession)
    members = _filter_mixed_buckets(members).withColumn(
        "is_front", F.lit(None).cast("boolean")
    )
    members, metrics = materialize_with_metrics(
        members, n_crowded=F.count_if(is_oversized)
    )
    if not metrics["n_crowded"]:
        return members
    lines = materialize(
        suspects.join(
            members.filter(is_oversized).select("line_id", "component").distinct(),
            "line_id",
        )
    )
    rebucketed = materialize(
        similarity.rare_shingle_buckets(lines).join(
            lines.select("line_id", "component"), "line_id"
        )
    )
    # A shingle that is in no line's indexing prefix (``is_front``) produces no comparisons.
    prefix_buckets = rebucketed.filter("is_front").select("bucket").distinct()
    rebucketed = materialize(
        lookup_join(rebucketed, prefix_buckets, ["bucket"], "left_semi")
    )
    return members.filter(~is_oversized).unionByName(
        materialize(_filter_mixed_buckets(rebucketed))
    )


def _comparisons(members: DataFrame) -> DataFrame:
    """Pair each outlier ``a`` with each member ``b`` of its bucket.

    For shingle buckets, the shingle must be in the indexing prefix of at least one of the two lines.
    """
    a, b = (
        members.selectExpr(
            *(
                "bucket",
                "n_tiles",
                "is_front",
                f"line_id AS {side}",
                f"sketch AS sketch_{side}",
            ),
            *(f"component AS component_{side}", f"component = main AS in_main_{side}"),
        )
        for side in "ab"
    )
    b = b.withColumn(
        "is_front", F.expr("explode(if(is_front, array(true, false), array(true)))")
    )
    return tiled_join(
        a.filter("NOT in_main_a").fillna(True, "is_front"),
        b,
        ["bucket", "is_front"],
        F.col("n_tiles"),
    )


def _unsettled_pairs(
    members: DataFrame, suspects: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different components and pass the bitmap filter."""
    members = _find_unresolved_members(members, suspects, similarity)
    sketches = suspects.join(members.select("line_id"), "line_id", "left_semi")
    sketches = materialize(
        similarity.with_sketch(
            sketches.select("line_id", "line").repartition("line_id")
        )
    )
    return (
        _comparisons(lookup_join(members, sketches, ["line_id"]))
        .filter("in_main_b OR component_a < component_b")
        .filter(similarity.may_be_alike("sketch_a", "sketch_b"))
        .select("a", "b", "component_a", "component_b")
    )


def _find_near_duplicates(
    docs: DataFrame, lines: DataFrame, buckets: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``place`` of every distinct line that is not the first in its connected component."""
    members = materialize(_find_candidate_buckets(buckets, similarity))
    candidates = lines.join(
        members.select("line_id").distinct(), "line_id", "left_semi"
    )
    candidates = materialize(_with_texts(candidates, docs))

    members = materialize(_with_pivots(members, candidates))
    pivot_edges = _verify_pairs(
        members.selectExpr("line_id AS a", "pivot AS b"), candidates, similarity
    )
    pivot_components = materialize(connected_components(pivot_edges, "a", "b"))
    # A two-member bucket has only one pair, which the pivot pass already compared.
    members = members.filter("n_members > 2").select("bucket", "line_id")
    members = materialize(_assign_components(members, pivot_components, "line_id"))
    component_edges = _verify_pairs(
        _unsettled_pairs(members, candidates, similarity), candidates, similarity
    )

    labelled = _assign_components(
        candidates.select("line_id", "place"), pivot_components, "line_id"
    )
    merged_components = connected_components(
        component_edges, "component_a", "component_b"
    )
    labelled = materialize(_assign_components(labelled, merged_components, "component"))
    first_lines = labelled.groupBy("component").agg(
        F.min_by("line_id", "place").alias("line_id")
    )
    return labelled.join(first_lines, "line_id", "left_anti").select("place")


def _get_retained_lines(lines: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Return each ``document`` with the line ``numbers`` of its ``lines`` that are not near duplicates."""
    fields = lines.select("place.document.*").columns
    positions = lines.selectExpr("place", "false AS is_copy").union(
        near_duplicates.selectExpr("place", "true")
    )
    # Flatten the key: Spark sorts quickly on a leading numeric column and slowly on a struct.
    positions = positions.select(
        "place.document.*", "place.number", "is_copy"
    ).repartition(*reversed(fields))
    numbers = F.expr(
        "array_except(collect_list(number), collect_list(number) FILTER (WHERE is_copy)) AS numbers"
    )
    return (
        positions.groupBy(*reversed(fields))
        .agg(numbers)
        .select(F.struct(*fields).alias("document"), "numbers")
    )


def without_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared case-insensitively, ignoring surrounding spaces, tabs and carriage
    returns. The first line of each component is kept, ordered by ``doc_id`` (nulls last) and position.
    Blank lines are always kept. A null text stays null and has no lines. Rows with the same id and text count as
    one document and get the same result. Lines are never truncated for comparison, and empty input returns no rows.
    Other columns are preserved, except that existing ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    lines, buckets = _build_lsh_buckets(docs, similarity)
    key_col, retained_col, lines_col = (
        unused_column_name(docs, name) for name in ("key", "kept", "split")
    )
    retained = _get_retained_lines(
        lines, _find_near_duplicates(docs, lines, buckets, similarity)
    ).toDF(key_col, retained_col)
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), retained, [key_col], "left"
    )

    all_lines = F.col(lines_col)
    blank = F.array_compact(
        F.transform(
            all_lines, lambda line, number: F.when(_trim_line(line) == "", number)
        )
    )
    numbers = F.sort_array(F.concat(blank, F.ifnull(retained_col, F.array())))
    output_columns = {
        "text": F.array_join(
            F.transform(retained_col, lambda number: all_lines[number]), "\n"
        ),
        "n_lines": F.zeroifnull(F.array_size(all_lines)),
        "n_removed": F.zeroifnull(F.array_size(all_lines) - F.array_size(retained_col)),
    }
    numbered = joined.withColumn(lines_col, F.split("text", "\n")).withColumn(
        retained_col, numbers
    )
    return numbered.withColumns(output_columns).drop(key_col, retained_col, lines_col)
