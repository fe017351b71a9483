"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starbasket.cli import build_parser
from starbasket.llm import jobs, line_dedup
from starbasket.llm.line_arrays import ArrayLineSimilarity, ShingleSets
from starbasket.llm.line_dedup import MAX_BUCKET_OUTLIERS, without_repeated_lines
from starbasket.llm.line_minhash import LineSimilarity
from starbasket.sources import scratch
from tests.brute_force import create_materialized_df
from tests.compare import rows_of
from tests.llm.corpus import (
    connected_components,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.plans import collect_plan_metric, get_plan_text, count_shuffled_rows

parametrize_similarity = pytest.mark.parametrize(
    "similarity", [LineSimilarity(), ArrayLineSimilarity()], ids=["sql", "arrays"]
)


def shingles(line: str) -> set[str]:
    return {line.lower()[i : i + 5] for i in range(max(1, len(line) - 4))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / (len(a) + len(b) - len(a & b))


def brute_force_dedup(rows: list[tuple]) -> Counter:
    """Return the expected result of line deduplication. The rows must be in corpus order."""
    shingle_sets = {
        line: shingles(line)
        for _, text in rows
        for line in map(str.strip, (text or "").split("\n"))
        if line
    }
    components = connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ],
    )
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        lines = [] if text is None else text.split("\n")
        retained = []
        for line in lines:
            retained += [line] if line.strip() not in seen else []
            seen |= components.get(line.strip(), set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
    return Counter(results[row] for row in rows)


def apply_random_edits(line: str, rng: random.Random, n_edits: int) -> str:
    for i in rng.sample(range(len(line)), n_edits):
        line = f"{line[:i]}{rng.choice('wxyz😀')}{line[i + 1 :]}"
    return line


@parametrize_similarity
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_keeps_first_line_per_component_and_sql_backend_has_no_python_udfs(
    request, monkeypatch, session, similarity
):
    rng = random.Random(0)
    footer = generate_text("footer", 50)
    long_line = generate_text("long", 15_000)
    chain_words = generate_text("chain", 200).split()
    rows = [
        (0, None),
        (1, ""),
        (2, "\n \nab\nAB\r\n\nab\n"),
        (3, long_line),
        (4, f"own\n{long_line}!"),
        (4, "same id"),
    ]
    rows += [
        (
            10 + n,
            f"{generate_text(n, 12)}\n{apply_random_edits(footer, rng, n % 7)}\nhot line",
        )
        for n in range(60)
    ]
    rows += [(100 + n, " ".join(chain_words[3 * n : 3 * n + 70])) for n in range(12)]
    rows += [(200 + n, f"{footer} {generate_text(-n // 2, 14)} {n}") for n in range(20)]
    rows += [(300, "repeated row")] * 2 + [(None, "hot line\nnameless")]

    plans, write_table = [], scratch.write_table

    def write_table_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    docs = with_clashing_columns(documents(request.getfixturevalue(session), rows))
    result_df = scratch.materialize(without_repeated_lines(docs, similarity))
    result_df = result_df.where("key || kept || split = 'mineminemine'")
    assert Counter(
        rows_of(result_df.select("doc_id", "text", "n_lines", "n_removed"))
    ) == brute_force_dedup(rows)
    assert not re.search("Cartesian|NestedLoop", "".join(plans))
    assert bool(re.search("Python|Pandas|Arrow", "".join(plans))) == isinstance(
        similarity, ArrayLineSimilarity
    )


def test_job_hashes_lines_without_python_udfs_by_default(spark, tmp_path, monkeypatch):
    def compute_signatures(docs, similarity):
        return similarity.with_signature(docs.withColumnRenamed("text", "line"))

    documents(spark, [(0, "one line")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(jobs, "without_repeated_lines", compute_signatures)
    assert not re.search(
        "Python|Pandas|Arrow",
        get_plan_text(jobs.fuzzy_line_dedup(spark, str(tmp_path))),
    )
    assert "ArrowEvalPython" in get_plan_text(
        jobs.fuzzy_line_dedup(spark, str(tmp_path), jvm_only=False)
    )


def test_exact_duplicates_are_hashed_once_and_hashes_are_not_shuffled(spark):
    signature_dfs = []

    class LineSimilaritySpy(LineSimilarity):
        def with_signature(self, lines):
            signature_dfs.append(super().with_signature(lines))
            return signature_dfs[-1]

    docs = documents(
        spark,
        [(n, f"{generate_text(n, 40)}\n{' ' * (n % 2)}one footer") for n in range(30)],
    )
    lines_df, _ = line_dedup._build_lsh_buckets(
        scratch.materialize(docs), LineSimilaritySpy()
    )
    assert rows_of(
        lines_df.where("n_copies > 1").select("place.document.doc_id", "n_copies")
    ) == [(0, 30)]
    assert signature_dfs[0].count() == 31
    assert (
        len(collect_plan_metric(signature_dfs[0], "Exchange", "shuffleRecordsWritten"))
        == 1
    )


def test_blocks_cover_all_shingles_without_lambda_expressions(spark):
    # Synthetic data: random lines whose lengths cover every offset in the first few blocks.
    rng = random.Random(0)
    similarity = LineSimilarity()
    lines = [
        "".join(rng.choices("aB é😀", k=length)) for length in [*range(1, 110), 5_000]
    ] + ["-" * 300] * 2
    df = create_materialized_df(
        spark, [(line, line) for line in lines], "name string, line string"
    )
    hashes_df = similarity._with_circle_from_blocks(df)
    assert "lambda" not in get_plan_text(hashes_df)
    assert sorted(hashes_df.collect()) == sorted(similarity._with_circle(df).collect())
    shingle_counts = rows_of(similarity.with_signature(df).select("name", "n_shingles"))
    assert Counter(shingle_counts) == Counter(
        (line, len(shingles(line))) for line in lines
    )


def test_sketch_flips_one_bit_per_distinct_shingle_without_lambda_expressions(spark):
    # Synthetic data: random lines ranging from shorter than a shingle to longer than the bitmap.
    rng = random.Random(0)
    similarity = LineSimilarity()
    lines = [
        "".join(rng.choices("aB é😀", k=length))
        for length in (1, 5, 28, 29, 300, 5_000)
    ] + ["-" * 300] * 2
    df = create_materialized_df(
        spark, [(line, line) for line in lines], "name string, line string"
    )
    expected = Counter()
    for name, hashes in similarity._with_circle(df).collect():
        bitmap_words = [0] * 16
        for hash_value in hashes:
            bitmap_words[(hash_value >> 60) + 8] ^= 1 << hash_value % 64
        expected[(name, len(hashes), *bitmap_words)] += 1
    sketches_df = similarity.with_sketch(df.repartition("name"))
    assert "lambda" not in get_plan_text(sketches_df)
    assert count_shuffled_rows(sketches_df) == len(lines)
    assert (
        Counter(
            (name, *(value % 2**64 for value in sketch))
            for name, sketch in sketches_df.collect()
        )
        == expected
    )


def test_two_line_bucket_is_resolved_by_pivot_comparison(spark, monkeypatch):
    unresolved_counts = []
    unsettled_pairs = line_dedup._unsettled_pairs

    def unsettled_pairs_spy(members, *args):
        unresolved_counts.append(members.count())
        return unsettled_pairs(members, *args)

    monkeypatch.setattr(line_dedup, "_unsettled_pairs", unsettled_pairs_spy)
    rows = [(n, generate_text(n // 2, 60) + "!" * (n % 2)) for n in range(6)]
    result_df = without_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert Counter(rows_of(result_df)) == brute_force_dedup(rows)
    assert unresolved_counts == [0]


def test_retained_lines_are_grouped_by_document_in_one_shuffle(spark):
    lines_df = scratch.materialize(
        line_dedup._explode_lines(
            documents(spark, [(1, "a\nb\n\nc"), (2, "d"), (None, "e\nf")])
        )
    )
    retained_df = line_dedup._get_retained_lines(
        lines_df, lines_df.where("line IN ('b', 'd', 'e')")
    )
    assert len(
        collect_plan_metric(retained_df, "Exchange", "shuffleRecordsWritten")
    ) == 1 and "Join" not in get_plan_text(retained_df)
    assert {
        row.document.doc_id: sorted(row.numbers) for row in retained_df.collect()
    } == {1: [0, 3], 2: [], None: [1]}


def test_cli_flag_enables_numpy_backend():
    parser = build_parser([jobs])
    command = ["fuzzy_line_dedup", "--data_dir", "data"]
    assert (
        parser.parse_args(command).jvm_only
        and not parser.parse_args([*command, "--no-jvm_only"]).jvm_only
    )


def test_comparison_count_scales_linearly_for_templated_lines(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(0)
    comparison_counts = []
    comparisons = line_dedup._comparisons
    session.conf.set(MAX_BUCKET_OUTLIERS.key, 8)

    def comparisons_spy(members):
        comparison_counts.append(comparisons(members).count())
        return comparisons(members)

    monkeypatch.setattr(line_dedup, "_comparisons", comparisons_spy)
    for n_lines in (400, 800):
        lines = [
            f"{generate_text('template', 20)} {rng.randbytes(11).hex()}"
            for _ in range(n_lines)
        ]
        rows = list(
            enumerate(
                lines + [f"{line[:-9]}{rng.randbytes(4).hex()}" for line in lines[::10]]
            )
        )
        result_df = without_repeated_lines(documents(session, rows)).select(
            "doc_id", "text", "n_lines", "n_removed"
        )
        assert Counter(rows_of(result_df)) == brute_force_dedup(rows)
    assert comparison_counts[1] < 2.6 * comparison_counts[0] and comparison_counts[
        1
    ] < 20 * len(rows)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_rare_shingle_buckets_cover_all_similar_pairs_without_joining_all_shingles(
    request, session
):
    # Synthetic data: one template with random suffixes of varying length.
    rng = random.Random(0)
    lines = [
        f"{generate_text('template', 20)} {rng.randbytes(2 + n % 12).hex()}"
        for n in range(60)
    ]
    df = create_materialized_df(
        request.getfixturevalue(session),
        list(enumerate(lines)),
        "line_id long, line string",
    )
    result_df = LineSimilarity().rare_shingle_buckets(df)
    shingle_sets = list(map(shingles, lines))
    assert (
        sum(collect_plan_metric(result_df, ".*Join", "numOutputRows"))
        < sum(map(len, shingle_sets)) / 4
    )

    rows = rows_of(result_df)
    buckets = [
        {bucket: is_front for line_id, bucket, is_front in rows if line_id == n}
        for n in range(len(lines))
    ]
    similar_pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(zip(buckets, shingle_sets), 2)
        if jaccard(set_a, set_b) >= 0.8
    ]
    assert len(similar_pairs) > 100
    assert all(
        any(a[bucket] or b[bucket] for bucket in a.keys() & b.keys())
        for a, b in similar_pairs
    )


def test_oversized_bucket_lines_are_not_paired_on_non_front_shingles(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(MAX_BUCKET_OUTLIERS.key, 8)
    # Synthetic data: each line's unique suffix supplies all of its `is_front` shingles,
    # but only part of its rare-shingle prefix.
    template = rng.randbytes(85).hex()
    lines = [template + rng.randbytes(15).hex() for _ in range(30)]
    candidates_df = create_materialized_df(
        session, list(enumerate([*lines, f"{lines[0]}!"])), "line_id long, line string"
    )
    members_df = candidates_df.selectExpr(
        "0L AS bucket", "line_id", "line_id AS component"
    )
    unresolved_df = line_dedup._find_unresolved_members(
        members_df, candidates_df, LineSimilarity()
    )
    assert set(rows_of(unresolved_df.select("line_id"))) == {(0,), (30,)}


@parametrize_similarity
@pytest.mark.parametrize(("n_words", "n_edits"), [(4, 0), (9, 1), (60, 7)])
def test_pairs_just_above_threshold_share_lsh_band_and_pass_sketch_filter(
    spark, n_words, n_edits, similarity
):
    rng = random.Random(1)
    lines = [generate_text(seed, n_words) for seed in range(500)]
    pairs = [
        (line, apply_random_edits(line, rng, n_edits) if n_edits else f"{line}wxyz")
        for line in lines
    ]
    pairs = [
        (a, b) for a, b in pairs if 0.8 <= jaccard(shingles(a), shingles(b)) < 0.86
    ]
    pairs_df = create_materialized_df(spark, pairs, "line_a string, line_b string")
    buckets = []
    for side in "ab":
        lines = pairs_df.withColumn("line", F.col(f"line_{side}"))
        buckets.append(
            similarity.with_signature(lines).select("line_a", F.explode("buckets"))
        )
        sketches_df = similarity.with_sketch(lines).withColumn(
            f"n_{side}", F.col("sketch.size")
        )
        pairs_df = scratch.materialize(
            sketches_df.withColumnRenamed("sketch", f"sketch_{side}")
        )
    assert (
        buckets[0].intersect(buckets[1]).select("line_a").distinct().count()
        >= 0.98 * len(pairs)
        > 100
    )
    assert similarity.alike(
        pairs_df.where(similarity.may_be_alike("sketch_a", "sketch_b"))
    ).count() == len(pairs)


@given(
    st.lists(
        st.tuples(*[st.text("ab é😀\0", min_size=1, max_size=30)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_batched_shingles_match_per_line_shingles(pairs):
    left, right = (ShingleSets(pa.array(lines), 5) for lines in zip(*pairs))
    assert left.sizes.tolist() == [len(shingles(a)) for a, _ in pairs]
    assert left.n_shared(right).tolist() == [
        len(shingles(a) & shingles(b)) for a, b in pairs
    ]
    per_line_bands = [
        ShingleSets(pa.array([a]), 5).rotated_bands(16, 6)[0].tolist() for a, _ in pairs
    ]
    assert left.rotated_bands(16, 6).tolist() == per_line_bands


@given(
    st.lists(st.text("aB é😀", min_size=1, max_size=40), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_shingles_are_independent_of_piece_size(lines, piece_chars):
    piecewise_sets = ShingleSets(pa.array(lines), 5, piece_chars)
    assert piecewise_sets.keys.tolist() == ShingleSets(pa.array(lines), 5).keys.tolist()
    assert piecewise_sets.sizes.tolist() == [len(shingles(line)) for line in lines]


def test_50_mb_line_is_fully_hashed_with_bounded_memory():
    passage = random.Random(0).randbytes(50_000).hex()
    lines = pa.array(["short", f"{passage * 500} the very end"])
    tracemalloc.start()
    shingle_counts = ShingleSets(lines, 5).sizes.tolist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shingle_counts == [1, len(shingles(f"{passage * 2} the very end"))]
    assert peak_bytes < 3 * lines.nbytes


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_shared_buckets_are_detected_across_batch_boundaries(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    members = [
        (bucket, line_id) for bucket in range(40) for line_id in range(bucket % 4)
    ]
    shared_df = ArrayLineSimilarity().in_shared_buckets(
        create_materialized_df(session, members, "bucket long, line_id long")
    )
    assert sorted(rows_of(shared_df)) == [row for row in members if row[0] % 4 > 1]
