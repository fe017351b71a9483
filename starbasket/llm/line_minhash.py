"""Character shingling, MinHash LSH bands and Jaccard similarity for lines, as Spark SQL expressions.

A shingle is identified by its 64-bit hash, and a line's sorted hashes form a hash ring. Each band starts at its
own offset on the ring and takes the next few hashes: the smallest ones under that rotation of the hash
function. Two lines agree on a band of r hashes with probability about J**r, as in classic MinHash, but every
shingle is hashed once instead of once per signature value.

The bands of a line with few shingles overlap, which would reduce recall. Such lines get a second set of bands
from independent hash functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.operators.skew import split_off_hot_keys
from starbasket.sources.scratch import materialize

BITMAP_WORDS = 16
# UTF-32 is fixed-width, so a shingle can be located by byte offset without scanning the line.
CHAR_BYTES = 4
# Shingles hashed per row. Many more would make the generated method too large for the JVM to compile.
BLOCK_SHINGLES = 24


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose lower-cased shingles have a Jaccard similarity of at least ``threshold``.

    With the defaults, a pair shares a band with a probability of about 0.99 at a similarity of 0.8, and of
    0.9999 at 0.9. Lines with at most ``few_shingles`` shingles get the second set of bands in addition to the first.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    n_bands: int = 16
    band_rows: int = 6
    few_shingles: int = 40

    def __post_init__(self):
        require_at_least(
            1,
            shingle_chars=self.shingle_chars,
            n_bands=self.n_bands,
            band_rows=self.band_rows,
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    def _hash_at(self, start: str) -> str:
        return f"xxhash64(substring(chars, {start}, {CHAR_BYTES * self.shingle_chars}))"

    def _last_start(self) -> str:
        """Return SQL for the last shingle's start byte in ``chars``. A line shorter than a shingle is one shingle."""
        return f"greatest(1, length(chars) - {CHAR_BYTES * self.shingle_chars - 1})"

    def _shingles(self, line_col: str) -> str:
        """Return SQL for a line's shingle hashes, including duplicates."""
        hashes = f"transform(sequence(1, {self._last_start()}, {CHAR_BYTES}), start -> {self._hash_at('start')})"
        return _let_binding_sql("chars", _lower_utf32_sql(line_col), hashes)

    def _with_circle(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with its hash ring: the sorted, distinct shingle ``hashes``."""
        hashed = _with_column_evaluated_once(
            lines, "hashes", self._shingles("line")
        ).drop("line")
        return _with_column_evaluated_once(
            hashed, "hashes", "sort_array(array_distinct(hashes))"
        )

    def _with_blocks(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with a ``row_id`` and blocks of ``hashes``, computed one block per row using codegen."""
        other_cols = lines.drop("line").columns
        step = CHAR_BYTES * BLOCK_SHINGLES
        hashes = ", ".join(
            self._hash_at(f"start + {offset}") for offset in range(0, step, CHAR_BYTES)
        )
        block = f"slice(array({hashes}), 1, int(({self._last_start()} - start) div {CHAR_BYTES}) + 1)"
        return (
            _with_column_evaluated_once(
                lines.withColumn("row_id", F.monotonically_increasing_id()),
                "chars",
                _lower_utf32_sql("line"),
            )
            .withColumn(
                "start", F.expr(f"explode(sequence(1, {self._last_start()}, {step}))")
            )
            .withColumn("block", F.explode(F.array(F.expr(block))))
            .groupBy("row_id", *other_cols)
            .agg(F.collect_list("block").alias("hashes"))
        )

    def _with_circle_from_blocks(self, lines: DataFrame) -> DataFrame:
        """Compute the same result as ``_with_circle`` using expressions that support codegen."""
        blocks = self._with_blocks(lines).drop("row_id")
        return _with_column_evaluated_once(
            blocks, "hashes", "sort_array(array_distinct(flatten(hashes)))"
        )

    def with_signature(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with its ``n_shingles`` and the LSH ``buckets`` of its bands.

        The input should already be partitioned by some of its other columns, or the hashes will be shuffled.
        """
        band_rows = self.band_rows
        n_bands = self.n_bands
        rings = self._with_circle_from_blocks(lines)
        offsets = [
            f"{-(2**63) + band * (2**64 // n_bands)}L" for band in range(n_bands)
        ]
        rings = _with_column_evaluated_once(
            rings, "marked", f"sort_array(concat(hashes, array({', '.join(offsets)})))"
        )
        rings = _with_column_evaluated_once(
            rings, "wrapped", f"concat(hashes, slice(hashes, 1, {band_rows}))"
        )
        starts = (
            f"int(array_position(marked, {offset})) - {band}"
            for band, offset in enumerate(offsets)
        )
        band_slices = (
            f"slice(wrapped, {start}, least({band_rows}, size(hashes)))"
            for start in starts
        )
        rotated = ", ".join(
            f"xxhash64({band}, {band_slice})"
            for band, band_slice in enumerate(band_slices)
        )
        seeds = f"sequence(band * {band_rows} + 1L, band * {band_rows} + {band_rows}L)"
        min_hashes = f"transform({seeds}, seed -> array_min(transform(hashes, h -> xxhash64(h ^ seed))))"
        independent = (
            f"transform(sequence(0, {n_bands - 1}), band -> xxhash64({min_hashes}))"
        )
        buckets = f"concat(array({rotated}), if(size(hashes) <= {self.few_shingles}, {independent}, array()))"
        other_cols = "* EXCEPT (hashes, marked, wrapped)"
        return rings.selectExpr(
            other_cols, f"{buckets} AS buckets", "size(hashes) AS n_shingles"
        )

    def in_shared_buckets(self, members: DataFrame) -> DataFrame:
        """Keep the rows whose ``bucket`` contains more than one row."""
        return (
            members.withColumn("n", F.count("*").over(Window.partitionBy("bucket")))
            .filter("n > 1")
            .drop("n")
        )

    def rare_shingle_buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id``, ``bucket`` and ``is_front`` for each line's rarest shingles across ``lines``.

        This is prefix filtering (Xiao et al., 2008). At threshold t, the rarest shingle shared by two similar lines
        is among the rarest ``1 - t`` of both (the probing prefix), and among the rarest ``(1 - t) / (1 + t)`` of the
        shorter one (the indexing prefix, flagged by ``is_front``). These buckets therefore miss no matching pair.
        """
        shingles = materialize(self._with_circle(lines.select("line_id", "line")))
        shingles = shingles.selectExpr("line_id", "explode(hashes) AS bucket")
        probe_ratio = 1 - self.threshold + 1e-9
        index_ratio = (1 - self.threshold) / (1 + self.threshold) + 1e-9
        return (
            _with_shingle_frequency(shingles)
            .groupBy("line_id")
            .agg(F.expr("sort_array(collect_list(struct(count, bucket))) AS rarest"))
            .selectExpr(
                "*",
                f"posexplode(slice(rarest, 1, int({probe_ratio}D * size(rarest)) + 1)) AS (at, shingle)",
            )
            .filter("shingle.count > 1")
            .selectExpr(
                "line_id",
                "shingle.bucket",
                f"at <= {index_ratio}D * size(rarest) AS is_front",
            )
        )

    def _with_shared_count(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = _with_column_evaluated_once(
                pairs, f"line_{side}", self._shingles(f"line_{side}")
            )
        # Derive the count from the union, which builds one hash set where an intersection builds two.
        return _with_column_evaluated_once(
            pairs, "n_shared", "n_a + n_b - size(array_union(line_a, line_b))"
        )

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose ``line_a`` and ``line_b``, with ``n_a`` and ``n_b`` shingles, meet the threshold."""
        pairs = pairs.filter(
            f"least(n_a, n_b) / greatest(n_a, n_b) >= {self.threshold}D"
        )
        return self._with_shared_count(pairs).filter(
            f"n_shared / (n_a + n_b - n_shared) >= {self.threshold}D"
        )

    def with_sketch(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with a ``sketch``: its ``size`` in shingles and a bitmap in which each shingle flips a bit.

        The input should be partitioned as for ``with_signature``.
        """
        # The high bits of a hash select the bitmap word, and the low bits select the bit within it.
        word = f"shiftright(shingle, {65 - BITMAP_WORDS.bit_length()})"
        word_exprs = (
            f"bit_xor(if({word} = {i - BITMAP_WORDS // 2}, shiftleft(1L, int(shingle & 63)), 0L)) AS word_{i}"
            for i in range(BITMAP_WORDS)
        )
        return (
            self._with_blocks(lines)
            .withColumn("shingle", F.expr("explode(array_distinct(flatten(hashes)))"))
            .groupBy("row_id", *lines.drop("line").columns)
            .agg(
                F.expr(
                    f"struct(int(count(*)) AS size, {', '.join(word_exprs)}) AS sketch"
                )
            )
            .drop("row_id")
        )

    def may_be_alike(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two sketches could meet the threshold. It has no false negatives.

        Shared shingles flip the same bits, so the bitmaps' Hamming distance is at most the number of unshared shingles.
        """
        distance = " + ".join(
            f"bit_count({left}.word_{i} ^ {right}.word_{i})"
            for i in range(BITMAP_WORDS)
        )
        max_ratio = (1 - self.threshold) / (1 + self.threshold) + 1e-9
        return f"{distance} <= {max_ratio}D * ({left}.size + {right}.size)"


def _with_shingle_frequency(shingles: DataFrame) -> DataFrame:
    """Add the row ``count`` of each ``bucket``. To avoid skew, hot buckets are not counted and tie as most frequent.

    Prefix filtering misses no pair under any shingle ordering, as long as all lines use the same one.
    """
    non_hot, hot = split_off_hot_keys(shingles, ["bucket"])
    counted = non_hot.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    return (
        counted
        if hot is None
        else counted.union(hot.withColumn("count", F.lit(2**63 - 1)))
    )


def _lower_utf32_sql(line_col: str) -> str:
    return f"encode(lower({line_col}), 'UTF-32')"


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` once for ``body``. A lambda would otherwise recompute or copy it per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_column_evaluated_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add a column wrapped in a generator, so it is evaluated once and uses codegen if it contains no lambda."""
    return df.withColumn(name, F.explode(F.array(F.expr(expr))))
