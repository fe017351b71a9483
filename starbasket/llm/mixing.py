"""Mix sources to target weights, interleaved so that every contiguous range approximates those weights.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word
count. The mix is a sequence of slots. Slot i takes the i-th point of the van der Corput sequence, which falls
in one source's range, and the n-th slot of a source is joined to its n-th block. Planning uses only sizes and
keys; the texts are joined last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.limits import require_at_least
from starbasket.llm.rows import deduplicate_by_key, unused_column_name
from starbasket.operators.ranking import with_running_total
from starbasket.operators.skew import lookup_join, split_off_hot_keys
from starbasket.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Points are binned into cells of 2**CELL_BITS, so they match their source by an equi-join instead of a range join.
CELL_BITS = 12


def _mix_key() -> Column:
    """Return the document join key. Rows with the same key are interchangeable in a mix."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``key``, its ``size`` in words (0 for a null text) and a unique ``row`` id."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sizes = docs.select(
        _mix_key().alias("key"),
        F.struct("source").alias("origin"),
        word_count.alias("size"),
    )
    return materialize(sizes.withColumn("row", F.monotonically_increasing_id()))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return ``source`` and ``source_size``, to which the caller adds a ``weight``. Null counts as its own source."""
    return sizes.groupBy(F.col("origin.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, n_words: int
) -> float:
    """Return the words per unit of weight after redistributing the excess of capped sources (water-filling).

    Each iteration runs one aggregation and halves either the unallocated words or the uncapped weight, so
    few iterations are needed regardless of the number of sources.
    """
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (n_words - (allocated or 0)) / uncapped_weight if uncapped_weight else level
        )
        if not next_level > level:
            return level
        level = next_level


def with_targets(
    sources: DataFrame, max_epochs: int, n_words: int | None = None
) -> DataFrame:
    """Add each source's ``target``: its share of ``n_words`` (default: the total size) in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources
    by weight. A source whose weight is null or not positive gets 0. Sources are never collected into one task,
    so they can have high cardinality, such as one per host in a web crawl.
    """
    require_at_least(1, max_epochs=max_epochs)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources, metrics = materialize_with_metrics(
        sources, n_words=F.zeroifnull(F.sum("source_size"))
    )
    words_per_weight = _solve_words_per_weight(
        sources, weight, cap, metrics["n_words"] if n_words is None else n_words
    )
    return sources.withColumn(
        "target", F.least(cap.cast("double"), words_per_weight * weight)
    )


def with_cumulative_weight(sources: DataFrame, weight: str = "1") -> DataFrame:
    """Add ``running``, the cumulative weight over sources in code point order, nulls last."""
    return with_running_total(sources, [], [F.asc_nulls_last("source")], weight).drop(
        "total"
    )


def build_slot_schedule(streams: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``slot`` a ``stream`` and one ``block`` of that stream, given each stream's range of points
    from ``first_point`` to ``last_point``.

    The first 2**k points of the sequence are the numbers below 2**k with their bits reversed, so every stream
    gets exactly as many slots as it has blocks. Slots whose point is outside all ranges are dropped.
    """
    n_bits = max(1, (n_blocks - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = streams.sparkSession.range(2**n_bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    cells = F.sequence(
        F.shiftright("first_point", CELL_BITS), F.shiftright("last_point", CELL_BITS)
    )
    stream_cells = streams.select(
        "stream", "first_point", "last_point", F.explode(cells).alias("cell")
    )
    slots = points.withColumn("cell", F.shiftright("point", CELL_BITS)).join(
        stream_cells, "cell"
    )
    slots = slots.filter("point BETWEEN first_point AND last_point").select(
        "slot", "stream"
    )
    return with_running_total(slots, ["stream"], ["slot"]).selectExpr(
        "slot", "stream", "running - 1 AS block"
    )


def _split_into_blocks(
    sizes: DataFrame, streams: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into chunks at block boundaries. Each stream is truncated at its word quota."""
    doc_epochs = lookup_join(
        sizes.filter("size > 0"),
        streams.select("origin", "stream", "quota", "n_epochs"),
        ["origin"],
    )
    doc_epochs = doc_epochs.select(
        "row",
        "key",
        "size",
        "stream",
        "quota",
        F.expr("explode(sequence(0, n_epochs - 1)) epoch"),
    )
    doc_epochs = doc_epochs.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    chunks = (
        with_running_total(
            doc_epochs, ["stream"], ["epoch", "draw", "row"], weight="size"
        )
        .selectExpr("*", "running - size AS begin", "least(running, quota) AS end")
        .filter("begin < end")
        .selectExpr(
            "*",
            f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(begin, block * {block_words}) AS cut")
    )
    return chunks.selectExpr(
        *("row", "key", "size", "epoch", "stream", "block"),
        f"cut - block * {block_words} AS block_offset",
        "cut - begin AS first_word",
        f"least(end, (block + 1) * {block_words}) - cut AS n_words",
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, block_words: int = 2_048, seed: int = 0
) -> DataFrame:
    """Plan the mix as document chunks, to be read in ``slot`` and ``block_offset`` order.

    A chunk is ``n_words`` words starting at ``first_word`` of the document with that ``row`` and ``key``, in a given
    ``epoch``. Each source contributes its target, rounded to whole words, so only its last block may be partial.
    Documents without words are never sampled. The result is deterministic for the same rows and seed, regardless of
    partitioning. Duplicate rows count as separate documents, and empty input returns an empty mix.
    """
    require_at_least(1, block_words=block_words)
    streams = (
        targets.selectExpr(
            "source",
            "struct(source) AS origin",
            "source_size",
            "bigint(round(target)) AS quota",
        )
        .filter("quota > 0")
        .selectExpr("*", "(quota - 1) DIV source_size + 1 AS n_epochs")
        .selectExpr("*", f"(quota - 1) DIV {block_words} + 1 AS n_blocks")
    )
    streams = with_cumulative_weight(streams, "n_blocks").selectExpr(
        "* EXCEPT (running)",
        "running AS stream",
        "running - n_blocks AS first_point",
        "running - 1 AS last_point",
    )
    streams, metrics = materialize_with_metrics(
        streams, n_blocks=F.zeroifnull(F.sum("n_blocks"))
    )
    chunks = _split_into_blocks(sizes, streams, block_words, seed)
    return (
        build_slot_schedule(streams, metrics["n_blocks"])
        .join(chunks, ["stream", "block"])
        .drop("stream", "block")
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Count the words sampled from each row as ``taken``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``first_slot`` for every row.
    """
    sampled = plan.groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    doc_targets = lookup_join(
        sizes, targets.withColumn("origin", F.struct("source")), ["origin"]
    )
    return doc_targets.join(sampled, "row", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        "first_slot",
    )


def materialize_mix(
    docs: DataFrame, plan: DataFrame, position: str | None = "position"
) -> DataFrame:
    """Return the mix as whole documents with their original columns, one row for each time a document is sampled.

    The document truncated by a source's quota is included if at least half of it is sampled. Sort by the column
    named by ``position`` to get the mix order, or pass None to omit that column.
    """
    key_col = unused_column_name(docs, "key")
    order_col = unused_column_name(docs, "place")
    doc_epochs = plan.groupBy("row", "key", "size", "epoch").agg(
        F.min(F.struct("slot", "block_offset")).alias(order_col),
        F.sum("n_words").alias("n_words"),
    )
    doc_epochs = doc_epochs.filter("2 * n_words >= size").select(
        F.col("key").alias(key_col), order_col
    )
    keyed = docs.withColumn(key_col, _mix_key())
    non_hot, hot = split_off_hot_keys(doc_epochs, [key_col])
    # The deduplication and the join share one shuffle of the texts. Only hot keys need salting.
    mixed = non_hot.join(deduplicate_by_key(keyed, key_col), key_col)
    if hot is not None:
        hot_docs = lookup_join(
            keyed, hot.select(key_col).distinct(), [key_col], "left_semi"
        )
        mixed = mixed.unionByName(
            lookup_join(hot, deduplicate_by_key(hot_docs, key_col), [key_col])
        )
    columns = [F.col(f"`{name}`") for name in docs.columns if name != position]
    return mixed.select(
        *columns, *([] if position is None else [F.col(order_col).alias(position)])
    )
