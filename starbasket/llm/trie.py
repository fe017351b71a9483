"""Find word pairs at edit distance 1 by traversing a trie stored as a table.

The trie is an *edge table* of ``node``, ``label`` and ``is_word``. Nodes are identified by their prefix, and
non-branching paths are compressed into one edge, so depth depends on the vocabulary's branching, not on word length.

A *frontier* of ``word``, ``position``, ``node`` and ``edits`` is joined with the edges level by level. A state follows
an edge if the label matches its next characters, either exactly or by using its one allowed edit. If it consumes
its whole word with one edit and ends at another word's node, the two are neighbours.

Two optimizations keep the frontier small. Each pair is searched in one direction only: from the longer word, or
from the lexicographically smaller one if their lengths are equal. A second trie of reversed words avoids edits in
the first half of a word, where fan-out is high: one half always matches exactly (Mihov and Schulz, 2004).
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    write_table,
)

# Root markers of the two tries. Each word is prefixed with the marker of the trie it traverses.
FORWARD, BACKWARD = ">", "<"


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return ``word`` and ``other`` pairs, in both orders, that differ by one insertion, deletion or substitution.

    ``words`` must be unique on ``word`` and should be materialized. Nulls and empty strings have no neighbours.
    Empty input returns no rows.
    """
    key_array = F.array(
        F.concat(F.lit(FORWARD), "word"), F.concat(F.lit(BACKWARD), F.reverse("word"))
    )
    trie_keys = words.filter("word != ''").select(F.explode(key_array).alias("word"))
    edges = materialize(build_edge_table(trie_keys))
    folder = new_scratch_path(words.sparkSession)
    levels = count()

    def expand(frontier: DataFrame) -> tuple[DataFrame, bool]:
        states, metrics = materialize_with_metrics(
            _moves(lookup_join(frontier, edges, ["node"])), n_open=F.count_if("is_open")
        )
        write_table(
            states.filter("is_neighbour").select("word", "node"),
            f"{folder}/level={next(levels)}",
        )
        return states.filter("is_open").select(*frontier.columns), not metrics["n_open"]

    iterate_until_converged(
        trie_keys.selectExpr(
            "word", "1 AS position", "left(word, 1) AS node", "0 AS edits"
        ),
        expand,
    )
    word = _decode_spelling("word")
    other = _decode_spelling("node")
    pairs = words.sparkSession.read.parquet(folder).select(
        F.least(word, other), F.greatest(word, other)
    )
    return (
        pairs.toDF("a", "b")
        .distinct()
        .selectExpr("stack(2, a, b, b, a) AS (word, other)")
    )


def build_edge_table(trie_keys: DataFrame) -> DataFrame:
    """Return one row per edge: the parent ``node``, the ``label``, and the child's ``is_word`` and ``has_children``.

    The trie branches at the longest common prefixes of adjacent words in sorted order. Once the nodes are sorted,
    each node's parent is its longest common prefix with the previous node.
    """
    nodes = _with_common_prefix_length(trie_keys).selectExpr(
        "stack(3, word, true, shared, false, left(word, 1), false)"
    )
    nodes = nodes.toDF("word", "is_word").filter("word != ''").groupBy("word")
    nodes = materialize(
        nodes.agg(
            F.expr("any(is_word) AS is_word"),
            F.expr("any(NOT is_word) AS has_children"),
        )
    )
    return (
        _with_common_prefix_length(nodes)
        .filter("shared != ''")
        .selectExpr(
            "shared AS node",
            "substring(word, length(shared) + 1) AS label",
            "is_word",
            "has_children",
        )
    )


def _with_common_prefix_length(words: DataFrame) -> DataFrame:
    """Add ``shared``, the longest common prefix of each word and its predecessor in sorted order."""
    partitioned = materialize(
        words.repartitionByRange("word").withColumn("range", F.spark_partition_id())
    )
    # Copy each partition's last word into the next partition. Only these boundary rows need a global sort.
    last_words = partitioned.groupBy("range").agg(
        F.max("word").alias("word"), F.lit(True).alias("is_borrowed")
    )
    boundary_rows = last_words.withColumn(
        "range", F.lead("range").over(Window.orderBy("range"))
    )
    prev_word = F.lag("word").over(Window.partitionBy("range").orderBy("word"))
    with_prev = partitioned.unionByName(
        boundary_rows, allowMissingColumns=True
    ).withColumn("earlier", prev_word)
    step_sizes = "transform(sequence(length(bin(length(word))) - 1, 0), power -> shiftleft(1, power))"
    can_extend = (
        "n + step <= length(word) AND startswith(earlier, left(word, n + step))"
    )
    prefix = f"left(word, aggregate({step_sizes}, 0, (n, step) -> n + if({can_extend}, step, 0)))"
    return with_prev.filter("is_borrowed IS NULL").selectExpr(
        *words.columns, f"explode(array({prefix})) AS shared"
    )


def _moves(steps: DataFrame) -> DataFrame:
    """Compute successor states from frontier states joined with their outgoing edges.

    Edits are applied at the first mismatch, so only a word's last character can be deleted without following an
    edge. A state with no edits and only that character left therefore also counts as a neighbour.
    """
    substr, extended = (
        f"substring(word, position + 1, length(label) + {extra})" for extra in (0, 1)
    )
    can_edit = "edits = 0 AND 2 * (position + length(label)) > length(word) + 1"
    # Each transition is a pair: (edits used, characters skipped).
    transitions = f"""
        CASE WHEN {substr} = label THEN array(array(0, 0))
             WHEN {can_edit} THEN array(
                if({substr} < label AND length({substr}) = length(label) AND levenshtein({substr}, label, 1) = 1,
                   array(1, 0), NULL),
                if(length({extended}) > length(label) AND levenshtein({extended}, label, 1) = 1, array(1, 1), NULL))
        END
    """
    return (
        steps.selectExpr("*", f"explode_outer({transitions}) AS move")
        .filter("move IS NOT NULL")
        .selectExpr(
            *(
                "word",
                "position + length(label) + move[1] AS position",
                "node || label AS node",
            ),
            *("edits + move[0] AS edits", "is_word", "has_children"),
        )
        .selectExpr(
            "* EXCEPT (is_word, has_children)",
            "is_word AND edits + length(word) - position = 1 AS is_neighbour",
            "has_children AND position < length(word) AS is_open",
        )
        .filter("is_neighbour OR is_open")
    )


def _decode_spelling(key_col: str) -> Column:
    chars = F.expr(f"substring({key_col}, 2)")
    return F.when(F.col(key_col).startswith(FORWARD), chars).otherwise(F.reverse(chars))
