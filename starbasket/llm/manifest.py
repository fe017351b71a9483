"""A Merkle manifest of a corpus: one root that commits to every document, and a short inclusion proof for each.

Each source's documents form a tree ordered by id, and the per-source roots (*subroots*) form the tree of the
``root``. A tree is split into aligned blocks, which tasks build by appending nodes (see ``witnesses``). The block
roots are then combined in the same way, tier by tier, and each block's witness is appended to those of its nodes.
This way no single task has to process all of a skewed source or a very large number of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starbasket.limits import Limit, require_at_least
from starbasket.llm.witnesses import append_blocks
from starbasket.operators.ranking import with_running_total
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize, materialize_with_metrics

# Number of tree levels per block. A task holds the witnesses of one block at a time.
BLOCK_HEIGHT = Limit("spark.starbasket.merkleBlockHeight", 7)

_APPENDED_SCHEMA = "witness array<struct<before: string, after: string>>, top string"


@dataclass(frozen=True)
class ManifestFormat:
    """The columns hashed into each leaf and the tree's branching factor. All digests are hex-encoded SHA-256."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3

    def __post_init__(self) -> None:
        require_at_least(2, arity=self.arity)

    def leaf(self) -> Column:
        return F.sha2(F.concat(*map(_length_prefixed, self.columns)), 256)


def _length_prefixed(column: str) -> Column:
    """Prefix a value with its byte length, or encode null as a dash, so that distinct rows serialize differently."""
    value = F.col(column).cast("string")
    return F.ifnull(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def build_manifest(
    docs: DataFrame, fmt: ManifestFormat = ManifestFormat()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``position`` in it, ``leaf``, ``subroot``, ``root`` and ``witness``.

    Every row is a leaf, including duplicates. Null ids sort first, and ties are broken by leaf hash. Sources are sorted
    in byte order, nulls first. Nulls hash differently from empty values, and texts are hashed in full. A single node is
    its own root, and empty input returns no rows. Columns not listed in the format are ignored.
    """
    tree_key = F.ifnull(F.concat(F.lit("+"), "source"), F.lit("")).cast("binary")
    leaves = materialize(
        docs.select(tree_key.alias("tree"), "doc_id", fmt.leaf().alias("digest"))
    )
    leaves, subroots = _build_merkle_trees(
        _with_positions(leaves, ["doc_id", "digest"]), fmt.arity
    )
    subroots = subroots.select(
        F.lit(0).alias("tree"),
        F.col("tree").alias("source"),
        F.col("top").alias("digest"),
    )
    subroots, _ = _build_merkle_trees(_with_positions(subroots, ["source"]), fmt.arity)
    source_witnesses = subroots.selectExpr(
        "source AS tree", "top AS root", "witness AS above"
    )
    return lookup_join(leaves, source_witnesses, ["tree"]).selectExpr(
        *(
            "doc_id",
            "if(length(tree) > 0, string(substring(tree, 2)), NULL) AS source",
            "position",
            "digest AS leaf",
        ),
        *("top AS subroot", "root", "concat(witness, above) AS witness"),
    )


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_running_total(nodes, ["tree"], order_by).selectExpr(
        "* EXCEPT (running)", "running - 1 AS position"
    )


def _build_merkle_trees(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Return the numbered nodes with their ``witness`` and tree root (``top``), and a table of each tree's ``top``."""
    block_height = BLOCK_HEIGHT.of(nodes.sparkSession)
    block_size = arity**block_height
    blocks = nodes.withColumn("block", F.expr(f"position DIV {block_size}"))
    schema = StructType(
        [*blocks.schema, *StructType.fromDDL(_APPENDED_SCHEMA)]
    ).toNullable()
    append = partial(
        append_blocks,
        arity=arity,
        block_height=block_height,
        schema=to_arrow_schema(schema),
    )
    sorted_nodes = blocks.repartition("tree", "block").sortWithinPartitions(
        "tree", "position"
    )
    appended, metrics = materialize_with_metrics(
        sorted_nodes.mapInArrow(append, schema), last_block=F.max("block")
    )

    block_starts = appended.where(f"position % {block_size} = 0")
    if not metrics["last_block"]:
        return appended, block_starts.select("tree", "top")
    n_blocks = f"(total + {block_size - 1}) DIV {block_size}"
    tier, roots = _build_merkle_trees(
        block_starts.selectExpr(
            "tree", "block AS position", f"{n_blocks} AS total", "top AS digest"
        ),
        arity,
    )
    block_witnesses = tier.selectExpr(
        "tree", "position AS block", "top", "witness AS above"
    )
    joined = lookup_join(appended.drop("top"), block_witnesses, ["tree", "block"])
    return (
        joined.withColumn("witness", F.concat("witness", "above")).drop("above"),
        roots,
    )


def compute_root_from_witness(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Recompute the Merkle root from a leaf hash and its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(witness: Column | str = "witness") -> Column:
    """Hash all siblings in a witness into one digest, ordered from leaf to root and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(witness, lambda step: F.concat(step["before"], step["after"])),
            "",
        ),
        256,
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fmt: ManifestFormat = ManifestFormat()
) -> DataFrame:
    """Return each row's entry in a stored manifest, the root recomputed from it (``folded_root``), and ``verified``.

    A row is verified if its recomputed root equals the entry's ``root``, which the caller should check against a
    trusted root. If an id (including null) has several entries, a row gets the first with a matching leaf, or else the
    first overall. A row whose id is not listed has a null entry and is not verified. Empty input returns no rows.
    """
    key = _length_prefixed("doc_id").alias("key")
    entry = F.struct("source", "position")
    hashed = materialize(docs.select("doc_id", key, fmt.leaf().alias("shown")))
    by_leaf = materialize(
        manifest.groupBy(key, F.col("leaf").alias("shown")).agg(
            F.min(entry).alias("equal")
        )
    )
    by_id = by_leaf.groupBy("key").agg(F.min("equal").alias("first"))
    matched = lookup_join(
        lookup_join(hashed, by_leaf, ["key", "shown"], "left"),
        by_id,
        ["key"],
        "left",
        hashed,
    )
    matched = matched.select(
        "doc_id", "shown", F.ifnull("equal", "first").alias("entry")
    )
    entries = manifest.drop("doc_id")
    return (
        lookup_join(matched, entries.withColumn("entry", entry), ["entry"], "left")
        .select(
            "doc_id",
            *entries.columns,
            compute_root_from_witness("shown").alias("folded_root"),
        )
        .withColumn(
            "verified", F.ifnull(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )
