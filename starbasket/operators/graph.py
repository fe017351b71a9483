"""Iterative graph algorithms. Each iteration is materialized to keep the query plan from growing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)

_NODE_COLUMNS = ["is_basket", "node"]


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., which turn every component into
    a star centred on its smallest node. The number of iterations grows with the logarithm of a
    component's size rather than with its diameter, and the number of links never increases.
    """
    links = links.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    links = iterate_until_converged(links, _run_star_iteration)
    roots = links.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(links.select("high", "low"))


def _run_star_iteration(links: DataFrame) -> tuple[DataFrame, bool]:
    links, metrics = materialize_with_metrics(
        _small_star(_large_star(links)), n_moved=F.count_if("moved")
    )
    return links, not metrics["n_moved"]


def _find_min_neighbour(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    return lookup_join(
        links, _find_min_neighbour(links, "low"), ["low"], "left"
    ).selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    links = materialize_if_needed(links)
    relinked = lookup_join(
        links, _find_min_neighbour(links, "high"), ["high"]
    ).selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def find_dense_core(edges: DataFrame, min_items: int, min_support: int) -> DataFrame:
    """Return the bipartite core: the largest edge set in which every basket and item meets its minimum degree.

    Rows include the basket's ``n_items`` and the item's ``support`` within the core. Removing a basket
    can push an item below its threshold and vice versa, so both are pruned until convergence. Each
    iteration rewrites only the degrees. After the first iterations, few nodes are removed at a time,
    so they are broadcast and the edges are not shuffled.
    """
    edges = materialize(edges)
    below_min_degree = F.expr(f"degree < if(is_basket, {min_items}, {min_support})")

    def prune_nodes(degrees: DataFrame) -> tuple[DataFrame, bool]:
        removed = degrees.filter(below_min_degree)
        basket_edges = lookup_join(
            edges,
            removed.filter("is_basket").selectExpr("node AS basket"),
            ["basket"],
            "left_semi",
        )
        item_edges = lookup_join(
            edges,
            removed.filter("NOT is_basket").selectExpr("node AS item"),
            ["item"],
            "left_semi",
        )
        endpoints = basket_edges.selectExpr("false AS is_basket", "item AS node").union(
            item_edges.selectExpr("true", "basket")
        )
        decrements = degrees.filter(~below_min_degree).join(
            endpoints.groupBy(*_NODE_COLUMNS).count(), _NODE_COLUMNS, "left"
        )
        updated = decrements.selectExpr(
            *_NODE_COLUMNS, "degree - zeroifnull(count) AS degree"
        )
        degrees, metrics = materialize_with_metrics(
            updated, n=F.count_if(below_min_degree)
        )
        return degrees, not metrics["n"]

    endpoints = edges.selectExpr(
        "stack(2, true, basket, false, item) AS (is_basket, node)"
    )
    degrees = iterate_until_converged(
        materialize(
            endpoints.groupBy(*_NODE_COLUMNS).agg(F.count("*").alias("degree"))
        ),
        prune_nodes,
    )
    with_sizes = lookup_join(
        edges,
        degrees.filter("is_basket").selectExpr("node AS basket", "degree AS n_items"),
        ["basket"],
    )
    items = degrees.filter("NOT is_basket").selectExpr(
        "node AS item", "degree AS support"
    )
    return lookup_join(with_sizes, items, ["item"], skewed_like=edges)
