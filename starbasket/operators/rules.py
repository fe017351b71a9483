"""Association rules and recommendations derived from a complete table of frequent itemsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbasket.functions.sets import fingerprint
from starbasket.limits import MAX_BASKET_ITEMS
from starbasket.operators.baskets import (
    basket_count,
    basket_sizes,
    get_updated_basket_edges,
    item_supports,
)
from starbasket.operators.containment import find_containing_baskets, with_set_key
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.operators.verification import TOTAL_ITEMS_SQL, count_support_in_suffixes
from starbasket.sources.scratch import materialize, materialize_with_metrics


def generate_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate rules from an ``antecedent`` itemset to one ``consequent``, with ``support`` and ``confidence``.

    ``itemsets`` is read several times, so it should be materialized.
    """
    candidate_rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS consequent")
        .select(
            fingerprint(F.expr("array_remove(items, consequent)")).alias("set_key"),
            "consequent",
            "support",
        )
    )
    # An itemset yields one candidate rule per item, so each carries only its antecedent's key to keep rows small.
    antecedents = with_set_key(itemsets).selectExpr(
        "set_key", "items AS antecedent", "support AS n_antecedent"
    )
    return (
        lookup_join(candidate_rules, antecedents, ["set_key"])
        .selectExpr(
            "antecedent",
            "consequent",
            "support",
            "n_antecedent",
            "support / n_antecedent AS confidence",
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def with_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: Column) -> DataFrame:
    """Add ``lift``: the confidence divided by the fraction of all baskets that contain the consequent."""
    consequent_supports = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS consequent", "support AS n_alone"
    )
    lift = F.col("confidence") / (F.col("n_alone") / n_baskets)
    return (
        lookup_join(rules, consequent_supports, ["consequent"])
        .withColumn("lift", lift)
        .drop("n_alone")
    )


def recommend_items(rules: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each new ``item`` that matching rules recommend for a ``basket``, with its highest ``confidence``."""
    rules = materialize(with_set_key(rules, "antecedent"))
    matching_baskets = find_containing_baskets(
        rules.selectExpr("set_key", "antecedent AS items"), edges
    )
    consequents = rules.selectExpr("set_key", "consequent AS item", "confidence")
    return (
        lookup_join(matching_baskets, consequents, ["set_key"])
        .groupBy("basket", "item")
        .agg(F.max("confidence").alias("confidence"))
        .join(edges, ["basket", "item"], "left_anti")
    )


def backtest_rules(
    rules: DataFrame, edges: DataFrame, holdout_edges: DataFrame
) -> DataFrame:
    """Evaluate each rule against ``holdout_edges``, the materialized later edges of the same baskets.

    ``n_offered`` baskets contain the antecedent but not the consequent, and ``n_followed`` of them added it later.
    ``base_rate`` is the fraction of all baskets without the consequent that added it, or null if no basket lacked it.

    All rules for a consequent are matched against the baskets that added it using one prefix tree (see
    ``verification``), which avoids producing a row per rule and basket.
    """
    new_edges = holdout_edges.join(edges, ["basket", "item"], "left_anti")
    additions = materialize(
        lookup_join(
            new_edges, basket_sizes(edges), ["basket"], skewed_like=holdout_edges
        )
    )
    item_counts = (
        item_supports(edges)
        .toDF("item", "n_holders")
        .join(item_supports(additions), "item", "left")
    )
    base_rate = F.try_divide(
        F.zeroifnull("support"), basket_count(edges).scalar() - F.col("n_holders")
    )
    base_rates = item_counts.select(
        F.col("item").alias("anchor"), base_rate.alias("base_rate")
    )

    rules = rules.selectExpr(
        *(
            "antecedent AS others",
            "consequent AS anchor",
            "support AS n_both",
            "confidence",
        ),
        "n_antecedent - support AS n_offered",
    )
    can_match = F.expr("n_offered > 0 AND zeroifnull(base_rate) > 0")
    rules, rule_metrics = materialize_with_metrics(
        lookup_join(
            rules,
            base_rates,
            ["anchor"],
            skewed_like=edges.selectExpr("item AS anchor"),
        ),
        n_cells=F.zeroifnull(F.sum(F.when(can_match, F.size("others") + 1))),
    )
    candidate_rules = rules.filter(can_match)
    tails, tail_metrics = materialize_with_metrics(
        _get_prior_basket_items(additions, candidate_rules, edges),
        n_cells=F.expr(TOTAL_ITEMS_SQL),
    )
    return (
        count_support_in_suffixes(
            candidate_rules,
            rule_metrics["n_cells"],
            tails,
            tail_metrics["n_cells"],
            rules.columns,
        )
        .union(rules.filter(~can_match).selectExpr("*", "0L"))
        .selectExpr(
            *(
                "others AS antecedent",
                "anchor AS consequent",
                "n_both AS support",
                "confidence",
            ),
            *("n_offered", "zeroifnull(support) AS n_followed", "base_rate"),
        )
    )


def _get_prior_basket_items(
    additions: DataFrame, rules: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return, as tails, the prior ``items`` of each basket that added a rule's ``anchor``.

    A short basket is listed in full for each addition. In a long basket, only those rules' ``others`` are looked up.
    """
    additions = additions.withColumnRenamed("item", "anchor")
    is_long = F.col("n_items") > MAX_BASKET_ITEMS.of(edges.sparkSession)
    additions, metrics = materialize_with_metrics(
        lookup_join(additions, rules.select("anchor").distinct(), ["anchor"]),
        n=F.count_if(is_long),
    )
    short_baskets, long_baskets = (
        additions.filter(condition).select("basket", "anchor")
        for condition in (~is_long, is_long)
    )
    item_lists = (
        get_updated_basket_edges(edges, short_baskets)
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    tails = short_baskets.join(item_lists, "basket")
    if metrics["n"]:
        relevant_rules = lookup_join(
            rules, long_baskets.select("anchor").distinct(), ["anchor"]
        )
        candidate_pairs = relevant_rules.selectExpr(
            "anchor", "explode(others) AS item"
        ).distinct()
        matched_items = many_to_many_join(
            candidate_pairs, long_baskets, ["anchor"]
        ).join(edges, ["basket", "item"], "left_semi")
        tails = tails.unionByName(
            matched_items.selectExpr("basket", "anchor", "array(item) AS items")
        )
    return tails.selectExpr("*", "1L AS weight")
