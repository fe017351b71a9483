"""Business association rules and rule-based recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.functions.fields import contains_year
from starbasket.operators.baskets import basket_count, basket_edges, to_basket_items
from starbasket.operators.itemsets import mine_frequent_itemsets
from starbasket.operators.ranking import top_n_per_group
from starbasket.operators.rules import (
    backtest_rules,
    generate_rules,
    recommend_items,
    with_lift,
)
from starbasket.plans.defaults import MIN_CONFIDENCE, SUPPORT, TOP_N, DEFAULT_YEAR
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import read_table


def association_rules(
    spark: SparkSession,
    data_dir: str,
    support: int = SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Generate single-consequent association rules between businesses, with confidence and lift."""
    edges = to_basket_items(read_table(spark, data_dir, "interactions"))
    itemsets = materialize(mine_frequent_itemsets(edges, support))
    rules = with_lift(
        generate_rules(itemsets, min_confidence), itemsets, basket_count(edges).scalar()
    )
    antecedent = F.array_join("antecedent", ",").alias("antecedent")
    return rules.select(antecedent, "consequent", "support", "confidence", "lift")


def rule_recommendations(
    spark: SparkSession,
    data_dir: str,
    support: int = SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    n: int = TOP_N,
) -> DataFrame:
    """Recommend the top n businesses per user by rule confidence, excluding those already in their basket."""
    edges = materialize(basket_edges(read_table(spark, data_dir, "interactions")))
    rules = generate_rules(
        materialize(mine_frequent_itemsets(edges, support)), min_confidence
    )
    recommendations = top_n_per_group(
        recommend_items(rules, edges), ["basket"], [F.desc("confidence"), "item"], n
    )
    return recommendations.selectExpr(
        "basket AS user_id", "rank", "item AS business_id", "confidence"
    )


def rule_backtest(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR + 1,
    support: int = SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules with one year's reviews held out, and count the users who followed each rule in that year."""
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "held_out", contains_year(year)
    )
    edges = materialize(basket_edges(reviews, keep=["held_out"]))
    train_edges, test_edges = (
        edges.filter(F.col("held_out") == is_held_out).drop("held_out")
        for is_held_out in (False, True)
    )
    rules = generate_rules(
        materialize(mine_frequent_itemsets(train_edges, support)), min_confidence
    )
    return backtest_rules(rules, train_edges, test_edges).withColumn(
        "antecedent", F.array_join("antecedent", ",")
    )
