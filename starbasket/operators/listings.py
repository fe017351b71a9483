"""Extract categories and states from business listings, and join listings to reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbasket.functions.fields import split_categories
from starbasket.operators.baskets import to_basket_items
from starbasket.operators.bitmaps import prefilter_for_join
from starbasket.operators.skew import lookup_join, many_to_many_join
from starbasket.sources.scratch import materialize_if_needed


def explode_business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct ``business_id`` and ``category`` pairs across all listings."""
    return businesses.select(
        "business_id", F.explode(split_categories()).alias("category")
    ).distinct()


def get_business_states(businesses: DataFrame, state: str | None = None) -> DataFrame:
    """Return ``business_id`` and ``state`` for listings that match ``state`` exactly, or any non-null state if None."""
    state_filter = F.isnotnull("state") if state is None else F.col("state") == state
    return businesses.filter(state_filter & F.isnotnull("business_id")).select(
        "business_id", "state"
    )


def reviews_by_state(
    reviews: DataFrame, businesses: DataFrame, state: str | None = None
) -> DataFrame:
    """Join reviews with a non-null user to each matching listing. Return ``state``, ``user_id`` and ``business_id``.

    Even if one state's listings are too large to broadcast, prefiltering keeps most other reviews out of the shuffle.
    """
    pairs = reviews.select("user_id", "business_id").filter(
        "user_id IS NOT NULL AND business_id IS NOT NULL"
    )
    business_states = materialize_if_needed(get_business_states(businesses, state))
    if state is not None:
        pairs = prefilter_for_join(pairs, business_states, ["business_id"])
    return many_to_many_join(pairs, business_states, ["business_id"]).select(
        "state", "user_id", "business_id"
    )


def get_state_edges(
    reviews: DataFrame, businesses: DataFrame, state: str | None = None
) -> DataFrame:
    """Return ``basket``, ``item`` and ``state``, with one row per review and distinct state of its business."""
    states = (
        get_business_states(businesses, state)
        .distinct()
        .withColumnRenamed("business_id", "item")
    )
    return lookup_join(to_basket_items(reviews), states, ["item"])
