"""SQL definitions of the streaming jobs' expected results once all input files are processed."""

from starbasket.plans import deliveries_sql, mining_sql
from starbasket.plans.sql_fragments import (
    DAY,
    NEVADA_PAIRS,
    basket_lists_sql,
    edges,
    qualified_edges_sql,
    rank,
)
from starbasket.plans.statistics_sql import CATEGORY_RATINGS, WORD_COUNTS

REVIEW_SUMMARY = deliveries_sql.user_summary_sql("reviews")
POPULAR_BUSINESSES = deliveries_sql.POPULAR_BUSINESSES
CATEGORY_MEANS = f"SELECT category, n_ratings, avg_stars FROM ({CATEGORY_RATINGS})"
TOP_WORDS = (
    f"SELECT {rank('n DESC, word')}, word, n FROM ({WORD_COUNTS}) QUALIFY rank <= 10"
)
STATE_EXTRACT = f"SELECT user_id, business_id FROM {NEVADA_PAIRS}"
QUALIFIED_BASKETS = basket_lists_sql(
    qualified_edges_sql(edges("interactions")), "user_id"
)
FREQUENT_PAIRS = mining_sql.INTERACTION_PAIRS

MONTHLY_REVIEWS = f"""
    SELECT business_id, if({DAY} IS NULL, NULL, date[1:7]) AS month, count(*) AS n_reviews,
           avg(stars) FILTER (isfinite(stars)) AS avg_stars
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1, 2
"""
