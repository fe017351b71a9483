"""Check each exact job against its reference SQL query on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starbasket.plans import (
    activity,
    archive,
    audits,
    basket_store,
    baskets,
    categories,
    deliveries,
    deliveries_sql,
    extracts,
    ingest,
    itemset_reports,
    itemsets,
    layout,
    levelwise,
    mining_sql,
    network,
    pairs,
    refreshes,
    reports,
    rules,
    statistics_sql,
    upserts,
    watch_sets,
    words,
)
from starbasket.streaming import baskets as streaming_baskets
from starbasket.streaming import extracts as streaming_extracts
from starbasket.streaming import results_sql
from starbasket.streaming import reviews as streaming_reviews
from tests.compare import assert_same_rows, run_sql

REFERENCE_QUERIES = {
    reports.review_summary_report: deliveries_sql.REVIEW_SUMMARY,
    reports.top_categories_report: deliveries_sql.TOP_CATEGORIES,
    extracts.state_extract_csv: deliveries_sql.STATE_EXTRACT,
    itemset_reports.business_sets_report: deliveries_sql.DELIVERED_BUSINESS_SETS,
    itemset_reports.user_sets_report: deliveries_sql.DELIVERED_USER_SETS,
    itemset_reports.qualified_sets_report: deliveries_sql.DELIVERED_QUALIFIED_SETS,
    extracts.state_extract_to_itemsets: deliveries_sql.STATE_QUALIFIED_SETS,
    ingest.review_ingest: deliveries_sql.LOADED_REVIEW_LINES,
    ingest.business_ingest: deliveries_sql.LOADED_BUSINESS_LINES,
    ingest.interaction_ingest: deliveries_sql.LOADED_PAIR_LINES,
    audits.json_field_audit: deliveries_sql.FIELD_AUDIT,
    audits.review_integrity_audit: deliveries_sql.INTEGRITY_AUDIT,
    upserts.review_upsert: deliveries_sql.MERGED_REVIEWS,
    upserts.business_upsert: deliveries_sql.MERGED_BUSINESSES,
    refreshes.category_ratings_refresh: deliveries_sql.REFRESHED_CATEGORY_RATINGS,
    refreshes.itemsets_refresh: deliveries_sql.REFRESHED_ITEMSETS,
    extracts.all_state_extracts: deliveries_sql.STATE_MANIFEST,
    activity.yearly_review_summary: statistics_sql.YEARLY_SUMMARY,
    activity.user_review_stats: statistics_sql.USER_STATS,
    activity.top_users_by_year: statistics_sql.TOP_USERS_BY_YEAR,
    categories.category_ratings: statistics_sql.CATEGORY_RATINGS,
    categories.top_categories_by_state: statistics_sql.TOP_CATEGORIES_BY_STATE,
    categories.category_rating_trend: statistics_sql.CATEGORY_TREND,
    categories.top_businesses_by_category: statistics_sql.TOP_BUSINESSES_BY_CATEGORY,
    layout.review_key_skew: statistics_sql.KEY_SKEW,
    words.word_counts: statistics_sql.WORD_COUNTS,
    words.top_words_by_stars: statistics_sql.TOP_WORDS_BY_STARS,
    words.top_words_by_category: statistics_sql.TOP_WORDS_BY_CATEGORY,
    words.frequent_word_pairs: statistics_sql.WORD_PAIRS,
    baskets.user_baskets: mining_sql.USER_BASKETS,
    baskets.business_baskets: mining_sql.BUSINESS_BASKETS,
    baskets.qualified_state_baskets: mining_sql.QUALIFIED_STATE_BASKETS,
    baskets.basket_size_distribution: mining_sql.BASKET_SIZES,
    baskets.frequent_items: mining_sql.FREQUENT_ITEMS,
    baskets.pruned_baskets: mining_sql.PRUNED_BASKETS,
    watch_sets.watch_set_support: mining_sql.WATCH_SET_SUPPORT,
    watch_sets.watch_set_matches: mining_sql.WATCH_SET_MATCHES,
    pairs.frequent_business_pairs: mining_sql.BUSINESS_PAIRS,
    pairs.frequent_user_pairs: mining_sql.USER_PAIRS,
    pairs.candidate_triples: mining_sql.CANDIDATE_TRIPLES,
    levelwise.levelwise_itemsets: mining_sql.LEVEL_STATS,
    itemsets.chunk_candidates: mining_sql.CHUNK_CANDIDATES,
    itemsets.itemsets_by_size: mining_sql.ITEMSETS_BY_SIZE,
    itemsets.closed_itemsets: mining_sql.CLOSED_ITEMSETS,
    rules.association_rules: mining_sql.ASSOCIATION_RULES,
    rules.rule_recommendations: mining_sql.RULE_RECOMMENDATIONS,
    itemsets.top_itemsets: mining_sql.TOP_ITEMSETS,
    itemsets.support_sweep: mining_sql.SUPPORT_SWEEP,
    itemsets.itemsets_by_state: mining_sql.ITEMSETS_BY_STATE,
    itemsets.frequent_category_sets: mining_sql.CATEGORY_SETS,
    pairs.pair_year_shift: mining_sql.PAIR_YEAR_SHIFT,
    network.similar_businesses: mining_sql.SIMILAR_BUSINESSES,
    network.user_groups: mining_sql.USER_GROUPS,
    network.qualified_core: mining_sql.QUALIFIED_CORE,
    itemsets.frequent_visit_sequences: mining_sql.VISIT_SEQUENCES,
    network.similar_users: mining_sql.SIMILAR_USERS,
    deliveries.delivery_to_reports: deliveries_sql.MERGED_FIGURES,
    deliveries.state_extract_refresh: deliveries_sql.REFRESHED_EXTRACT,
    itemset_reports.two_pass_mining_audit: deliveries_sql.CHUNK_STATS,
    rules.rule_backtest: mining_sql.RULE_BACKTEST,
    basket_store.basket_store_history: deliveries_sql.BASKET_ADDITIONS,
    deliveries.itemset_report_check: deliveries_sql.CHECKED_REPORT,
    archive.review_archive: deliveries_sql.ARCHIVED_REVIEWS,
    itemsets.frequent_business_sets: mining_sql.BUSINESS_SETS,
    itemsets.frequent_user_sets: mining_sql.USER_SETS,
    streaming_reviews.stream_review_summary: results_sql.REVIEW_SUMMARY,
    streaming_reviews.stream_popular_businesses: results_sql.POPULAR_BUSINESSES,
    streaming_reviews.stream_category_ratings: results_sql.CATEGORY_MEANS,
    streaming_reviews.stream_top_words: results_sql.TOP_WORDS,
    streaming_extracts.stream_state_extract: results_sql.STATE_EXTRACT,
    streaming_reviews.stream_monthly_reviews: results_sql.MONTHLY_REVIEWS,
    streaming_baskets.stream_qualified_baskets: results_sql.QUALIFIED_BASKETS,
    streaming_baskets.stream_frequent_pairs: results_sql.FREQUENT_PAIRS,
}

# Jobs that switch join or aggregation strategy on large tables. The operators are tested separately.
JOBS_WITH_LARGE_TABLE_PATHS = [
    extracts.state_extract_csv,
    extracts.all_state_extracts,
    basket_store.basket_store_history,
    upserts.review_upsert,
    upserts.business_upsert,
    categories.category_rating_trend,
    words.top_words_by_category,
    words.frequent_word_pairs,
    baskets.business_baskets,
    watch_sets.watch_set_support,
    watch_sets.watch_set_matches,
    pairs.pair_year_shift,
    rules.association_rules,
    streaming_extracts.stream_state_extract,
]

CASES = [
    (job, dataset, "spark")
    for dataset in ("sample_dir", "awkward_dir", "empty_dir")
    for job in REFERENCE_QUERIES
]
CASES += [(job, "awkward_dir", "strained") for job in JOBS_WITH_LARGE_TABLE_PATHS]


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Query planning dominates small jobs, so they run concurrently."""

    def run_job(job, session, data_dir):
        return job(session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, dataset, session): pool.submit(
            run_job, job, *map(request.getfixturevalue, (session, dataset))
        )
        for job, dataset, session in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: "-".join([case[0].__name__, *case[1:]])
)
def test_job_matches_reference_query(case, results, request):
    job, dataset, _ = case
    expected = run_sql(REFERENCE_QUERIES[job], request.getfixturevalue(dataset))
    assert (
        expected.num_rows or dataset == "empty_dir"
    ), "the tables give this job nothing to find"
    assert_same_rows(results[case].result(), expected)
