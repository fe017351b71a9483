"""SQL definitions of the reports, extracts, loads, audits, merges and refreshes."""

from starbasket.plans.sql_fragments import (
    BUSINESS_LINES,
    DELIVERED_REVIEWS,
    LABEL_AND_SIZE,
    NEVADA_PAIRS,
    NOT_A_STOPWORD,
    PAIR_LINES,
    REVIEW_LINES,
    STATE_PAIRS,
    WORDS,
    YEAR,
    edges,
    containing_baskets_sql,
    itemsets,
    qualified_edges_sql,
    rank,
    ratings_sql,
)


def user_summary_sql(reviews: str) -> str:
    return f"""
        WITH counted AS (FROM {reviews}),
             users AS (SELECT user_id, count(*) AS n FROM counted GROUP BY user_id)
        SELECT 'A' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS label, count(*) AS n FROM counted
        UNION ALL SELECT 'B', 1, NULL, count(*) FROM counted WHERE contains(date, '2018')
        UNION ALL SELECT 'C', 1, NULL, count(*) FROM users
        UNION ALL (SELECT 'D', {rank("n DESC, user_id NULLS FIRST")}, user_id, n
                   FROM users QUALIFY rank <= 10)
    """


REVIEW_SUMMARY = f"""
    {user_summary_sql(DELIVERED_REVIEWS)}
    UNION ALL (SELECT 'E', {rank("count(*) DESC, word")}, word, count(*)
               FROM (SELECT unnest({WORDS}) AS word FROM counted)
               WHERE {NOT_A_STOPWORD} GROUP BY word QUALIFY rank <= 10)
"""

TOP_CATEGORIES = f"""
    SELECT {rank("avg(stars) DESC, category")}, category, count(*) AS n_ratings, avg(stars) AS avg_stars
    FROM {ratings_sql(REVIEW_LINES, BUSINESS_LINES)} GROUP BY category QUALIFY rank <= 10
"""

POPULAR_BUSINESSES = f"""
    SELECT business_id, count(*) AS n_reviews FROM {DELIVERED_REVIEWS}
    GROUP BY business_id HAVING count(*) > 10
"""

STATE_EXTRACT = f"""
    SELECT user_id, business_id FROM {REVIEW_LINES} r JOIN {BUSINESS_LINES} b USING (business_id)
    WHERE user_id IS NOT NULL AND state = 'NV'
"""

STATE_MANIFEST = f"""
    SELECT state, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT business_id) AS n_businesses,
           count(DISTINCT user_id) FILTER (n_items > 10) AS n_qualified
    FROM (SELECT *, count(DISTINCT business_id) OVER (PARTITION BY state, user_id) AS n_items
          FROM {STATE_PAIRS})
    GROUP BY state
"""

DELIVERED_BUSINESS_SETS = (
    f"SELECT {LABEL_AND_SIZE}, support FROM {itemsets(edges(PAIR_LINES))}"
)

DELIVERED_USER_SETS = f"""
    SELECT {LABEL_AND_SIZE}, support FROM {itemsets(edges(PAIR_LINES, "business_id", "user_id"))}
"""

DELIVERED_QUALIFIED_SETS = f"""
    SELECT {LABEL_AND_SIZE}, support FROM {itemsets(qualified_edges_sql(edges(PAIR_LINES)), "20")}
"""

STATE_QUALIFIED_SETS = f"""
    SELECT {LABEL_AND_SIZE}, support FROM {itemsets(qualified_edges_sql(edges(NEVADA_PAIRS)), "20")}
"""

LOADED_REVIEW_LINES = f"""
    SELECT line_id,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN user_id IS NULL OR business_id IS NULL OR stars IS NULL OR date IS NULL
                     OR text IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status,
           review_id, user_id, business_id, stars, date, text
    FROM {REVIEW_LINES}
"""

LOADED_BUSINESS_LINES = f"""
    SELECT line_id,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN business_id IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status,
           business_id, categories, state
    FROM {BUSINESS_LINES}
"""

LOADED_PAIR_LINES = f"SELECT line_id, status, user_id, business_id FROM {PAIR_LINES}"

FIELD_AUDIT = f"""
    WITH expected AS (
            SELECT 'review_lines' AS source, file_name, doc,
                   unnest(['user_id', 'business_id', 'stars', 'date', 'text']) AS field
            FROM {REVIEW_LINES}
            UNION ALL
            SELECT 'business_lines', file_name, doc, unnest(['business_id', 'categories', 'state'])
            FROM {BUSINESS_LINES}),
         found AS (
            SELECT *, json_type(doc, '$.' || field) AS kind,
                   if(field = 'stars', kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), kind = 'VARCHAR') AS good
            FROM expected)
    SELECT source, file_name, field, count(*) AS n_lines,
           count(*) FILTER (doc IS NULL) AS n_unreadable,
           count(*) FILTER (doc IS NOT NULL AND kind IS NULL) AS n_absent,
           count(*) FILTER (kind = 'NULL') AS n_null,
           count(*) FILTER (kind <> 'NULL' AND NOT good) AS n_wrong_type,
           count(*) FILTER (good) AS n_good
    FROM found GROUP BY source, file_name, field
"""

INTEGRITY_AUDIT = f"""
    SELECT 'all' AS check_name, count(*) AS n_rows FROM reviews
    UNION ALL SELECT 'repeated', count(*) - count(DISTINCT review_id) FROM reviews
    UNION ALL SELECT 'null_user', count(*) FROM reviews WHERE user_id IS NULL
    UNION ALL SELECT 'null_business', count(*) FROM reviews WHERE business_id IS NULL
    UNION ALL SELECT 'unknown_business', count(business_id) FROM reviews
              WHERE business_id NOT IN (SELECT business_id FROM businesses)
    UNION ALL SELECT 'repeated_business', count(*) FROM reviews
              WHERE business_id IN (SELECT business_id FROM businesses GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'no_categories', count(*) FROM reviews WHERE business_id IN (
              SELECT business_id FROM businesses GROUP BY 1 HAVING count(categories) = 0)
    UNION ALL SELECT 'bad_stars', count(*) FROM reviews
              WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5
    UNION ALL SELECT 'no_year', count(*) FROM reviews WHERE {YEAR} IS NULL
    UNION ALL SELECT 'null_text', count(*) FROM reviews WHERE text IS NULL
"""

MERGED_REVIEWS = f"""
    WITH delivered AS (
            SELECT review_id, user_id, business_id, stars, date, text FROM {REVIEW_LINES}
            WHERE review_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)),
         changed AS (FROM delivered EXCEPT FROM reviews)
    SELECT *, if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS action FROM changed
    UNION ALL
    SELECT DISTINCT *, 'unchanged' FROM reviews WHERE review_id NOT IN (SELECT review_id FROM changed)
"""

MERGED_BUSINESSES = f"""
    WITH delivered AS (
            SELECT business_id, categories, state FROM {BUSINESS_LINES}
            WHERE business_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)),
         outdated AS (FROM businesses EXCEPT FROM delivered)
    SELECT *, CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'inserted'
                   WHEN business_id IN (SELECT business_id FROM outdated) THEN 'updated'
                   ELSE 'unchanged' END AS action
    FROM delivered
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM businesses WHERE business_id NOT IN (SELECT business_id FROM delivered)
"""

REFRESHED_CATEGORY_RATINGS = f"""
    SELECT category,
           count(*) FILTER (is_old) AS n_before, avg(stars) FILTER (is_old) AS avg_before,
           count(*) FILTER (NOT is_old) AS n_after, avg(stars) FILTER (NOT is_old) AS avg_after
    FROM (SELECT *, true AS is_old FROM {ratings_sql("(SELECT DISTINCT * FROM reviews)")}
          UNION ALL SELECT *, false FROM {ratings_sql(f"({MERGED_REVIEWS})")})
    GROUP BY category
"""

_MERGED_PAIRS = (
    f"(FROM interactions UNION ALL SELECT user_id, business_id FROM {PAIR_LINES})"
)

REFRESHED_ITEMSETS = f"""
    WITH merged AS {itemsets(edges(_MERGED_PAIRS))}
    SELECT {LABEL_AND_SIZE}, support, count(basket) AS old_support, count(basket) < 8 AS is_new
    FROM merged LEFT JOIN {containing_baskets_sql("merged", edges("interactions"))} USING (items)
    GROUP BY items, support
"""


def _nevada_pairs_sql(reviews_sql: str, businesses_sql: str) -> str:
    return f"""(
        SELECT user_id, business_id FROM ({reviews_sql}) r JOIN ({businesses_sql}) b USING (business_id)
        WHERE user_id IS NOT NULL AND state = 'NV')
    """


REFRESHED_EXTRACT = f"""
    SELECT user_id, business_id, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
    FROM (SELECT *, true AS is_old
          FROM {_nevada_pairs_sql("SELECT DISTINCT * FROM reviews", "SELECT DISTINCT * FROM businesses")}
          UNION ALL SELECT *, false FROM {_nevada_pairs_sql(MERGED_REVIEWS, MERGED_BUSINESSES)})
    GROUP BY user_id, business_id
"""

MERGED_FIGURES = f"""
    WITH merged AS ({MERGED_REVIEWS}), listing AS ({MERGED_BUSINESSES})
    SELECT 'summary' AS section, 'reviews' AS label, CAST(count(*) AS DOUBLE) AS value FROM merged
    UNION ALL SELECT 'summary', 'in_year', count(*) FROM merged WHERE contains(date, '2018')
    UNION ALL SELECT 'summary', 'users', count(*) FROM (SELECT DISTINCT user_id FROM merged)
    UNION ALL SELECT 'popular', business_id, count(*) FROM merged GROUP BY business_id HAVING count(*) > 10
    UNION ALL SELECT 'category', category, avg(stars) FROM {ratings_sql("merged", "listing")} GROUP BY category
    UNION ALL SELECT 'itemset', array_to_string(items, ','), support
              FROM {itemsets(qualified_edges_sql(edges(_nevada_pairs_sql("FROM merged", "FROM listing"))), "20")}
"""


def _chunk_stats_sql(case: int, basket_col: str, item_col: str) -> str:
    chunked_edges = edges(
        PAIR_LINES, basket_col, item_col, scope=f"unicode({basket_col}[-1]) % 2"
    )
    return f"""(
        WITH chunked AS (
                SELECT *, count(DISTINCT basket) OVER (PARTITION BY scope) AS n_baskets,
                       count(DISTINCT basket) OVER () AS n_all
                FROM {chunked_edges}),
             passing AS (
                SELECT scope, items, count(*) OVER (PARTITION BY items) AS n_chunks
                FROM {itemsets("chunked", "(8 * n_baskets + n_all - 1) // n_all")}),
             counted AS (SELECT items, count(*) AS support FROM {containing_baskets_sql("passing", "chunked")} GROUP BY items)
        SELECT {case} AS basket_case, CAST(scope AS INTEGER) AS chunk, CAST(len(items) AS INTEGER) AS size,
               n_baskets, count(*) AS n_candidates, count(*) FILTER (n_chunks = 1) AS n_exclusive,
               count(*) FILTER (support >= 8) AS n_frequent, CAST(sum(support) AS BIGINT) AS total_support
        FROM passing JOIN counted USING (items) JOIN (SELECT DISTINCT scope, n_baskets FROM chunked) USING (scope)
        GROUP BY ALL)
    """


CHUNK_STATS = f"""
    {_chunk_stats_sql(1, "user_id", "business_id")} UNION ALL {_chunk_stats_sql(2, "business_id", "user_id")}
"""

BASKET_ADDITIONS = f"""
    WITH files AS (
            SELECT file_name, row_number() OVER (ORDER BY min(line_id)) AS version
            FROM interaction_lines GROUP BY file_name),
         firsts AS (
            SELECT user_id, business_id, CAST(min(version) AS INTEGER) AS version
            FROM (SELECT *, 0 AS version FROM interactions
                  UNION ALL
                  SELECT user_id, business_id, version
                  FROM {PAIR_LINES} JOIN interaction_lines USING (line_id) JOIN files USING (file_name))
            WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id)
    SELECT version, user_id, string_agg(business_id, ',' ORDER BY business_id) AS added, count(*) AS n_added,
           CAST(sum(count(*)) OVER (PARTITION BY user_id ORDER BY version) AS BIGINT) AS n_items
    FROM firsts GROUP BY version, user_id
"""

_PRE_MERGE_PAIRS = _nevada_pairs_sql(
    "SELECT DISTINCT * FROM reviews", "SELECT DISTINCT * FROM businesses"
)

CHECKED_REPORT = f"""
    WITH listed AS MATERIALIZED (SELECT items FROM {itemsets(qualified_edges_sql(edges(_PRE_MERGE_PAIRS)), "20")}),
         later AS MATERIALIZED {qualified_edges_sql(edges(_nevada_pairs_sql(MERGED_REVIEWS, MERGED_BUSINESSES)))},
         unlisted AS MATERIALIZED (SELECT items, support FROM {itemsets("later", "20")} ANTI JOIN listed USING (items)),
         subsets AS (
            SELECT items AS whole, list_filter(items, lambda item: item <> gap) AS items
            FROM (SELECT items, unnest(items) AS gap FROM unlisted WHERE len(items) > 1))
    SELECT {LABEL_AND_SIZE}, count(basket) AS support, if(count(basket) >= 20, 'confirmed', 'lapsed') AS status
    FROM listed LEFT JOIN {containing_baskets_sql("listed", "later")} USING (items) GROUP BY items
    UNION ALL
    SELECT {LABEL_AND_SIZE}, support, 'missed'
    FROM unlisted ANTI JOIN (SELECT whole FROM subsets ANTI JOIN listed USING (items)) ON items = whole
"""

ARCHIVED_REVIEWS = """
    WITH shaped AS (SELECT DISTINCT review_id, date, regexp_replace(date, '[0-9]', '9', 'g') AS shape FROM reviews),
         dated AS (
            SELECT *, try_cast(CASE
                WHEN shape = '9999-99-99' THEN date
                WHEN shape = '99/99/9999' THEN date[7:10] || '-' || date[1:2] || '-' || date[4:5]
                WHEN shape IN ('9999-99-99 99:99:99', '9999-99-99T99:99:99Z')
                     AND date[12:13] < '24' AND date[15:16] < '60' AND date[18:19] < '60' THEN date[1:10]
                END AS DATE) AS written,
                if(written >= DATE '0001-01-01', written, NULL) AS review_day
            FROM shaped)
    SELECT review_id,
           CASE WHEN review_day IS NOT NULL THEN 'ok' WHEN date <> '' THEN 'unreadable' ELSE 'missing' END AS status,
           review_day, CAST(year(review_day) AS INTEGER) AS year, coalesce(year(review_day) = 2018, false) AS in_range
    FROM dated
"""
