"""Reference SQL queries for the activity, category, key skew and word statistics."""

from starbasket.plans.sql_fragments import (
    BUSINESS_CATEGORIES,
    NOT_A_STOPWORD,
    WORDS,
    YEAR,
    edges,
    pairs,
    rank,
    ratings_sql,
)

_WORD_OCCURRENCES = f"""(
    FROM (SELECT copy, review_id, business_id, stars, unnest({WORDS}) AS word
          FROM (SELECT *, row_number() OVER () AS copy FROM reviews))
    WHERE {NOT_A_STOPWORD})
"""

YEARLY_SUMMARY = f"""
    SELECT {YEAR} AS year, count(*) AS n_reviews, count(DISTINCT [user_id]) AS n_users,
           count(DISTINCT [business_id]) AS n_businesses, avg(stars) FILTER (isfinite(stars)) AS avg_stars
    FROM reviews GROUP BY 1
"""

USER_STATS = """
    SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
           avg(stars) FILTER (isfinite(stars)) AS avg_stars
    FROM reviews GROUP BY user_id
"""

TOP_USERS_BY_YEAR = f"""
    SELECT year, {rank("count(*) DESC, user_id NULLS FIRST", "year")}, user_id, count(*) AS n_reviews
    FROM (SELECT user_id, {YEAR} AS year FROM reviews) WHERE year IS NOT NULL
    GROUP BY year, user_id QUALIFY rank <= 10
"""

CATEGORY_RATINGS = f"""
    SELECT category, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses,
           avg(stars) AS avg_stars
    FROM {ratings_sql()} GROUP BY category
"""

TOP_CATEGORIES_BY_STATE = f"""
    SELECT state, {rank("avg(stars) DESC, category", "state")}, category, count(*) AS n_ratings,
           avg(stars) AS avg_stars
    FROM {ratings_sql()} WHERE state IS NOT NULL GROUP BY state, category QUALIFY rank <= 10
"""

CATEGORY_TREND = f"""
    WITH yearly AS (
        SELECT category, {YEAR} AS year, count(*) AS n_ratings, avg(stars) AS avg_stars
        FROM {ratings_sql()} WHERE {YEAR} IS NOT NULL GROUP BY 1, 2)
    SELECT now.*, earlier.avg_stars AS prev_avg_stars
    FROM yearly now LEFT JOIN yearly earlier
      ON earlier.category = now.category AND earlier.year = now.year - 1
"""

TOP_BUSINESSES_BY_CATEGORY = f"""
    SELECT category, {rank("count(*) DESC, business_id", "category")}, business_id, count(*) AS n_reviews
    FROM reviews JOIN {BUSINESS_CATEGORIES} USING (business_id)
    GROUP BY category, business_id HAVING count(*) > 10 QUALIFY rank <= 10
"""

KEY_SKEW = """
    WITH keys AS (
            SELECT 'user_id' AS key_column, user_id AS value, count(*) AS n FROM reviews GROUP BY 2
            UNION ALL SELECT 'business_id', business_id, count(*) FROM reviews GROUP BY 2),
         classes AS (SELECT CAST(1 AS BIGINT) << exponent AS size_class FROM range(62) t(exponent))
    SELECT key_column, size_class, count(*) AS n_keys, CAST(sum(n) AS BIGINT) AS n_reviews,
           sum(n) / (SELECT count(*) FROM reviews) AS share,
           first(value ORDER BY n DESC, value NULLS FIRST) AS top_key, max(n) AS top_reviews
    FROM keys JOIN classes ON n >= size_class AND n < 2 * size_class
    GROUP BY key_column, size_class
"""

WORD_COUNTS = f"""
    SELECT word, count(*) AS n, count(DISTINCT copy) AS n_reviews FROM {_WORD_OCCURRENCES} GROUP BY word
"""

TOP_WORDS_BY_STARS = f"""
    SELECT CAST(stars AS INTEGER) AS stars, {rank("count(*) DESC, word", "stars")}, word, count(*) AS n
    FROM {_WORD_OCCURRENCES} WHERE stars IN (1, 2, 3, 4, 5) GROUP BY stars, word QUALIFY rank <= 10
"""

TOP_WORDS_BY_CATEGORY = f"""
    SELECT category, {rank("count(*) DESC, word", "category")}, word, count(*) AS n
    FROM {_WORD_OCCURRENCES} JOIN {BUSINESS_CATEGORIES} USING (business_id)
    GROUP BY category, word QUALIFY rank <= 10
"""

WORD_PAIRS = f"""
    WITH used AS {edges(_WORD_OCCURRENCES, "review_id", "word")}
    SELECT item_a AS word_a, item_b AS word_b, support FROM {pairs("(FROM used)")}
    WHERE 1000 * support >= (SELECT count(DISTINCT basket) FROM used)
"""

DISTINCT_USERS = f"""
    SELECT category, period, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest([coalesce(nullif(regexp_extract(date, '[0-9]{{4}}'), ''), 'unknown'), 'all']) AS period
          FROM reviews WHERE user_id IS NOT NULL)
         JOIN {BUSINESS_CATEGORIES} USING (business_id)
    GROUP BY category, period
"""
