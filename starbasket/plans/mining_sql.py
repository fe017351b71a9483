"""SQL definitions of the basket, pair, itemset, rule and network jobs."""

from starbasket.plans.sql_fragments import (
    BUSINESS_CATEGORIES,
    DAY,
    LABEL_AND_SIZE,
    NEVADA_PAIRS,
    STATE_PAIRS,
    basket_lists_sql,
    edges,
    containing_baskets_sql,
    itemsets,
    pairs,
    qualified_edges_sql,
    rank,
)

_BY_USER = edges("interactions", scope="1")
_BY_BUSINESS = edges("interactions", "business_id", "user_id", scope="2")
_BOTH_CASES = f"({_BY_USER} UNION ALL {_BY_BUSINESS})"
_N_BASKETS = f"(SELECT count(DISTINCT basket) FROM {_BY_USER})"

USER_BASKETS = basket_lists_sql(_BY_USER, "user_id")
BUSINESS_BASKETS = basket_lists_sql(_BY_BUSINESS, "business_id")
QUALIFIED_STATE_BASKETS = basket_lists_sql(
    qualified_edges_sql(edges(NEVADA_PAIRS)), "user_id"
)

BASKET_SIZES = f"""
    WITH sizes AS (SELECT scope, count(*) AS n_items FROM {_BOTH_CASES} GROUP BY scope, basket)
    SELECT scope AS basket_case, n_items, count(*) AS n_baskets,
           (SELECT count(*) FROM sizes o WHERE o.scope = s.scope AND o.n_items > s.n_items) AS n_longer
    FROM sizes s GROUP BY scope, n_items
"""

FREQUENT_ITEMS = f"""
    SELECT scope AS basket_case, item, count(*) AS support, count(*) / n_baskets AS share
    FROM (SELECT *, count(DISTINCT basket) OVER (PARTITION BY scope) AS n_baskets FROM {_BOTH_CASES})
    GROUP BY scope, item, n_baskets HAVING count(*) >= 8
"""

PRUNED_BASKETS = f"""
    WITH survivors AS (
        SELECT 1 AS level, item FROM {_BY_USER} GROUP BY item HAVING count(*) >= 8
        UNION SELECT 2, unnest([item_a, item_b]) FROM {pairs(_BY_USER)})
    SELECT level, basket AS user_id, string_agg(item, ',' ORDER BY item) AS items, count(*) AS n_items
    FROM {_BY_USER} JOIN survivors USING (item) GROUP BY level, basket
"""

_WATCH_SETS = "(SELECT set_id, list_sort(list_distinct(coalesce(business_ids, []))) AS items FROM watch_sets)"

WATCH_SET_SUPPORT = f"""
    SELECT set_id, CAST(len(items) AS INTEGER) AS size, support, support >= 8 AS is_frequent
    FROM (SELECT set_id, items, if(len(items) = 0, {_N_BASKETS}, count(basket)) AS support
          FROM {_WATCH_SETS} LEFT JOIN {containing_baskets_sql(_WATCH_SETS, _BY_USER)} USING (items) GROUP BY set_id, items)
"""

WATCH_SET_MATCHES = f"""
    SELECT set_id, basket AS user_id, count(*) - len(items) AS n_other
    FROM {_WATCH_SETS} JOIN {containing_baskets_sql(_WATCH_SETS, _BY_USER)} USING (items) JOIN {_BY_USER} USING (basket)
    GROUP BY set_id, basket, items
"""

INTERACTION_PAIRS = f"SELECT item_a, item_b, support FROM {pairs(_BY_USER)}"
BUSINESS_PAIRS = f"SELECT item_a, item_b, support FROM {pairs(edges('reviews'))}"

USER_PAIRS = f"""
    SELECT item_a AS user_a, item_b AS user_b, support
    FROM {pairs(edges("reviews", "business_id", "user_id"))}
"""

CANDIDATE_TRIPLES = f"""
    WITH frequent AS {pairs(_BY_USER)}
    SELECT ab.item_a, ab.item_b, bc.item_b AS item_c,
           least(ab.support, bc.support, ac.support) AS support_bound
    FROM frequent ab JOIN frequent bc ON bc.item_a = ab.item_b
         JOIN frequent ac ON ac.item_a = ab.item_a AND ac.item_b = bc.item_b
"""


def _pairs_for_year_sql(year: int) -> str:
    return pairs(edges(f"(FROM reviews WHERE contains(date, '{year}'))"), "1")


PAIR_YEAR_SHIFT = f"""
    SELECT item_a, item_b, coalesce(x.support, 0) AS support_2017, coalesce(y.support, 0) AS support_2018,
           CASE WHEN x.support >= 8 AND y.support >= 8 THEN 'lasting'
                WHEN y.support >= 8 THEN 'emerging' ELSE 'fading' END AS trend
    FROM {_pairs_for_year_sql(2017)} x FULL JOIN {_pairs_for_year_sql(2018)} y USING (item_a, item_b)
    WHERE x.support >= 8 OR y.support >= 8
"""

BUSINESS_SETS = f"SELECT {LABEL_AND_SIZE}, support FROM {itemsets(_BY_USER)}"
USER_SETS = f"SELECT {LABEL_AND_SIZE}, support FROM {itemsets(_BY_BUSINESS)}"

# Exact support counts for every itemset that a sampled preview can return.
REVIEWED_SETS = f"SELECT array_to_string(items, ',') AS itemset, support FROM {itemsets(edges('reviews'), '10')}"

LEVEL_STATS = f"""
    WITH frequent AS {itemsets(_BY_USER)},
         unions AS (
            SELECT list_append(x.items, y.items[-1]) AS items
            FROM frequent x JOIN frequent y ON x.items[:-2] = y.items[:-2] AND x.items[-1] < y.items[-1]),
         subsets AS (
            SELECT items, list_filter(items, lambda other: other <> gap) AS subset
            FROM (SELECT items, unnest(items) AS gap FROM unions)),
         candidates AS (
            SELECT DISTINCT [item] AS items FROM {_BY_USER}
            UNION ALL
            SELECT s.items FROM subsets s JOIN frequent f ON f.items = s.subset
            GROUP BY s.items HAVING count(*) = len(s.items))
    SELECT CAST(len(items) AS INTEGER) AS size, count(*) AS n_candidates, count(support) AS n_frequent,
           CAST(coalesce(sum(support), 0) AS BIGINT) AS total_support
    FROM candidates LEFT JOIN frequent USING (items) GROUP BY 1
"""

_CHUNK_ID = "if(user_id = '', 0, unicode(user_id[-1]) % 2)"
_CHUNKED_EDGES = f"""(
    SELECT *, count(DISTINCT basket) OVER (PARTITION BY scope) AS n_chunk,
           count(DISTINCT basket) OVER () AS n_all
    FROM {edges("interactions", scope=_CHUNK_ID)})
"""

CHUNK_CANDIDATES = f"""
    WITH passing AS (
        SELECT items, CAST(count(*) AS INTEGER) AS n_chunks
        FROM {itemsets(_CHUNKED_EDGES, "(8 * n_chunk + n_all - 1) // n_all")} GROUP BY items)
    SELECT {LABEL_AND_SIZE}, n_chunks, count(*) AS support, count(*) >= 8 AS is_frequent
    FROM passing JOIN {containing_baskets_sql("passing", _BY_USER)} USING (items) GROUP BY items, n_chunks
"""

ITEMSETS_BY_SIZE = f"""
    SELECT size, row_number() OVER (PARTITION BY size ORDER BY items) AS rank, itemset, support,
           count(*) OVER (PARTITION BY size) AS n_itemsets
    FROM (SELECT items, {LABEL_AND_SIZE}, support FROM {itemsets(qualified_edges_sql(_BY_USER), "20")})
"""

CLOSED_ITEMSETS = f"""
    WITH frequent AS {itemsets(_BY_USER)},
         compared AS (
            SELECT f.items, f.support, max(above.support) AS best_above
            FROM frequent f LEFT JOIN (SELECT *, unnest(items) AS item FROM frequent) above
              ON above.item = f.items[1] AND len(above.items) > len(f.items)
                 AND list_has_all(above.items, f.items)
            GROUP BY f.items, f.support)
    SELECT {LABEL_AND_SIZE}, support, best_above IS NULL AS is_maximal
    FROM compared WHERE best_above IS DISTINCT FROM support
"""

_RULES = f"""(
    WITH frequent AS {itemsets(_BY_USER)}
    SELECT part.items, consequent, whole.support, whole.support / part.support AS confidence,
           confidence / (single.support / {_N_BASKETS}) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
         JOIN frequent part ON part.items = list_filter(whole.items, lambda other: other <> consequent)
         JOIN frequent single ON single.items = [consequent]
    WHERE 2 * whole.support >= part.support)
"""

ASSOCIATION_RULES = f"""
    SELECT array_to_string(items, ',') AS antecedent, consequent, support, confidence, lift FROM {_RULES}
"""

RULE_RECOMMENDATIONS = f"""
    WITH rules AS {_RULES},
         offers AS (
            SELECT basket, consequent AS item, max(confidence) AS confidence
            FROM rules JOIN {containing_baskets_sql("rules", _BY_USER)} USING (items) GROUP BY basket, consequent)
    SELECT basket AS user_id, {rank("confidence DESC, item", "basket")}, item AS business_id, confidence
    FROM offers ANTI JOIN {_BY_USER} USING (basket, item) QUALIFY rank <= 10
"""

_BEFORE_2019 = edges("(FROM reviews WHERE NOT coalesce(contains(date, '2019'), false))")
_IN_2019 = edges("(FROM reviews WHERE contains(date, '2019'))")

RULE_BACKTEST = f"""
    WITH earlier AS {_BEFORE_2019},
         frequent AS {itemsets("earlier")},
         rules AS (
            SELECT part.items, item, whole.support, whole.support / part.support AS confidence
            FROM (SELECT *, unnest(items) AS item FROM frequent) whole
                 JOIN frequent part ON part.items = list_filter(whole.items, lambda other: other <> item)
            WHERE 2 * whole.support >= part.support),
         lacking AS (
            SELECT basket, item, later.scope IS NOT NULL AS followed
            FROM (FROM (SELECT DISTINCT basket FROM earlier), (SELECT DISTINCT item FROM rules)
                  EXCEPT SELECT basket, item FROM earlier) absent
                 LEFT JOIN {_IN_2019} later USING (basket, item)),
         offered AS (
            SELECT items, item, count(*) AS n, count(*) FILTER (followed) AS n_followed
            FROM rules JOIN {containing_baskets_sql("rules", "earlier")} USING (items) JOIN lacking USING (basket, item)
            GROUP BY items, item)
    SELECT array_to_string(items, ',') AS antecedent, item AS consequent, support, confidence,
           coalesce(n, 0) AS n_offered, coalesce(n_followed, 0) AS n_followed, base_rate
    FROM rules LEFT JOIN offered USING (items, item)
         LEFT JOIN (SELECT item, avg(followed::INTEGER) AS base_rate FROM lacking GROUP BY item) USING (item)
"""

# Itemsets with support 1 are numerous, so enumerate them only when a size has fewer than ten with higher support.
TOP_ITEMSETS = f"""
    WITH RECURSIVE
        held AS {_BY_USER},
        repeated(basket, items) AS (
            SELECT basket, [item] FROM held
            UNION ALL
            SELECT g.basket, list_append(g.items, e.item)
            FROM repeated g JOIN held e ON e.basket = g.basket AND e.item > g.items[-1] WHERE len(g.items) < 4
            QUALIFY count(*) OVER (PARTITION BY g.items, e.item) >= 2),
        short AS (
            SELECT coalesce(max(size), 0) AS size FROM range(2, 5) sizes(size)
            WHERE (SELECT count(DISTINCT items) FROM repeated WHERE len(items) = size) < 10),
        every_set(basket, items) AS (
            SELECT basket, [item] FROM held
            UNION ALL
            SELECT g.basket, list_append(g.items, e.item)
            FROM every_set g JOIN held e ON e.basket = g.basket AND e.item > g.items[-1]
            WHERE len(g.items) < (SELECT size FROM short)),
        counted AS (
            SELECT items, {LABEL_AND_SIZE}, count(*) AS support
            FROM (FROM repeated UNION FROM every_set) WHERE len(items) > 1 GROUP BY items)
    SELECT size, {rank("support DESC, items", "size")}, itemset, support FROM counted QUALIFY rank <= 10
"""

_EDGES_PER_K = qualified_edges_sql(
    edges("interactions, (VALUES (0), (5), (10)) choices(k)", scope="k"), k="scope"
)

SUPPORT_SWEEP = f"""
    SELECT scope AS k, min_support, CAST(len(items) AS INTEGER) AS size, n_baskets,
           count(*) AS n_itemsets, max(support) AS max_support
    FROM {itemsets(_EDGES_PER_K)}
         JOIN (SELECT scope, count(DISTINCT basket) AS n_baskets FROM {_EDGES_PER_K} GROUP BY scope) USING (scope)
         JOIN (VALUES (8), (12), (20)) choices(min_support) ON support >= min_support
    GROUP BY ALL
"""

ITEMSETS_BY_STATE = f"""
    SELECT scope AS state, {LABEL_AND_SIZE}, support
    FROM {itemsets(qualified_edges_sql(edges(STATE_PAIRS, scope="state")), "20")}
"""

CATEGORY_SETS = f"""
    SELECT array_to_string(items, ', ') AS itemset, CAST(len(items) AS INTEGER) AS size, support
    FROM {itemsets(edges(BUSINESS_CATEGORIES, "business_id", "category"))}
"""

VISIT_SEQUENCES = f"""
    WITH RECURSIVE
        visits AS (
            SELECT user_id, business_id, min({DAY}) AS day FROM reviews
            WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id),
        followed(user_id, items, day) AS (
            SELECT user_id, [business_id], day FROM visits
            UNION ALL
            SELECT f.user_id, list_append(f.items, v.business_id), v.day
            FROM followed f JOIN visits v ON v.user_id = f.user_id AND v.day > f.day
            QUALIFY count(*) OVER (PARTITION BY f.items, v.business_id) >= 8)
    SELECT array_to_string(items, ',') AS route, CAST(len(items) AS INTEGER) AS size, count(*) AS support
    FROM followed WHERE len(items) > 1 GROUP BY items
"""


def _jaccard_sql(basket_col: str, item_col: str) -> str:
    """Build SQL for the Jaccard similarity of co-occurring items with support above ten, in both directions."""
    return f"""(
        WITH kept AS (
            SELECT *, count(*) OVER (PARTITION BY item) AS n FROM {edges("reviews", basket_col, item_col)}
            QUALIFY n > 10)
        SELECT x.item, y.item AS other, count(*) AS n_shared, count(*) / (x.n + y.n - count(*)) AS similarity
        FROM kept x JOIN kept y ON x.basket = y.basket AND x.item <> y.item GROUP BY x.item, y.item, x.n, y.n)
    """


SIMILAR_BUSINESSES = f"""
    SELECT item AS business_id, {rank("similarity DESC, other", "item")}, other AS other_id,
           n_shared, similarity
    FROM {_jaccard_sql("user_id", "business_id")} QUALIFY rank <= 10
"""

SIMILAR_USERS = f"""
    SELECT item AS user_a, other AS user_b, n_shared, similarity
    FROM {_jaccard_sql("business_id", "user_id")} WHERE item < other AND similarity >= 0.5
"""

USER_GROUPS = f"""
    WITH RECURSIVE
        links AS (
            SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other
            FROM ({USER_PAIRS})),
        reach(user_id, origin) AS (
            SELECT user_id, user_id FROM links
            UNION
            SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other)
    SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
    FROM (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY user_id)
         JOIN (SELECT user_id, count(*) AS n_links FROM links GROUP BY user_id) USING (user_id)
"""

QUALIFIED_CORE = f"""
    WITH RECURSIVE peeled(basket, item, n_items, support, settled) AS (
        SELECT basket, item, CAST(11 AS BIGINT), CAST(8 AS BIGINT), false FROM {edges("reviews")}
        UNION ALL
        SELECT *, bool_and(n_items > 10 AND support >= 8) OVER ()
        FROM (SELECT basket, item, count(*) OVER (PARTITION BY basket) AS n_items,
                     count(*) OVER (PARTITION BY item) AS support
              FROM peeled p WHERE NOT p.settled AND p.n_items > 10 AND p.support >= 8))
    SELECT basket AS user_id, item AS business_id, n_items AS user_businesses, support AS business_users
    FROM peeled WHERE settled
"""
