"""Reusable fragments for the reference SQL queries.

The ``*_sql`` modules define each job's expected output, with default parameters, as plain DuckDB SQL
over views named after the tables. They favor readability over performance, and the tests compare
job results against them.
"""

WORDS = """
    list_filter(
        list_transform(string_split(text, ' '), lambda token: translate(lower(token), '()[],.!?:;', '')),
        lambda word: word <> '')
"""
NOT_A_STOPWORD = (
    "word NOT IN (SELECT unnest(string_split(line, ' ')) FROM stopword_lines)"
)
YEAR = "CAST(nullif(regexp_extract(date, '[0-9]{4}'), '') AS INTEGER)"
DAY = (
    "try_cast(nullif(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE)"
)
CATEGORY = "unnest(string_split(categories, ', ')) AS category"
BUSINESS_CATEGORIES = f"(SELECT DISTINCT business_id, {CATEGORY} FROM businesses)"
LABEL_AND_SIZE = (
    "array_to_string(items, ',') AS itemset, CAST(len(items) AS INTEGER) AS size"
)


def rank(order_by: str, partition_by: str = "NULL") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS rank"


def _json_lines_sql(table: str, *fields: str) -> str:
    def extract_field(name: str) -> str:
        json_type = f"json_type(doc, '$.{name}')"
        value = f"(doc ->> '$.{name}')"
        if name == "stars":
            return f"if({json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), CAST({value} AS DOUBLE), NULL) AS {name}"
        return f"if({json_type} = 'VARCHAR', {value}, NULL) AS {name}"

    return f"""(
        SELECT *, {", ".join(map(extract_field, fields))}
        FROM (SELECT *, if(json_valid(line), if(json_type(line) = 'OBJECT', line, NULL), NULL) AS doc
              FROM {table}))
    """


REVIEW_LINES = _json_lines_sql(
    "review_lines", "review_id", "user_id", "business_id", "stars", "date", "text"
)
BUSINESS_LINES = _json_lines_sql("business_lines", "business_id", "categories", "state")
DELIVERED_REVIEWS = f"(FROM {REVIEW_LINES} WHERE doc IS NOT NULL)"

PAIR_LINES = """(
    SELECT line_id,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN split_part(line, ',', 1) = 'user_id' THEN 'header'
                WHEN regexp_full_match(line, '[^,]+,[^,]+') THEN 'ok'
                ELSE 'malformed' END AS status,
           if(status = 'ok', split_part(line, ',', 1), NULL) AS user_id,
           if(status = 'ok', split_part(line, ',', 2), NULL) AS business_id
    FROM interaction_lines)
"""

STATE_PAIRS = """(
    SELECT state, user_id, business_id FROM reviews JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL AND state IS NOT NULL)
"""
NEVADA_PAIRS = f"(SELECT user_id, business_id FROM {STATE_PAIRS} WHERE state = 'NV')"


def ratings_sql(reviews: str = "reviews", businesses: str = "businesses") -> str:
    """Build a subquery with one row per rated review, matching business row and category in that row."""
    return f"""(
        SELECT business_id, state, stars, date, {CATEGORY}
        FROM {reviews} r JOIN {businesses} b USING (business_id) WHERE isfinite(stars))
    """


def edges(
    source_sql: str,
    basket_col: str = "user_id",
    item_col: str = "business_id",
    scope: str = "0",
) -> str:
    return f"""(
        SELECT DISTINCT {scope} AS scope, {basket_col} AS basket, {item_col} AS item FROM {source_sql}
        WHERE {basket_col} IS NOT NULL AND {item_col} IS NOT NULL)
    """


def qualified_edges_sql(edges_sql: str, k: str = "10") -> str:
    return (
        f"(FROM {edges_sql} QUALIFY count(*) OVER (PARTITION BY scope, basket) > {k})"
    )


def basket_lists_sql(edges_sql: str, basket_alias: str) -> str:
    return f"""
        SELECT basket AS {basket_alias}, string_agg(item, ',' ORDER BY item) AS items, count(*) AS n_items
        FROM {edges_sql} GROUP BY basket
    """


def pairs(edges_sql: str, support: str = "8") -> str:
    return f"""(
        WITH paired AS {edges_sql}
        SELECT x.item AS item_a, y.item AS item_b, count(*) AS support
        FROM paired x JOIN paired y ON x.basket = y.basket AND x.item < y.item
        GROUP BY x.item, y.item HAVING count(*) >= {support})
    """


def occurrences_sql(edges_sql: str, support: str = "8") -> str:
    """Build a subquery of ``scope``, ``basket`` and sorted ``items`` per frequent itemset and containing basket."""
    return f"""(
        WITH RECURSIVE
            mined AS (
                SELECT *, {support} AS need FROM {edges_sql}
                QUALIFY count(*) OVER (PARTITION BY scope, item) >= need),
            grown(scope, basket, items) AS (
                SELECT scope, basket, [item] FROM mined
                UNION ALL
                SELECT g.scope, g.basket, list_append(g.items, e.item)
                FROM grown g JOIN mined e
                  ON e.scope = g.scope AND e.basket = g.basket AND e.item > g.items[-1]
                QUALIFY count(*) OVER (PARTITION BY g.scope, g.items, e.item) >= e.need)
        FROM grown)
    """


def itemsets(edges_sql: str, support: str = "8") -> str:
    return f"(SELECT scope, items, count(*) AS support FROM {occurrences_sql(edges_sql, support)} GROUP BY ALL)"


def containing_baskets_sql(itemsets_sql: str, edges_sql: str) -> str:
    """Build a subquery of ``items`` and ``basket`` per itemset and containing basket."""
    return f"""(
        SELECT items, basket
        FROM (SELECT DISTINCT items, unnest(items) AS item FROM {itemsets_sql}) JOIN {edges_sql} USING (item)
        GROUP BY items, basket HAVING count(*) = len(items))
    """
