"""DuckDB reference queries for the corpus jobs expressible in SQL. Tests compare job output against them."""

PAGE_CAPTURES = """
    WITH measured AS (
            SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
                   nullif(replace(replace(url, chr(13), '%0D'), chr(10), '%0A'), '') AS url
            FROM pages),
         grouped AS (
            SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
                   payload_bytes >= 100 AND original IS DISTINCT FROM page_id AS is_revisit
            FROM measured)
    SELECT page_id, payload_bytes, sha256(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to, url
    FROM grouped
"""

URL_VERDICTS = """
    WITH rules(domain, prefix, verdict) AS (
            VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                   ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
         parsed AS (
            SELECT row_number() OVER () AS row, page_id,
                   translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                   coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
            FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY row ORDER BY length(rule) DESC) = 1
"""
