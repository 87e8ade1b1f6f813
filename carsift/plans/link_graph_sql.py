"""DuckDB reference queries for the exact results of ``link_graph``, using recursive CTEs."""

from carsift.plans.links_sql import PAGE_LINKS
from carsift.plans.shared_sql import (
    IS_DEFINITIVE_RESPONSE,
    URL_PATH,
    SITE,
    STORED_PAGES,
    latest_per_key_sql,
)

LINK_DEPTHS = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT url AS source, {SITE} || href AS target FROM ({PAGE_LINKS})
        WHERE target IN (SELECT url FROM ({STORED_PAGES}))),
    reached(url, depth, parent_url) USING KEY (url) AS (
        SELECT url, 0, NULL::VARCHAR FROM ({STORED_PAGES}) WHERE {URL_PATH} = '/dane-techniczne/'
        UNION ALL
        SELECT target, min(depth) + 1, min(source) FROM reached JOIN edges ON url = source
        WHERE target NOT IN (SELECT url FROM recurring.reached) GROUP BY target)
    SELECT * FROM reached"""

REDIRECT_TARGETS = f"""
    WITH RECURSIVE moves AS (
        SELECT url, redirect_to FROM ({latest_per_key_sql(f"FROM page_fetches WHERE {IS_DEFINITIVE_RESPONSE}", "url", "fetched_at", "fetch_id")})
        WHERE status BETWEEN 300 AND 399 AND redirect_to IS NOT NULL),
    chains(url, reached, visited) AS (
        SELECT url, redirect_to, [url] FROM moves
        UNION ALL
        SELECT chains.url, redirect_to, list_append(visited, reached) FROM chains JOIN moves ON reached = moves.url
        WHERE NOT list_contains(visited, reached))
    SELECT url, if(reached IS NULL, 'loop', 'resolved') AS outcome, reached AS final_url, len(visited)::INTEGER AS hops
    FROM moves LEFT JOIN (FROM chains WHERE reached NOT IN (SELECT url FROM moves)) USING (url)"""
