"""DuckDB reference query for ``crawl_plan`` that traverses the full merged snapshot."""

from carsift.plans.links_sql import WITH_FRONTIERS
from carsift.plans.recrawl_sql import MERGED_PAGES
from carsift.plans.shared_sql import FUEL_URL, RATING_URL, SITE

RECRAWL_PLAN = f"""
    WITH merged AS ({MERGED_PAGES}),
    walked AS ({WITH_FRONTIERS.replace("site_pages", "merged")} FROM frontiers),
    needed AS (
        SELECT {SITE} AS site, {SITE} || '/dane-techniczne/' AS url FROM site_pages
        UNION SELECT site, site || path FROM walked
        UNION SELECT site, unnest([{FUEL_URL}, {RATING_URL}]) FROM walked WHERE level = 'engine'),
    seen AS (
        SELECT url, site, coalesce(stored_at, gone_at) AS last_seen,
            if(stored_at IS NOT NULL, 'stale', if(gone_at IS NOT NULL, 'gone', 'missing')) AS reason
        FROM (FROM needed WHERE site = {SITE})
        LEFT JOIN (SELECT url, fetched_at AS stored_at FROM merged WHERE html IS NOT NULL) USING (url)
        LEFT JOIN (
            SELECT url, max(fetched_at) AS gone_at FROM page_fetches WHERE status IN (404, 410) GROUP BY url
        ) USING (url))
    SELECT url, site, row_number() OVER (PARTITION BY site ORDER BY last_seen NULLS FIRST, url) AS slot,
        TIMESTAMPTZ '2024-03-31 00:00:00+00' + to_seconds(slot - 1) AS due_at, reason, last_seen
    FROM seen WHERE last_seen IS NULL OR last_seen < TIMESTAMPTZ '2024-03-17 00:00:00+00'"""
