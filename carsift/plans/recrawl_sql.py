"""DuckDB reference SQL for ``recrawl``. The refresh is computed as the diff of two full extractions."""

from carsift.plans.fields_sql import page_records_sql
from carsift.plans.shared_sql import (
    IS_DEFINITIVE_RESPONSE,
    RECORD_SELECT_LIST,
    STORED_PAGES,
    IS_SUCCESSFUL,
    latest_per_key_sql,
)

_LATEST_DEFINITIVE_FETCHES = latest_per_key_sql(
    f"FROM page_fetches WHERE {IS_SUCCESSFUL} OR status IN (404, 410)",
    "url",
    "fetched_at",
    "fetch_id",
)

MERGED_PAGES = f"""
    WITH applied AS (
        SELECT f.*, if(p.url IS NULL, 'inserted', 'replaced') AS action
        FROM ({_LATEST_DEFINITIVE_FETCHES}) f LEFT JOIN site_pages p ON p.url = f.url
        WHERE p.url IS NULL OR p.fetched_at < f.fetched_at)
    SELECT url, fetched_at, html, action FROM applied WHERE status = 200
    UNION ALL SELECT url, fetched_at, html, 'kept' FROM site_pages ANTI JOIN applied USING (url)"""

SNAPSHOT_MERGE = (
    f"SELECT url, fetched_at, sha256(html) AS html_sha256, action FROM ({MERGED_PAGES})"
)

RECORDS_REFRESH = f"""
    WITH earlier AS (SELECT {RECORD_SELECT_LIST} FROM ({page_records_sql(STORED_PAGES)})),
    later AS (SELECT {RECORD_SELECT_LIST} FROM ({page_records_sql(f"FROM ({MERGED_PAGES}) WHERE html IS NOT NULL")}))
    SELECT *, if(url IN (SELECT url FROM earlier), 'changed', 'added') AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM earlier ANTI JOIN later USING (url)"""

FETCH_RETRY_LIST = f"""
    SELECT url, count(*) AS failures, min(fetched_at) AS failing_since,
        first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status,
        bool_or(succeeded) OR url IN (SELECT url FROM ({STORED_PAGES})) AS has_copy
    FROM (
        SELECT *, bool_or({IS_SUCCESSFUL}) OVER (PARTITION BY url) AS succeeded
        FROM (SELECT DISTINCT * FROM page_fetches)
        QUALIFY NOT bool_or({IS_DEFINITIVE_RESPONSE}) OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC))
    GROUP BY url"""

PAGE_CHANGE_RATES = f"""
    SELECT url, count(*) AS observations, count(*) FILTER (changed) AS changes, count(DISTINCT html) AS versions,
        max(fetched_at) FILTER (changed) AS last_changed_at
    FROM (
        SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id NULLS FIRST) AS changed
        FROM (
            SELECT url, fetched_at, fetch_id, html FROM page_fetches WHERE {IS_SUCCESSFUL}
            UNION SELECT url, fetched_at, NULL, html FROM ({STORED_PAGES})))
    GROUP BY url HAVING count(fetch_id) > 0"""
