"""DuckDB batch queries equivalent to the final results of the ``fetches`` streaming jobs."""

from carsift.plans.fields_sql import (
    ANCHOR,
    VISIBLE_HTML,
    regex_matches_sql,
    href_sql,
    page_records_sql,
)
from carsift.plans.shared_sql import (
    IS_DEFINITIVE_RESPONSE,
    FUEL_URL,
    IS_SPEC,
    URL_PATH,
    RATING_URL,
    RECORD_SELECT_LIST,
    SITE,
    STORED_PAGES,
    IS_SUCCESSFUL,
    latest_per_key_sql,
)

_SUCCESSFUL_FETCHES = f"SELECT DISTINCT fetch_id, url, fetched_at, html FROM page_fetches WHERE {IS_SUCCESSFUL}"
_ENGINE_BOX_PATTERN = r'(?is)<div class="[^"]*engine-box[^>]*>.*?(?:</div>|$)'


def _first_fetch_sql(url_expr: str) -> str:
    return f"""(
        SELECT first(other.fetch_id ORDER BY other.fetched_at, other.fetch_id) FROM fetches other
        WHERE other.url = {url_expr} AND epoch(other.fetched_at) - epoch(visit.fetched_at) BETWEEN 0 AND 600)"""


STREAM_PAGE_RECORDS = f"""
    WITH current_pages AS ({latest_per_key_sql(_SUCCESSFUL_FETCHES, "url", "fetched_at", "fetch_id")})
    SELECT {RECORD_SELECT_LIST}, (
        SELECT max(fetched_at) FROM current_pages page WHERE page.url IN (record.url, fuel_url, rating_url)) AS as_of
    FROM ({page_records_sql("FROM current_pages")}) record WHERE fuel_found AND rating_found"""

STREAM_VISIT_JOIN = f"""
    WITH fetches AS ({_SUCCESSFUL_FETCHES})
    SELECT fetch_id, url, fetched_at, {_first_fetch_sql(FUEL_URL)} AS fuel_fetch_id,
        {_first_fetch_sql(RATING_URL)} AS rating_fetch_id
    FROM (SELECT *, {SITE} AS site, {URL_PATH} AS path FROM fetches WHERE {IS_SPEC}) visit"""

STREAM_NEW_ENGINES = f"""
    SELECT url, first_seen, found_on FROM (
        SELECT {SITE} || href AS url, fetched_at AS first_seen, url AS found_on
        FROM (
            SELECT url, fetched_at, {href_sql("anchor")} AS href
            FROM ({_SUCCESSFUL_FETCHES}), {regex_matches_sql(VISIBLE_HTML, _ENGINE_BOX_PATTERN, "box")}, {regex_matches_sql("box", ANCHOR, "anchor")})
        WHERE href <> '')
    ANTI JOIN ({STORED_PAGES}) USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY first_seen, found_on) = 1"""

STREAM_FETCH_HEALTH = f"""
    SELECT {SITE} AS site, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
        count(*) FILTER ({IS_SUCCESSFUL}) AS successful, count(*) FILTER (status BETWEEN 300 AND 399) AS redirected,
        count(*) FILTER (status IN (404, 410)) AS gone, count(*) FILTER (NOT {IS_DEFINITIVE_RESPONSE}) AS failed,
        count(*) FILTER (epoch(logged_at) - epoch(fetched_at) > 3600) AS late
    FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY 1, 2"""
