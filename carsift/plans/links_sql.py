"""DuckDB SQL equivalents of the ``links`` queries, using one row per route."""

from carsift.plans.fields_sql import ANCHOR, VISIBLE_HTML, regex_matches_sql, href_sql
from carsift.plans.shared_sql import IS_SPEC, URL_PATH, SITE, STORED_PAGES

_CONTAINER = r'(?is)<div class="[^"]*(mark-list|car-selector-box-row|engine-box)[^>]*>.*?(?:</div>|$)'

PAGE_LOOKUP = f"""
    SELECT request_id, site || path AS url, page.url IS NOT NULL AS found, fetched_at, sha256(html) AS html_sha256
    FROM crawl_requests LEFT JOIN ({STORED_PAGES}) page ON page.url = site || path"""

PAGE_LINKS = f"""
    SELECT url, regexp_extract(box, '{_CONTAINER}', 1) AS container,
        (row_number() OVER (PARTITION BY url, container ORDER BY box_no, anchor_no) - 1)::INTEGER AS pos,
        {href_sql("anchor")} AS href
    FROM ({STORED_PAGES}), {regex_matches_sql(VISIBLE_HTML, _CONTAINER, "box")}, {regex_matches_sql("box", ANCHOR, "anchor")}"""

# Defines each level's frontier as a CTE named after that level.
WITH_FRONTIERS = f"""
    WITH links AS ({PAGE_LINKS}), stored AS (SELECT url FROM ({STORED_PAGES})),
    listed AS (FROM links WHERE container = 'car-selector-box-row'),
    engine_boxes AS (FROM links WHERE container = 'engine-box'),
    brand AS (
        SELECT {SITE} AS site, href AS brand_path FROM links
        WHERE container = 'mark-list' AND {URL_PATH} = '/dane-techniczne/'),
    model AS (SELECT brand.*, href AS model_path FROM brand JOIN listed ON url = site || brand_path),
    generation AS (
        SELECT model.*, coalesce(href, model_path) AS generation_path
        FROM model JOIN stored ON url = site || model_path LEFT JOIN listed USING (url)),
    version AS (
        SELECT generation.*, coalesce(href, generation_path) AS version_path
        FROM generation JOIN stored ON url = site || generation_path LEFT JOIN listed USING (url)),
    engine AS (SELECT version.*, href AS engine_path FROM version JOIN engine_boxes ON url = site || version_path),
    frontiers AS (
        SELECT site, 'brand' AS level, brand_path AS path FROM brand
        UNION ALL SELECT site, 'model', model_path FROM model
        UNION ALL SELECT site, 'generation', generation_path FROM generation
        UNION ALL SELECT site, 'version', version_path FROM version
        UNION ALL SELECT site, 'engine', engine_path FROM engine)"""

CATALOG_WALK = f"{WITH_FRONTIERS} SELECT * FROM engine"

WALK_LEVELS = f"""{WITH_FRONTIERS}
    SELECT *, CASE
        WHEN site || path NOT IN (FROM stored) THEN 'missing'
        WHEN level = 'engine' THEN 'found'
        WHEN level = 'version' THEN if(site || path IN (SELECT url FROM engine_boxes), 'expanded', 'dropped')
        WHEN site || path IN (SELECT url FROM listed) THEN 'expanded'
        WHEN level = 'brand' THEN 'dropped' ELSE 'passed' END AS outcome
    FROM (SELECT site, level, path, count(*) AS routes FROM frontiers GROUP BY ALL)"""

BROKEN_LINKS = f"""
    SELECT target, if(target IN (SELECT url FROM site_pages), 'no_body', 'absent') AS reason,
        count(*) AS links, count(DISTINCT url) AS sources, min(url) AS first_source
    FROM (SELECT url, {SITE} || href AS target FROM ({PAGE_LINKS}))
    WHERE target NOT IN (SELECT url FROM ({STORED_PAGES})) GROUP BY target"""

ORPHAN_PAGES = f"""{WITH_FRONTIERS}
    SELECT url, count(DISTINCT source) AS linking_pages, min(source) AS first_linking_page
    FROM stored LEFT JOIN (SELECT url AS source, {SITE} || href AS target FROM engine_boxes) ON url = target
    WHERE {IS_SPEC} AND url NOT IN (SELECT site || engine_path FROM engine) GROUP BY url"""

_LEVEL = f"SELECT site, path, routes FROM ({WALK_LEVELS}) WHERE level ="

BRAND_LINKS = f"{_LEVEL} 'brand'"
MODEL_LINKS = f"{_LEVEL} 'model'"
GENERATION_LINKS = f"{_LEVEL} 'generation'"
VERSION_LINKS = f"{_LEVEL} 'version'"
ENGINE_LINKS = f"{_LEVEL} 'engine'"
