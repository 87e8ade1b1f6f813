"""DuckDB SQL equivalent of ``twin_groups``, computed as the transitive closure of duplicate pairs."""

from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.shared_sql import BRAND, URL_PATH

TWIN_GROUPS = f"""
    WITH RECURSIVE engines AS ({DEDUPLICATED_ENGINES}),
    traits AS (
        SELECT url, {URL_PATH} AS trait FROM engines WHERE {URL_PATH} <> ''
        UNION ALL SELECT url, [length, width, height, cc, hp, weight]::VARCHAR FROM engines
        WHERE length > 0 AND width > 0 AND height > 0 AND cc > 0 AND hp > 0 AND weight > 0),
    connected(url, other) AS (
        SELECT url, url FROM engines
        UNION SELECT connected.url, b.url FROM connected JOIN traits a ON a.url = other JOIN traits b USING (trait))
    SELECT url, group_url, count(*) OVER (PARTITION BY group_url) AS group_size,
        count(DISTINCT {BRAND}) OVER (PARTITION BY group_url) AS group_brands
    FROM (SELECT url, min(other) AS group_url FROM connected GROUP BY url)"""
