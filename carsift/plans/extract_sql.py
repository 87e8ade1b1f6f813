"""DuckDB reference queries for ``extract``."""

from carsift.plans.fields_sql import PAGE_MATCHES, STORED_VALUES
from carsift.plans.links_sql import CATALOG_WALK, WITH_FRONTIERS
from carsift.plans.shared_sql import FUEL_URL, RATING_URL, RECORD_SELECT_LIST
from carsift.plans.texts_sql import (
    FUEL_COLUMNS,
    RATING_COLUMNS,
    SPEC_COLUMNS,
    joined_records_sql,
    typed_matches_sql,
)

ROUTE_RECORDS = joined_records_sql(
    f"SELECT site, brand_path, engine_path AS path FROM ({CATALOG_WALK})", STORED_VALUES
)

CATALOG_RECORDS = f"SELECT {RECORD_SELECT_LIST} FROM ({ROUTE_RECORDS})"
CATALOG_EXTRACT = CATALOG_RECORDS

EXTRACT_FAULTS = f"""{WITH_FRONTIERS},
    reached AS (FROM frontiers WHERE level = 'engine'),
    needed AS (
        SELECT site || path AS url, {list(SPEC_COLUMNS)} AS attrs FROM reached
        UNION SELECT {FUEL_URL}, {list(FUEL_COLUMNS)} FROM reached
        UNION SELECT {RATING_URL}, {list(RATING_COLUMNS)} FROM reached)
    SELECT site || path AS url, 'missing_listing' AS kind, '' AS attr, NULL::VARCHAR AS text
    FROM frontiers WHERE level <> 'engine' AND site || path NOT IN (FROM stored)
    UNION SELECT url, 'missing_detail', '', NULL FROM needed WHERE url NOT IN (FROM stored)
    UNION SELECT url, 'malformed', attr, text FROM needed JOIN ({typed_matches_sql(PAGE_MATCHES)}) USING (url)
    WHERE status = 'malformed' AND pos = wanted_pos AND list_contains(attrs, attr)"""
