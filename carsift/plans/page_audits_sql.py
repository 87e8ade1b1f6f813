"""DuckDB SQL equivalents of the ``page_audits`` queries."""

from carsift.plans.fields_sql import (
    FUEL_FIELD,
    FUEL_PATTERN,
    PAGE_MATCHES,
    PARAMETER_FIELD,
    PARAMETER_PATTERN,
    labelled_values_sql,
    element_text_sql,
)
from carsift.plans.shared_sql import IS_FUEL, IS_RATING, IS_SPEC, SITE, STORED_PAGES

SELECTOR_COVERAGE = f"""
    WITH expected AS (
        SELECT url, coalesce(brand, '') AS brand, unnest(CASE
            WHEN {IS_SPEC} THEN ['name', 'doors', 'seats', 'length', 'width', 'height', 'trunk', 'years', 'cc',
                'fuel', 'hp', 'vmax', 'acc', 'weight']
            WHEN {IS_FUEL} THEN ['fuel_reports_count', 'fuel_avg']
            WHEN {IS_RATING} THEN ['rating_count', 'rating'] END) AS field
        FROM ({STORED_PAGES}))
    SELECT brand, field, count(DISTINCT url) AS pages, count(*) FILTER (pos = 0) AS matched,
        count(*) FILTER (pos = 1) AS repeated, count(*) FILTER (pos = 0 AND text = '') AS empty_first,
        count(*) FILTER (pos = 0) / count(DISTINCT url) AS coverage
    FROM expected LEFT JOIN ({PAGE_MATCHES}) USING (url, field) GROUP BY brand, field"""

UNREAD_LABELS = f"""
    SELECT label, count(*) AS occurrences, count(DISTINCT url) AS pages, count(DISTINCT {SITE}) AS sites,
        min(text) AS example
    FROM ({labelled_values_sql(f"{STORED_PAGES} AND {IS_SPEC}", PARAMETER_PATTERN, PARAMETER_FIELD)})
    WHERE field IS NULL GROUP BY label"""

_FUEL_SECTIONS = f"""
    SELECT url, section_no, section AS html, {element_text_sql("regexp_extract(section, '(?s)^(.*?)</h3>', 1)")} AS heading
    FROM ({STORED_PAGES} AND {IS_FUEL}), unnest(string_split(html, '<h3>')) WITH ORDINALITY sections(section, section_no)"""

FUEL_POSITION_AUDIT = f"""
    SELECT url, count(*) FILTER (field = 'fuel_reports_count')::INTEGER AS counts,
        count(*) FILTER (field = 'fuel_avg')::INTEGER AS averages, counts <> averages AS unpaired,
        bool_or(place = 1 AND heading = 'LPG') AS lpg_first,
        bool_or(place = 2 AND heading <> 'LPG') AS second_not_lpg, max(place) > 2 AS extra
    FROM (
        SELECT *, row_number() OVER (PARTITION BY url, field ORDER BY section_no, hit_no) AS place
        FROM ({labelled_values_sql(_FUEL_SECTIONS, FUEL_PATTERN, FUEL_FIELD)}) WHERE field IS NOT NULL)
    GROUP BY url HAVING unpaired OR lpg_first OR second_not_lpg OR extra"""

REVIEW_SAMPLE = f"""
    SELECT url, brand, row_number() OVER (PARTITION BY brand ORDER BY sha256(url))::INTEGER AS place,
        count(*) OVER (PARTITION BY brand) AS brand_pages, brand_pages / least(brand_pages, 20) AS stands_for
    FROM (SELECT url, coalesce(brand, '') AS brand FROM ({STORED_PAGES} AND {IS_SPEC})) QUALIFY place <= 20"""
