"""DuckDB reference queries for ``fields``.

SQL has no HTML parser, so these queries use regular expressions. This works for the catalogs'
markup and is independent of the library's HTML parser; other markup is tested separately.
"""

from html import unescape

from carsift.plans.shared_sql import (
    FUEL_URL,
    IS_FUEL,
    IS_RATING,
    IS_SPEC,
    RATING_URL,
    RECORD_SELECT_LIST,
    STORED_PAGES,
    tidy,
)
from carsift.plans.texts_sql import (
    FUEL_COLUMNS,
    RATING_COLUMNS,
    SPEC_COLUMNS,
    joined_records_sql,
    page_values_sql,
    spec_pages_sql,
)

# HTML entities that appear in the catalogs.
_HTML_ENTITIES = (
    *(f"&#{ord(letter)};" for letter in "ąćęłńóśźżŚ"),
    "&nbsp;",
    "&lt;",
    "&gt;",
    "&quot;",
    "&amp;",
)

VISIBLE_HTML = "regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g')"
ANCHOR = r"(?i)<a\b[^>]*>"

# Matches a label div followed by its value. Capture groups: (label, separator, value).
PARAMETER_PATTERN = (
    r"(?is)<div>((?:[^<]|</?(?:b|span)\b[^>]*>)*)</div><div>"
    r'(<span class="dt-param-edit"></span>)?\s*<span[^>]*dt-param-value(?:[^->][^>]*)?>(.*?)(?:</span>|$)'
)
PARAMETER_FIELD = """CASE
    WHEN label = 'Typ silnika' THEN 'fuel' WHEN between_them = '' THEN NULL
    WHEN label ILIKE '%Liczba drzwi%' THEN 'doors' WHEN label ILIKE '%Liczba miejsc%' THEN 'seats'
    WHEN label = 'Długość' THEN 'length' WHEN label = 'Szerokość' THEN 'width' WHEN label = 'Wysokość' THEN 'height'
    WHEN label ILIKE '%Minimalna pojemność bagażnika%' THEN 'trunk' WHEN label = 'Produkowany' THEN 'years'
    WHEN label = 'Pojemność skokowa' THEN 'cc' WHEN label = 'Moc silnika' THEN 'hp'
    WHEN label = 'Prędkość maksymalna' THEN 'vmax' WHEN label = 'Przyspieszenie (od 0 do 100km/h)' THEN 'acc'
    WHEN label ILIKE '%Minimalna masa własna pojazdu%' THEN 'weight' END"""
FUEL_PATTERN = r'(?is)<div>([^<]*)</div>(<div class="sateh-right">)<div class="satehr-small">(.*?)(?:</div>|$)'
FUEL_FIELD = """CASE WHEN label ILIKE '%Liczba raportów:%' THEN 'fuel_reports_count'
    WHEN label ILIKE '%Średnia z powyższych%' THEN 'fuel_avg' END"""

_BADGE_PATTERN = r'(?is)<div>([^<]*)</div>(<span>)<div class="badge">(.*?)</div>'
_LAYOUTS = {
    PARAMETER_PATTERN: PARAMETER_FIELD,
    FUEL_PATTERN: FUEL_FIELD,
    _BADGE_PATTERN: "if(label ILIKE '%Średnia ocena%', 'rating', NULL)",
    r'(?is)()(<h1 class="site-title">)(.*?)</h1>': "'name'",
    r"(?is)()(<h2>)(.*?)</h2>": "if(text ILIKE '%ocen tego auta%', 'rating_count', NULL)",
}


def decode_entities_sql(text_expr: str) -> str:
    """Build SQL that decodes HTML entities, including those without a trailing semicolon."""
    for entity in _HTML_ENTITIES:
        text_expr = (
            f"regexp_replace({text_expr}, '{entity}?', '{unescape(entity)}', 'g')"
        )
    return text_expr


def element_text_sql(inner_html: str) -> str:
    """Build SQL that extracts an element's text from its inner HTML."""
    return tidy(
        decode_entities_sql(
            f"regexp_replace(regexp_replace({inner_html}, '(?i)<br>', ' ', 'g'), '<[^>]*>', '', 'g')"
        )
    )


def href_sql(anchor: str) -> str:
    """Build SQL that extracts the href from an anchor's start tag, or '' if it has none."""
    return decode_entities_sql(
        f"""regexp_extract({anchor}, '(?i)href=(?:"([^"]*)"|''([^'']*)'')', 0)[7:-2]"""
    )


def regex_matches_sql(text_expr: str, pattern: str, alias: str) -> str:
    """Build a lateral table of regex matches, with columns ``<alias>`` and ``<alias>_no`` (1-based)."""
    return f"unnest(regexp_extract_all({text_expr}, '{pattern}')) WITH ORDINALITY {alias}_table({alias}, {alias}_no)"


def labelled_values_sql(pages_query: str, pattern: str, field_expr: str) -> str:
    """Build a query for the values in one HTML layout, each with its label and mapped field, if any."""
    direct_text = f"regexp_replace(regexp_extract(hit, '{pattern}', 1), '<[^>]*>[^<]*</[^>]*>', '', 'g')"
    return f"""
        SELECT *, {field_expr} AS field FROM (
            SELECT * EXCLUDE (html, hit), {element_text_sql(direct_text)} AS label,
                regexp_extract(hit, '{pattern}', 2) AS between_them,
                {element_text_sql(f"regexp_extract(hit, '{pattern}', 3)")} AS text
            FROM ({pages_query}), {regex_matches_sql(VISIBLE_HTML, pattern, "hit")})"""


def field_matches_sql(pages_query: str) -> str:
    """Build a query for all field matches in the pages returned by ``pages_query``."""
    union_query = " UNION ALL ".join(
        labelled_values_sql(pages_query, pattern, field_expr)
        for pattern, field_expr in _LAYOUTS.items()
    )
    return f"""
        SELECT url, field, (row_number() OVER (PARTITION BY url, field ORDER BY hit_no) - 1)::INTEGER AS pos, text
        FROM ({union_query}) WHERE field IS NOT NULL"""


def page_records_sql(pages_query: str) -> str:
    """Build a query that returns one record per spec page. Every input page must have HTML."""
    records_query = joined_records_sql(
        spec_pages_sql("FROM shown"),
        page_values_sql(field_matches_sql("FROM shown"), "FROM shown"),
    )
    return f"WITH shown AS ({pages_query}) SELECT * FROM ({records_query})"


PAGE_MATCHES = field_matches_sql(STORED_PAGES)
STORED_VALUES = page_values_sql(PAGE_MATCHES, STORED_PAGES)

CUSTOM_RULE_MATCHES = f"""
    SELECT page_id, 'nav_link' AS field, (anchor_no - 1)::INTEGER AS pos, {href_sql("anchor")} AS text
    FROM pages, {regex_matches_sql(f"regexp_extract({VISIBLE_HTML}, '(?s)<nav>.*</nav>')", ANCHOR, "anchor")}
    UNION ALL
    SELECT page_id, 'heading', (hit_no - 1)::INTEGER, {element_text_sql("hit")}
    FROM pages, {regex_matches_sql(VISIBLE_HTML, "(?s)<h1>.*?</h1>", "hit")}
    UNION ALL
    SELECT page_id, 'ad', (hit_no - 1)::INTEGER, {element_text_sql("hit")}
    FROM pages, {regex_matches_sql(VISIBLE_HTML, '(?s)<div class="ad">.*?</div>', "hit")}"""

SPEC_TABLE = (
    f"SELECT url, {', '.join(SPEC_COLUMNS)} FROM ({STORED_VALUES}) WHERE {IS_SPEC}"
)
FUEL_TABLE = (
    f"SELECT url, {', '.join(FUEL_COLUMNS)} FROM ({STORED_VALUES}) WHERE {IS_FUEL}"
)
RATING_TABLE = (
    f"SELECT url, {', '.join(RATING_COLUMNS)} FROM ({STORED_VALUES}) WHERE {IS_RATING}"
)

REQUESTED_RECORDS = f"SELECT * EXCLUDE (site, path) FROM ({joined_records_sql('FROM crawl_requests', STORED_VALUES)})"

COMPANION_URLS = f"""
    SELECT request_id, site || path AS spec_url, {FUEL_URL} AS fuel_url, {RATING_URL} AS rating_url
    FROM crawl_requests"""

COMPANION_JOIN = f"SELECT {RECORD_SELECT_LIST}, fuel_found, rating_found FROM ({page_records_sql(STORED_PAGES)})"
