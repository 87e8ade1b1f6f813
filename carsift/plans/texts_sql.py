"""DuckDB SQL equivalents of the cleaning rules and the queries in ``texts``."""

from carsift.plans.shared_sql import (
    FUEL_URL,
    IS_FUEL,
    IS_SPEC,
    URL_PATH,
    RATING_URL,
    RECORD_SELECT_LIST,
    SITE,
    tidy,
)
from carsift.schema import RECORD_TYPES, VALUE_COLUMNS

SPEC_COLUMNS = VALUE_COLUMNS[:15]
FUEL_COLUMNS = VALUE_COLUMNS[15:19]
RATING_COLUMNS = VALUE_COLUMNS[19:]

_SECOND_WORD = (
    "CASE WHEN text = '' THEN '' ELSE coalesce(string_split(text, ' ')[2], '?') END"
)

# Numeric column -> (source field, match position, expression for the text to parse).
_NUMBERS = {
    "doors": ("doors", 0, "text"),
    "seats": ("seats", 0, "text"),
    "length": ("length", 0, "replace(text, 'mm', '')"),
    "width": ("width", 0, "replace(text, 'mm', '')"),
    "height": ("height", 0, "replace(text, 'mm', '')"),
    "trunk": ("trunk", 0, "replace(text, 'l', '')"),
    "year_from": ("years", 0, _SECOND_WORD),
    "year_to": (
        "years",
        0,
        "if(len(string_split(text, ' ')) = 5, string_split(text, ' ')[4], '')",
    ),
    "cc": ("cc", 0, "replace(text, 'cm3', '')"),
    "hp": ("hp", 0, "string_split(text, ' ')[1]"),
    "vmax": ("vmax", 0, "replace(text, 'km/h', '')"),
    "acc": ("acc", 0, "replace(text, 's', '')"),
    "weight": ("weight", 0, "replace(text, 'kg', '')"),
    "fuel_reports_count": ("fuel_reports_count", 0, "text"),
    "fuel_avg": ("fuel_avg", 0, "replace(text, '-', '')"),
    "lpg_fuel_avg": ("fuel_avg", 1, "replace(text, '-', '')"),
    "lpg_reports_count": ("fuel_reports_count", 1, "text"),
    "rating_count": ("rating_count", 0, _SECOND_WORD),
    "rating": ("rating", 0, "text"),
}


def typed_matches_sql(matches: str) -> str:
    """Build SQL that parses each match for every column using its field, adding attr, wanted_pos, value and status."""
    rule_rows = ", ".join(
        f"('{attr}', '{field}', {pos}, {RECORD_TYPES[attr] == 'double'})"
        for attr, (field, pos, _) in _NUMBERS.items()
    )
    when_clauses = " ".join(
        f"WHEN '{attr}' THEN {expr}" for attr, (_, _, expr) in _NUMBERS.items()
    )
    return f"""
        SELECT *, trim(CASE attr {when_clauses} END, ' ') AS part,
            CASE WHEN fractional AND regexp_full_match(part, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)')
                    THEN try_cast(replace(part, ',', '.') AS DOUBLE)
                WHEN regexp_full_match(part, '[+-]?[0-9]+') THEN try_cast(part AS INTEGER) END AS value,
            CASE WHEN part = '' THEN 'empty' WHEN value IS NULL THEN 'malformed' ELSE 'ok' END AS status
        FROM ({matches}) JOIN (VALUES {rule_rows}) rules(attr, field, wanted_pos, fractional) USING (field)"""


def page_values_sql(matches: str, urls: str) -> str:
    """Build SQL that returns one row per URL, with all record columns parsed from that page's matches."""
    aggs = ", ".join(
        f"max(value) FILTER (attr = '{attr}')::{RECORD_TYPES[attr]} AS {attr}"
        for attr in _NUMBERS
    )
    return f"""
        WITH found AS ({matches}),
        numbers AS (SELECT url, {aggs} FROM ({typed_matches_sql("FROM found")}) WHERE pos = wanted_pos GROUP BY url),
        words AS (
            SELECT url, string_agg(text, ' ' ORDER BY pos) FILTER (field = 'name') AS title,
                string_agg(text, ' ' ORDER BY pos) FILTER (field = 'fuel') AS fuels
            FROM found GROUP BY url)
        SELECT {RECORD_SELECT_LIST} FROM (
            SELECT *, trim(replace(coalesce(title, ''), 'Dane techniczne', ''), ' ') AS name,
                trim(coalesce(fuels, ''), ' ') AS fuel
            FROM (SELECT DISTINCT url FROM ({urls})) LEFT JOIN numbers USING (url) LEFT JOIN words USING (url))"""


def joined_records_sql(engines: str, page_values: str) -> str:
    """Build SQL that joins each engine's site and path to the values of its spec, fuel and rating pages."""
    columns = (
        [f"s.{c}" for c in SPEC_COLUMNS]
        + [f"f.{c}" for c in FUEL_COLUMNS]
        + [f"r.{c}" for c in RATING_COLUMNS]
    )
    return f"""
        WITH read AS ({page_values})
        SELECT e.*, site || path AS url, {", ".join(columns)}, {FUEL_URL} AS fuel_url, {RATING_URL} AS rating_url,
            s.url IS NOT NULL AS spec_found, f.url IS NOT NULL AS fuel_found, r.url IS NOT NULL AS rating_found
        FROM ({engines}) e
        LEFT JOIN read s ON s.url = site || path
        LEFT JOIN read f ON f.url = {FUEL_URL}
        LEFT JOIN read r ON r.url = {RATING_URL}"""


def spec_pages_sql(urls: str) -> str:
    """Build SQL that selects the site and path of each distinct spec page."""
    return f"SELECT DISTINCT {SITE} AS site, {URL_PATH} AS path FROM ({urls}) WHERE {IS_SPEC}"


_DISTINCT_MATCHES = f"SELECT DISTINCT url, field, pos, text AS stored_text, {tidy('text')} AS text FROM field_texts"
_TYPED_MATCHES = (
    f"SELECT * FROM ({typed_matches_sql(_DISTINCT_MATCHES)}) WHERE wanted_pos = 0"
)


def _typed_columns_sql(*columns: str) -> str:
    fields = [
        _NUMBERS[column][0] if column in _NUMBERS else column for column in columns
    ]
    return f"SELECT url, {', '.join(columns)} FROM ({page_values_sql(_DISTINCT_MATCHES, f'FROM field_texts WHERE field IN {fields}')})"


def _text_at_sql(field: str, pos: int) -> str:
    return f"max(text) FILTER (field = '{field}' AND pos = {pos})"


_FIELDS = dict.fromkeys(field for field, _, _ in _NUMBERS.values())

TYPED_VALUES = f"SELECT url, attr, pos, value, status FROM ({_TYPED_MATCHES})"

MALFORMED_SHAPES = f"""
    SELECT attr, regexp_replace(stored_text, '[0-9]+', '9', 'g') AS shape, count(*) AS occurrences,
        count(DISTINCT url) AS pages, min(stored_text) AS example, count(*) / max(total) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY attr) AS total FROM ({_TYPED_MATCHES}))
    WHERE status = 'malformed' GROUP BY attr, shape"""

RECORDS_FROM_TEXTS = f"SELECT {RECORD_SELECT_LIST} FROM ({joined_records_sql(spec_pages_sql(_DISTINCT_MATCHES), page_values_sql(_DISTINCT_MATCHES, _DISTINCT_MATCHES))})"

FIRST_MATCH = f"SELECT url, {', '.join(f'{_text_at_sql(f, 0)} AS {f}' for f in _FIELDS)} FROM ({_DISTINCT_MATCHES}) GROUP BY url"

SECOND_MATCH = f"""
    SELECT url, {_text_at_sql("fuel_avg", 1)} AS lpg_fuel_avg, {_text_at_sql("fuel_reports_count", 1)} AS lpg_reports_count
    FROM ({_DISTINCT_MATCHES}) WHERE {IS_FUEL} GROUP BY url"""

JOINED_TEXT = _typed_columns_sql("name", "fuel")
TYPED_COUNTS = _typed_columns_sql(
    "doors", "seats", "fuel_reports_count", "lpg_reports_count"
)
UNIT_MEASURES = _typed_columns_sql(
    "length", "width", "height", "trunk", "cc", "vmax", "weight"
)
DECIMAL_COMMA = _typed_columns_sql("acc", "fuel_avg", "lpg_fuel_avg", "rating")
TOKEN_NUMBERS = _typed_columns_sql("hp", "rating_count")
PRODUCTION_YEARS = _typed_columns_sql("year_from", "year_to")
