"""DuckDB SQL fragments shared by the reference queries."""

from carsift.schema import RECORD_COLUMNS, VALUE_COLUMNS

RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)
VALUES = ", ".join(VALUE_COLUMNS)
RECORD_ORDER = ", ".join(f"{name} NULLS FIRST" for name in RECORD_COLUMNS)

SITE = "array_to_string(string_split(url, '/')[1:3], '/')"
URL_PATH = f"substr(url, length({SITE}) + 1)"
BRAND = "nullif(string_split(url, '/')[5], '')"
MODEL = "nullif(string_split(url, '/')[6], '')"

IS_SPEC = f"(starts_with({URL_PATH}, '/dane-techniczne/') AND contains({URL_PATH}, '/silnik-'))"
IS_FUEL = f"starts_with({URL_PATH}, '/spalanie/')"
IS_RATING = f"starts_with({URL_PATH}, '/oceny/')"

# Fuel and rating page URLs, derived from a row's site and path columns.
FUEL_URL = "(site || replace(path, 'dane-techniczne', 'spalanie'))"
RATING_URL = "(site || replace(replace(path, 'dane-techniczne', 'spalanie'), 'spalanie', 'oceny'))"

STORED_PAGES = "SELECT * FROM site_pages WHERE html IS NOT NULL"
IS_SUCCESSFUL = "coalesce(status = 200 AND html IS NOT NULL, false)"
IS_DEFINITIVE_RESPONSE = f"coalesce({IS_SUCCESSFUL} OR status IN (404, 410) OR status BETWEEN 300 AND 399, false)"


def tidy(text_expr: str) -> str:
    """Build a SQL expression that collapses and trims whitespace in ``text_expr``."""
    return rf"trim(regexp_replace({text_expr}, '[ \t\n\f\r]+', ' ', 'g'), ' ')"


def latest_per_key_sql(source_query: str, key: str, *order: str) -> str:
    """Build SQL that selects the latest row per ``key`` according to the ``order`` columns."""
    order_by = ", ".join(f"{name} DESC" for name in order)
    return f"SELECT * FROM ({source_query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"
