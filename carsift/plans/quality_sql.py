"""DuckDB SQL equivalents of the ``quality`` queries."""

from carsift.plans.shared_sql import URL_PATH, RECORD_ORDER
from carsift.schema import NUMERIC_COLUMNS, RECORD_COLUMNS

DEDUPLICATED_ENGINES = f"""
    SELECT * FROM cars WHERE url IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY url
        ORDER BY coalesce(rating_count, 0) + coalesce(fuel_reports_count, 0) DESC, {RECORD_ORDER}) = 1"""


def _column_profile_sql(name: str) -> str:
    numeric_sql = f"{name}::DOUBLE" if name in NUMERIC_COLUMNS else "NULL::DOUBLE"
    return f"""
        SELECT '{name}' AS attr, count(*) AS row_count, count(*) - count({name}) AS "nulls",
            count(*) FILTER ({name}::VARCHAR = '') AS empties, count(DISTINCT {name}) AS distinct_values,
            min({numeric_sql}) AS low, max({numeric_sql}) AS high, avg({numeric_sql}) AS mean
        FROM cars"""


def _unpivot_sql(*columns: str) -> str:
    structs = ", ".join(
        f"{{attr: '{name}', value: {name}::DOUBLE}}" for name in columns
    )
    return f"FROM (SELECT url, fuel, unnest([{structs}], max_depth := 2) FROM ({DEDUPLICATED_ENGINES})) WHERE value IS NOT NULL"


RECORDS_DEDUP = f"""
    SELECT * FROM ({DEDUPLICATED_ENGINES})
    JOIN (SELECT url, count(*) AS copies, count(DISTINCT cars) AS versions FROM cars GROUP BY url) USING (url)"""

COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, RECORD_COLUMNS))

VALUE_OUTLIERS = f"""
    SELECT url, attr, value, median(value) OVER peer_group AS median, count(*) OVER peer_group AS peers
    FROM ({_unpivot_sql("length", "trunk", "hp", "weight", "fuel_avg")})
    WINDOW peer_group AS (PARTITION BY attr, coalesce(fuel, ''))
    QUALIFY peers >= 5 AND median > 0 AND (value > 4 * median OR value < median / 4)"""

_COMPARED_COLUMNS = "doors seats length width height trunk year_from year_to cc hp vmax acc weight".split()

CROSS_SITE_CONFLICTS = f"""
    SELECT path, attr, sum(votes)::BIGINT AS sites, min(value) AS low, max(value) AS high,
        first(value ORDER BY votes DESC, value) AS majority, max(votes) AS majority_sites
    FROM (SELECT {URL_PATH} AS path, attr, value, count(*) AS votes FROM ({_unpivot_sql(*_COMPARED_COLUMNS)}) GROUP BY ALL)
    WHERE path <> '' GROUP BY path, attr HAVING count(*) > 1"""
