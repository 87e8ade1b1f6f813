"""DuckDB reference query for ``consolidation``."""

from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.shared_sql import URL_PATH, RECORD_SELECT_LIST
from carsift.schema import TECHNICAL_COLUMNS

_VOTED_COLUMNS = ("name", *TECHNICAL_COLUMNS)
_POOLED_COLUMNS = {
    "fuel_avg": "fuel_reports_count",
    "lpg_fuel_avg": "lpg_reports_count",
    "rating": "rating_count",
}

_VOTES = ", ".join(
    f"count(*) OVER (PARTITION BY path, {name}) AS {name}_votes"
    for name in _VOTED_COLUMNS
)
_MODES = ", ".join(
    f"first({name} ORDER BY {name}_votes DESC, {name}) FILTER ({name}::VARCHAR <> '') AS {name}"
    for name in _VOTED_COLUMNS
)
_WEIGHTED_MEANS = ", ".join(
    f"sum(car.{mean} * car.{count}) FILTER (car.{count} > 0)"
    f" / sum(car.{count}) FILTER (car.{count} > 0 AND car.{mean} IS NOT NULL) AS {mean},"
    f" (sum(car.{count}) FILTER (car.{count} > 0 AND car.{mean} IS NOT NULL))::BIGINT AS {count}"
    for mean, count in _POOLED_COLUMNS.items()
)

CONSOLIDATED_RECORDS = f"""
    SELECT path, {RECORD_SELECT_LIST}, sites FROM (
        SELECT path, min(url) AS url, {_MODES}, {_WEIGHTED_MEANS}, count(*) AS sites
        FROM (SELECT *, {_VOTES} FROM (SELECT *, {URL_PATH} AS path FROM ({DEDUPLICATED_ENGINES})) WHERE path <> '') car
        GROUP BY path)"""
