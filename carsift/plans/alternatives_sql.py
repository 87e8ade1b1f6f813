"""DuckDB reference query that computes Pareto layers directly from their definition."""

from carsift.plans.filtering_sql import SHORTLIST_PREDICATE
from carsift.plans.quality_sql import DEDUPLICATED_ENGINES


def _dominated_sql(table: str) -> str:
    return f"""
        FROM {table} a WHERE EXISTS (
            FROM {table} b WHERE b.acc <= a.acc AND b.fuel_avg <= a.fuel_avg AND b.trunk >= a.trunk
                AND b.rating >= a.rating
                AND (b.acc, b.fuel_avg, b.trunk, b.rating) <> (a.acc, a.fuel_avg, a.trunk, a.rating))"""


PARETO_LAYERS = f"""
    WITH from_first AS (SELECT url, acc, fuel_avg, trunk, rating FROM ({DEDUPLICATED_ENGINES}) WHERE {SHORTLIST_PREDICATE}),
    from_second AS ({_dominated_sql("from_first")}),
    from_third AS ({_dominated_sql("from_second")}),
    from_fourth AS ({_dominated_sql("from_third")})
    SELECT url, count(*)::INTEGER AS layer, acc, fuel_avg, trunk, rating
    FROM (FROM from_first UNION ALL FROM from_second UNION ALL FROM from_third UNION ALL FROM from_fourth)
    GROUP BY ALL HAVING count(*) <= 3"""
