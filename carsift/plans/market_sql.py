"""DuckDB SQL equivalents of the ``market`` queries."""

from carsift.plans.filtering_sql import SHORTLIST_PREDICATE
from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.shared_sql import BRAND, MODEL

BRAND_SCORECARD = f"""
    SELECT CASE grouping(make, series) WHEN 0 THEN 'model' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
        coalesce(make, '') AS brand, coalesce(series, '') AS model,
        count(*) AS engines, count(*) FILTER ({SHORTLIST_PREDICATE}) AS shortlisted,
        coalesce(sum(rating_count) FILTER (rated), 0)::BIGINT AS ratings,
        sum(rating * rating_count) FILTER (rated) / ratings AS mean_rating,
        coalesce(sum(fuel_reports_count) FILTER (reported), 0)::BIGINT AS fuel_reports,
        sum(fuel_avg * fuel_reports_count) FILTER (reported) / fuel_reports AS mean_fuel_avg
    FROM (
        SELECT *, {BRAND} AS make, {MODEL} AS series, rating IS NOT NULL AND rating_count > 0 AS rated,
            fuel_avg IS NOT NULL AND fuel_reports_count > 0 AS reported
        FROM ({DEDUPLICATED_ENGINES}))
    WHERE make IS NOT NULL AND series IS NOT NULL GROUP BY ROLLUP (make, series) HAVING count(*) > 0"""

LPG_OVERHEAD = f"""
    SELECT (floor(cc / 100 + 0.5) * 100)::BIGINT AS cc_class, count(*) AS engines, median(fuel_avg) AS median_petrol,
        median(lpg_fuel_avg) AS median_lpg, median(lpg_fuel_avg / fuel_avg) AS median_ratio
    FROM ({DEDUPLICATED_ENGINES})
    WHERE fuel = 'benzynowy' AND cc > 0 AND fuel_avg > 0 AND lpg_fuel_avg > 0
        AND fuel_reports_count >= 5 AND lpg_reports_count >= 5
    GROUP BY cc_class"""

PRODUCTION_BY_YEAR = f"""
    SELECT built::INTEGER AS "year", coalesce(fuel, '') AS fuel, count(*) AS engines,
        count(*) FILTER (year_from = built) AS launched, median(hp::DOUBLE) AS median_hp,
        median(fuel_avg) AS median_fuel_avg
    FROM (SELECT *, unnest(range(1950, 2025)) AS built FROM ({DEDUPLICATED_ENGINES}))
    WHERE built >= year_from AND built <= coalesce(year_to, built) GROUP BY 1, 2"""
