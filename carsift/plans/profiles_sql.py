"""DuckDB SQL equivalents of the ``profiles`` matching rule and queries."""

from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.ranking_sql import CRITERIA_NOT_NULL, ranked
from carsift.plans.shared_sql import BRAND
from carsift.schema import NUMERIC_COLUMNS

_VALUE = (
    "CASE b.attr "
    + " ".join(f"WHEN '{name}' THEN car.{name}" for name in NUMERIC_COLUMNS)
    + " END"
)


def matching_profiles_sql(cars_sql: str) -> str:
    """Build a query that joins each car to every buyer profile it matches."""
    return f"""
        SELECT profile_id, weights, prefer_newer, top_n, car.*
        FROM ({cars_sql}) car JOIN buyer_profiles profile ON profile.fuel IS NULL OR profile.fuel = car.fuel
        WHERE coalesce(len([t FOR t IN excluded_terms IF t IS NOT NULL AND contains(name, t) IS NOT FALSE]), 0) = 0
            AND coalesce(len([b FOR b IN bounds IF b IS NOT NULL AND
                ({_VALUE} BETWEEN coalesce(b.low, '-inf'::DOUBLE) AND coalesce(b.high, 'inf'::DOUBLE)) IS NOT TRUE
            ]), 0) = 0"""


PROFILE_MATCHES = f"""
    SELECT profile_id, count(url) AS cars, count(DISTINCT {BRAND}) AS brands
    FROM buyer_profiles LEFT JOIN ({matching_profiles_sql(DEDUPLICATED_ENGINES)}) USING (profile_id) GROUP BY profile_id"""

_POPULATIONS = f"""
    SELECT * REPLACE (if(prefer_newer, -year_from, year_from) AS year_from)
    FROM ({matching_profiles_sql(DEDUPLICATED_ENGINES)}) WHERE {CRITERIA_NOT_NULL}"""

PROFILE_RANKINGS = f"""
    SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, url)::INTEGER AS no,
        url, score, population
    FROM (
        SELECT profile_id, url, population, top_n, round(
            coalesce(weights.year_from, 1) * year_from_s + coalesce(weights.weight, 1) * weight_s
            + coalesce(weights.acc, 1) * acc_s + coalesce(weights.cc, 1) * cc_s
            + coalesce(weights.fuel_avg, 3) * fuel_avg_s * fuel_reports_count_s + coalesce(weights.trunk, 1) * trunk_s
            + coalesce(weights.rating, 3.5) * rating_s * rating_count_s + coalesce(weights.vmax, 0) * vmax_s,
            6) AS score
        FROM ({ranked(_POPULATIONS, "profile_id")}))
    QUALIFY no <= coalesce(top_n, 100)"""
