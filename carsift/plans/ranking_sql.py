"""DuckDB reference SQL for the scoring rules and ``ranking`` queries, using standard window functions."""

from carsift.plans.filtering_sql import SHORTLIST_PREDICATE, SHORTLIST
from carsift.plans.shared_sql import (
    BRAND,
    MODEL,
    RECORD_SELECT_LIST,
    RECORD_ORDER,
    SITE,
)

_LOWER = "DESC NULLS LAST"
_HIGHER = "ASC NULLS FIRST"
_STANDARD = [0.75, 1, 1.25, 1.5]
_CONFIDENCE = [0.8, 0.9, 1, 1.1]
_ZERO_FLOOR = [0, 1, 1.25, 1.5]

# Maps each criterion to its sort order (worst to best) and the points for its four buckets.
CRITERIA = {
    "acc": (_LOWER, _STANDARD),
    "cc": (_LOWER, _STANDARD),
    "fuel_avg": (_LOWER, _STANDARD),
    "fuel_reports_count": (_HIGHER, _CONFIDENCE),
    "trunk": (_HIGHER, _ZERO_FLOOR),
    "rating": (_HIGHER, _STANDARD),
    "rating_count": (_HIGHER, _CONFIDENCE),
    "weight": (_LOWER, _STANDARD),
    "vmax": (_HIGHER, _STANDARD),
    "year_from": (_LOWER, _STANDARD),
}

SCORE_TERMS = {
    "year_from": "year_from_s",
    "weight": "weight_s",
    "acc": "acc_s",
    "cc": "cc_s",
    "fuel_avg": "3 * fuel_avg_s * fuel_reports_count_s",
    "trunk": "trunk_s",
    "rating": "3.5 * rating_s * rating_count_s",
}
SCORE = " + ".join(SCORE_TERMS.values())
CRITERIA_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in CRITERIA)

_VALUES_WITH_COUNTS = """fuel_avg || '(' || fuel_reports_count || ')' AS fuel_avg,
    lpg_fuel_avg || '(' || lpg_reports_count || ')' AS lpg, rating || '(' || rating_count || ')' AS rating"""
_REPORT = f"""no, name, printf('%.2f', score) AS score, year_from AS "from", year_to AS "to",
    cc, acc, vmax, hp, weight, trunk, length, {_VALUES_WITH_COUNTS}, doors"""


def render_per_criterion(template: str) -> str:
    """Build a select list by rendering ``template`` with each criterion's name, order and scale."""
    return ", ".join(
        template.format(name=name, order=order, scale=scale)
        for name, (order, scale) in CRITERIA.items()
    )


def score_from_ranks_sql(ranks_query: str) -> str:
    """Build SQL that adds buckets (_b), points (_s) and the score to rows with percent ranks (_p)."""
    buckets = render_per_criterion(
        "1 + ({name}_p > 0.25)::INT + ({name}_p > 0.5)::INT + ({name}_p >= 0.75)::INT AS {name}_b"
    )
    points = render_per_criterion("({scale}::DOUBLE[])[{name}_b] AS {name}_s")
    return f"SELECT *, {SCORE} AS score FROM (SELECT *, {points} FROM (SELECT *, {buckets} FROM ({ranks_query})))"


def ranked(cars_query: str, partition_by: str = "true") -> str:
    """Build SQL that adds percent ranks, buckets, points, ``score``, ``no`` and ``population`` per partition."""
    ranks = render_per_criterion(
        f"percent_rank() OVER (PARTITION BY {partition_by} ORDER BY {{name}} {{order}}) AS {{name}}_p"
    )
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, {RECORD_ORDER})::INTEGER AS no,
            count(*) OVER (PARTITION BY {partition_by}) AS population
        FROM ({score_from_ranks_sql(f"SELECT *, {ranks} FROM ({cars_query})")})"""


def report_sql(cars_query: str) -> str:
    """Build SQL for the top-100 report over the records in ``cars_query``."""
    return f"SELECT {_REPORT} FROM ({ranked(f'FROM ({cars_query}) WHERE {SHORTLIST_PREDICATE}')}) WHERE no <= 100 ORDER BY no"


RANKING = ranked(SHORTLIST)


def _points_for_scale_sql(target_scale: list) -> str:
    columns = ", ".join(
        f"{name}, {name}_s"
        for name, (_, scale) in CRITERIA.items()
        if scale == target_scale
    )
    return f"SELECT url, {columns} FROM ({RANKING})"


PERCENT_RANKS = f"SELECT url, {render_per_criterion('{name}_p')} FROM ({RANKING})"

CATALOG_PERCENT_RANKS = f"""
    SELECT url, {render_per_criterion("{name}_p")},
        percent_rank() OVER (ORDER BY hp / nullif(weight, 0) NULLS FIRST) AS power_to_weight_p
    FROM ({ranked("FROM cars")})"""

CRITERION_POINTS = (
    f"SELECT url, {render_per_criterion('{name}_s')}, score FROM ({RANKING})"
)

_CRITERION_STRUCTS = render_per_criterion(
    "{{criterion: '{name}', bucket: {name}_b, points: {name}_s, value: {name}::DOUBLE}}"
)

BUCKET_LIMITS = f"""
    SELECT criterion, bucket, points, count(*) AS cars, min(value) AS low, max(value) AS high
    FROM (SELECT unnest([{_CRITERION_STRUCTS}], max_depth := 2) FROM ({RANKING})) GROUP BY ALL"""

FULL_RANKING = f"SELECT no, {RECORD_SELECT_LIST}, score FROM ({RANKING})"

BEST_PER_SITE = f"""
    SELECT site, no, url, name, score, population AS shortlisted
    FROM ({ranked(f"SELECT *, {SITE} AS site FROM ({SHORTLIST}) WHERE url IS NOT NULL", "site")}) WHERE no <= 100"""

BEST_PER_BRAND = f"""
    SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY no)::INTEGER AS place,
        model, no, url, name, score, engines
    FROM (
        SELECT *, count(DISTINCT url) OVER (PARTITION BY brand, model) AS engines
        FROM (SELECT *, {BRAND} AS brand, {MODEL} AS model FROM ({RANKING}))
        WHERE brand IS NOT NULL AND model IS NOT NULL QUALIFY no = min(no) OVER (PARTITION BY brand, model))
    QUALIFY place <= 3"""

POINTS_STANDARD = _points_for_scale_sql(_STANDARD)
POINTS_CONFIDENCE = _points_for_scale_sql(_CONFIDENCE)
POINTS_ZERO_FLOOR = _points_for_scale_sql(_ZERO_FLOOR)
WEIGHTED_SCORE = f"SELECT url, name, score FROM ({RANKING})"
FORMATTED_SCORE = f"SELECT url, name, printf('%.2f', score) AS score FROM ({RANKING})"
RANK_POSITION = f"SELECT no, url, score FROM ({RANKING})"
SORT_BY_SCORE = f"SELECT {RECORD_SELECT_LIST}, score FROM ({RANKING}) ORDER BY no"
TOP_K = f"{FULL_RANKING} WHERE no <= 100 ORDER BY no"
REPORT_COLUMNS = f"SELECT {_REPORT} FROM ({RANKING})"
VALUE_WITH_COUNT = f"SELECT url, {_VALUES_WITH_COUNTS} FROM cars"
