"""DuckDB reference SQL for ``sensitivity``."""

from carsift.plans.filtering_sql import CLAUSE_RESULTS
from carsift.plans.ranking_sql import (
    CRITERIA_NOT_NULL,
    RANKING,
    SCORE_TERMS,
    render_per_criterion,
    ranked,
)
from carsift.plans.shared_sql import RECORD_SELECT_LIST

_YEARS_REVERSED = f"""
    SELECT * REPLACE (-year_from AS year_from)
    FROM (SELECT {RECORD_SELECT_LIST}, no AS old_no, score AS old_score FROM ({RANKING}))"""

CORRECTED_RANKING = f"""
    SELECT old_no, row_number() OVER (ORDER BY score + vmax_s DESC, old_no)::INTEGER AS new_no, url, old_score,
        score + vmax_s AS new_score, old_no - new_no AS climb
    FROM ({ranked(_YEARS_REVERSED)})"""

_REWEIGHTED_SCORE = " + ".join(
    f"{value} * if(term = '{name}', share / 100, 1)"
    for name, value in SCORE_TERMS.items()
)

WEIGHT_SENSITIVITY = f"""
    SELECT term, share AS "percent", count(*) FILTER (no <= 100)::INTEGER AS kept, max(no) AS deepest_no,
        max(url) FILTER (place = 1) AS winner_url, max(varied) AS winner_score
    FROM (
        SELECT term, share, no, url, {_REWEIGHTED_SCORE} AS varied,
            row_number() OVER (PARTITION BY term, share ORDER BY varied DESC, no) AS place
        FROM (SELECT *, unnest([0, 50, 200]) AS share FROM (SELECT *, unnest({list(SCORE_TERMS)}) AS term FROM ({RANKING}))))
    WHERE place <= 100 GROUP BY term, share"""

_POPULATIONS = f"FROM ({CLAUSE_RESULTS}) WHERE (len(failures) = 0 OR failures = [clause]) AND {CRITERIA_NOT_NULL}"

FILTER_SENSITIVITY = f"""
    SELECT clause::INTEGER AS clause, coalesce(max(population), 0) AS population,
        count(*) FILTER (failed)::INTEGER AS newcomers,
        count(DISTINCT url) FILTER (url IN (SELECT url FROM ({RANKING}) WHERE no <= 100))::INTEGER AS kept,
        max(url) FILTER (no = 1) AS winner_url, max(score) AS winner_score
    FROM range(1, 25) clauses(clause)
    LEFT JOIN (FROM ({ranked(_POPULATIONS, "clause")}) WHERE no <= 100) USING (clause) GROUP BY clause"""

_CRITERION_STRUCTS = render_per_criterion(
    "{{criterion: '{name}', p: {name}_p, bucket: {name}_b}}"
)

CRITERIA_CORRELATION = f"""
    WITH cells AS (SELECT no, unnest([{_CRITERION_STRUCTS}], max_depth := 2) FROM ({RANKING}))
    SELECT a.criterion AS first_criterion, b.criterion AS second_criterion,
        nullif(corr(a.p, b.p), 'NaN') AS correlation, count(*) FILTER (a.bucket = b.bucket) AS same_bucket
    FROM cells a JOIN cells b ON a.no = b.no AND a.criterion < b.criterion GROUP BY ALL"""
