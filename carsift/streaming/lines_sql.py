"""DuckDB batch queries equivalent to the final results of the ``lines`` streaming jobs."""

from carsift.plans.files_sql import GOOD_LINES
from carsift.plans.filtering_sql import SHORTLIST_PREDICATE
from carsift.plans.profiles_sql import matching_profiles_sql
from carsift.plans.ranking_sql import (
    CRITERIA,
    RANKING,
    report_sql,
    score_from_ranks_sql,
)
from carsift.plans.runs_sql import CURRENT_RECORDS

STREAM_JSON_INGEST = GOOD_LINES

STREAM_BEST_CARS = report_sql(CURRENT_RECORDS)

_RANKS_IN_BASELINE = ", ".join(
    f"""(SELECT if(count(*) < 2, 0,
            count(*) FILTER (known.{name} {">" if sort_order.startswith("DESC") else "<"} arrival.{name}) / (count(*) - 1))
        FROM baseline known) AS {name}_p"""
    for name, (sort_order, _) in CRITERIA.items()
)
_ARRIVALS = f"SELECT line_id, url, {_RANKS_IN_BASELINE} FROM ({GOOD_LINES} AND {SHORTLIST_PREDICATE}) arrival"

STREAM_SCORED_ARRIVALS = f"""
    WITH baseline AS ({RANKING})
    SELECT line_id, url, score, 1 + (SELECT count(*) FROM baseline WHERE baseline.score > scored.score) AS would_rank
    FROM ({score_from_ranks_sql(_ARRIVALS)}) scored"""

_NEW_CARS = f"FROM ({GOOD_LINES} AND url IS NOT NULL) ANTI JOIN cars USING (url)"

STREAM_PROFILE_ALERTS = f"""
    SELECT profile_id, url, line_id, run_at, name FROM ({matching_profiles_sql(_NEW_CARS)})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY profile_id, url)"""
