"""DuckDB reference SQL for ``runs``, computed over all lines in a single batch."""

from carsift.plans.files_sql import GOOD_LINES
from carsift.plans.filtering_sql import SHORTLIST_PREDICATE
from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.ranking_sql import ranked
from carsift.plans.shared_sql import RECORD_SELECT_LIST, VALUES, latest_per_key_sql
from carsift.schema import VALUE_COLUMNS

_GOOD_LINES_WITH_URL = f"{GOOD_LINES} AND url IS NOT NULL"

CURRENT_RECORDS = latest_per_key_sql(_GOOD_LINES_WITH_URL, "url", "run_at", "line_id")

_WITH_RUNS = f"""
    WITH runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at) AS run FROM car_lines GROUP BY run_at),
    seen AS (SELECT run, {RECORD_SELECT_LIST} FROM ({latest_per_key_sql(_GOOD_LINES_WITH_URL, "run_at, url", "line_id")}) JOIN runs USING (run_at))"""

_CHANGED_COLUMNS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in VALUE_COLUMNS
)

RECORDS_UPSERT = f"""
    WITH a AS ({DEDUPLICATED_ENGINES}), b AS ({CURRENT_RECORDS})
    SELECT b.* EXCLUDE (line_id, run_at), run_at, CASE WHEN a.url IS NULL THEN 'inserted'
        WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'updated' END AS action
    FROM b LEFT JOIN a ON a.url = b.url
    UNION ALL SELECT *, NULL, 'untouched' FROM a ANTI JOIN b USING (url)"""

RUN_DIFF = f"""{_WITH_RUNS}
    SELECT run_at, coalesce(b.url, a.url) AS url,
        CASE WHEN a.url IS NULL THEN 'added' WHEN b.url IS NULL THEN 'removed' ELSE 'changed' END AS change,
        if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
    FROM seen a FULL JOIN seen b ON a.url = b.url AND a.run + 1 = b.run
    JOIN runs ON runs.run = coalesce(b.run, a.run + 1)
    WHERE runs.run > 1 AND (change <> 'changed' OR changed_columns <> '')"""

RANK_MOVEMENT = f"""{_WITH_RUNS}, places AS ({ranked(f"FROM seen WHERE {SHORTLIST_PREDICATE}", "run")})
    SELECT run_at, coalesce(b.url, a.url) AS url, b.no, a.no AS previous_no, b.score
    FROM places a FULL JOIN places b ON a.url = b.url AND a.run + 1 = b.run
    JOIN runs ON runs.run = coalesce(b.run, a.run + 1)
    WHERE a.no <= 100 OR b.no <= 100"""

RECORD_HISTORY = f"""{_WITH_RUNS},
    stretches AS (
        SELECT {RECORD_SELECT_LIST}, min(run) AS first_run, max(run) AS last_run
        FROM (SELECT *, run - row_number() OVER (PARTITION BY url, {VALUES} ORDER BY run) AS island FROM seen)
        GROUP BY {RECORD_SELECT_LIST}, island)
    SELECT {RECORD_SELECT_LIST}, opening.run_at AS valid_from, closing.run_at AS valid_to
    FROM stretches JOIN runs opening ON opening.run = first_run LEFT JOIN runs closing ON closing.run = last_run + 1"""
