"""Track records across crawl runs: upserts, diffs, SCD Type 2 history and rank changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs
from carsift.operators.joins import broadcast_if_small, join_lookup
from carsift.operators.ordering import latest_per_key, add_row_number
from carsift.operators.records import (
    LINE_ORDER,
    changed_columns_sql,
    deduplicate_engines,
    select_valid_records,
    record_struct_sql,
)
from carsift.operators.scoring import score_shortlist
from carsift.plans.files import QUARANTINE_COLUMNS
from carsift.preferences import FAMILY_HATCHBACK, Preferences
from carsift.schema import RECORD_COLUMNS
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.jsonl import classify_lines
from carsift.sources.published import AppendTable, VersionedTable, publish
from carsift.sources.tables import load, split_into_ranges

_RUN_KEY = ["run_at", "url"]


def upsert_records(
    table: VersionedTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert crawl lines into a record table keyed by URL and return the reloaded table.

    Each URL's latest line replaces its whole row or is inserted; ``action`` records the outcome. Each
    row stores its source run and line, so late-arriving older data cannot overwrite it in a later merge.
    Lines that are malformed, have type mismatches or lack a URL are written to ``quarantine_path``.
    """
    rejected_text = F.expr("IF(url IS NULL, json_text, NULL)")
    classified_lines = (
        classify_lines(lines)
        .filter("line_class <> 'blank'")
        .withColumn("json_text", rejected_text)
    )
    classified_lines = materialize(classified_lines, "lines")
    publish(
        classified_lines.filter("url IS NULL").select(*QUARANTINE_COLUMNS),
        quarantine_path,
    )

    valid_records = classified_lines.filter("url IS NOT NULL").select(
        *LINE_ORDER, *RECORD_COLUMNS
    )
    changes = latest_per_key(valid_records, ["url"], LINE_ORDER)
    stored_records = table.read()
    if "run_at" not in stored_records.columns:
        stored_records = stored_records.selectExpr(
            "*", "TIMESTAMP(NULL) AS run_at", "BIGINT(NULL) AS line_id"
        )
    target = stored_records.selectExpr(
        "url", record_struct_sql("old"), record_struct_sql("old_source", LINE_ORDER)
    )
    merged = (
        target.join(
            changes.selectExpr(
                "url",
                record_struct_sql("new"),
                record_struct_sql("new_source", LINE_ORDER),
            ),
            "url",
            "full",
        )
        .selectExpr(
            "*",
            "new IS NOT NULL AND (old IS NULL OR new_source >= old_source) AS applies",
        )
        .selectExpr(
            "url",
            "IF(applies, new, old) AS record",
            "IF(applies, new_source, old_source) AS source",
            """CASE WHEN NOT applies THEN 'untouched' WHEN old IS NULL THEN 'inserted'
                    WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action""",
        )
    )
    return table.publish(merged.select("url", "record.*", "source.*", "action"))


def build_run_calendar(lines: DataFrame) -> DataFrame:
    """Return each ``run_at`` with its ``previous_run`` and ``next_run``. The global window has only one row per run."""
    runs = lines.select("run_at").distinct()
    run_window = "OVER (ORDER BY run_at)"
    calendar = runs.selectExpr(
        "*",
        f"lag(run_at) {run_window} AS previous_run",
        f"lead(run_at) {run_window} AS next_run",
    )
    return materialize(calendar, "runs")


def get_latest_records_per_run(records: DataFrame) -> DataFrame:
    """Deduplicate records by run and URL, keeping the highest ``line_id``."""
    return latest_per_key(records, _RUN_KEY, ["line_id"])


def with_previous_run(df: DataFrame, column: str, calendar: DataFrame) -> DataFrame:
    """Add ``previous_<column>`` to rows keyed by run and URL, plus rows for URLs removed since the previous run."""
    previous_values = (
        join_lookup(df, calendar, ["run_at"])
        .filter("next_run IS NOT NULL")
        .selectExpr("next_run AS run_at", "url", f"{column} AS previous_{column}")
    )
    return df.join(previous_values, _RUN_KEY, "full")


def diff_runs(lines: DataFrame) -> DataFrame:
    """Return the cars added, removed or changed in each run relative to the previous run."""
    calendar = build_run_calendar(lines)
    cars = materialize(
        get_latest_records_per_run(select_valid_records(lines)), "cars"
    ).selectExpr(*_RUN_KEY, record_struct_sql("record"))
    changes = with_previous_run(cars, "record", calendar).filter(
        "NOT record <=> previous_record"
    )
    changes_after_first_run = join_lookup(
        changes, calendar.filter("previous_run IS NOT NULL"), ["run_at"], "left_semi"
    )
    change_expr = "CASE WHEN previous_record IS NULL THEN 'added' WHEN record IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns_expr = f"IF({change_expr} = 'changed', {changed_columns_sql('previous_record', 'record')}, '')"
    return changes_after_first_run.selectExpr(
        *_RUN_KEY,
        f"{change_expr} AS change",
        f"{changed_columns_expr} AS changed_columns",
    )


def track_ranks(
    lines: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Rank each run independently and return current and previous ranks for cars in the top K of either run."""
    cars = materialize(get_latest_records_per_run(select_valid_records(lines)), "cars")
    scored = score_shortlist(cars, preferences, within=["run_at"]).select(
        *_RUN_KEY, "score"
    )
    ranked = add_row_number(scored, [F.desc("score"), "url"], within=["run_at"])
    rank_comparison = with_previous_run(ranked, "no", build_run_calendar(lines))
    return rank_comparison.filter(
        f"least(no, previous_no) <= {preferences.top}"
    ).selectExpr(*_RUN_KEY, "INT(no) AS no", "INT(previous_no) AS previous_no", "score")


def compute_validity_periods(cars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Collapse each URL's consecutive runs with an identical record into one validity period.

    ``cars`` has one row per run and URL, so each window partition is bounded by the number of runs.
    """
    url_window = "OVER (PARTITION BY url ORDER BY run_at)"
    is_same_period = (
        f"lag(run_at) {url_window} = previous_run AND lag(record) {url_window} = record"
    )
    return (
        join_lookup(
            cars.selectExpr(*_RUN_KEY, record_struct_sql("record")),
            calendar,
            ["run_at"],
        )
        .selectExpr("*", f"IF({is_same_period}, NULL, run_at) AS begins")
        .selectExpr("*", f"max(begins) {url_window} AS valid_from")
        .groupBy("url", "valid_from")
        .agg(
            *exprs(
                "any_value(record) AS record", "max_by(next_run, run_at) AS valid_to"
            )
        )
        .select("url", "record.*", "valid_from", "valid_to")
    )


class RecordHistory:
    """An SCD Type 2 table that stores every version of each record with its validity period.

    Observations (each URL's record per run) are also stored, in ``sightings``, because late-arriving
    data for an old run can split or merge periods. Each history version is numbered with the ID of
    the last batch it includes, so an interrupted load is completed by the next one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._sightings = AppendTable(spark, f"{location}/sightings")
        self._history = VersionedTable(spark, f"{location}/history")

    def load(self, lines: DataFrame) -> DataFrame:
        """Merge lines from any runs into the history and return it. Reloading the same lines is idempotent."""
        # Keep invalid lines as one null-URL observation per run, since they still show that the run occurred.
        batch_id = self._sightings.last_number() + 1
        last_merged_batch_id = self._history.last_number()
        self._sightings.append(
            get_latest_records_per_run(
                classify_lines(lines).select(*LINE_ORDER, *RECORD_COLUMNS)
            ),
            batch_id,
        )
        observations = self._sightings.read()
        calendar = build_run_calendar(observations)
        cars = observations.filter("url IS NOT NULL")
        if last_merged_batch_id < 0:
            return self._history.publish(
                compute_validity_periods(get_latest_records_per_run(cars), calendar),
                batch_id,
            )

        history = self._history.read()
        affected_urls = broadcast_if_small(
            materialize(self._affected_urls(history, last_merged_batch_id), "affected")
        )
        rebuilt_periods = compute_validity_periods(
            get_latest_records_per_run(cars.join(affected_urls, "url", "left_semi")),
            calendar,
        )
        return self._history.publish(
            history.join(affected_urls, "url", "left_anti").unionByName(
                rebuilt_periods
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the history as of the last completed load."""
        return self._history.read()

    def _affected_urls(
        self, history: DataFrame, last_merged_batch_id: int
    ) -> DataFrame:
        """Return URLs with new observations or with a validity period that a newly seen run may truncate."""
        new_observations = self._sightings.read(after=last_merged_batch_id)
        known_runs = (
            self._sightings.read(up_to=last_merged_batch_id).select("run_at").distinct()
        )
        new_runs = (
            new_observations.select("run_at")
            .distinct()
            .join(known_runs, "run_at", "left_anti")
        )
        first_new_run = new_runs.agg(F.expr("unix_micros(min(run_at))")).first()[0]
        urls = new_observations.filter("url IS NOT NULL").select("url")
        if first_new_run is not None:
            candidate_periods = history.filter(
                f"valid_to IS NULL OR unix_micros(valid_to) > {first_new_run}"
            )
            urls = urls.union(candidate_periods.select("url"))
        return urls.distinct()


def records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated record table and upsert the later crawl runs into it."""
    work_dir = new_scratch_path(spark, "upsert")
    table = VersionedTable(spark, f"{work_dir}/records")
    table.publish(deduplicate_engines(load(spark, data_dir, "cars")))
    return upsert_records(
        table, _lines(spark, data_dir), f"{work_dir}/quarantine"
    ).drop("line_id")


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level diff between consecutive crawl runs."""
    return diff_runs(_lines(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-100 ranks between consecutive runs, including cars that enter or leave the list."""
    return track_ranks(_lines(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the record history incrementally from two batches split by ``line_id``."""
    history = RecordHistory(spark, new_scratch_path(spark, "history"))
    for batch in split_into_ranges(_lines(spark, data_dir), "line_id", 2):
        history.load(batch)
    return history.read()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "car_lines", spread=True)
