"""Streaming jobs over crawl output: JSON lines tagged with their line ID and run."""

from bisect import bisect_right
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from carsift.operators.distribution import unpivot
from carsift.operators.filters import apply_clauses
from carsift.operators.joins import anti_join_large_table
from carsift.operators.ordering import earliest_per_key, latest_per_key, get_top_k
from carsift.operators.profiles import match_profiles, prepare_profiles
from carsift.operators.records import LINE_ORDER, select_valid_records
from carsift.operators.report import format_report
from carsift.operators.scoring import (
    CutPoints,
    add_score,
    assign_points,
    compute_cut_points_from_histogram,
    compute_cut_points,
    ranking_order,
)
from carsift.plans.files import QUARANTINE_COLUMNS
from carsift.preferences import FAMILY_HATCHBACK, Preferences
from carsift.schema import RECORD_COLUMNS
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.jsonl import IS_VALID_LINE, IS_REJECTED_LINE, classify_lines
from carsift.sources.published import AppendTable, VersionedTable
from carsift.sources.tables import load
from carsift.streaming.job import StreamJob, replay
from carsift.streaming.state import KeyedState, StateTable


class JsonIngest(StreamJob):
    """Appends valid lines to the record table and quarantines rejected lines, each exactly once."""

    source = "car_lines"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.records = AppendTable(spark, f"{location}/records")
        self.quarantine = AppendTable(spark, f"{location}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify_lines(batch_df).persist()
        try:
            self.quarantine.append(
                classified_df.filter(IS_REJECTED_LINE).select(*QUARANTINE_COLUMNS),
                batch_id,
            )
            self.records.append(
                classified_df.filter(IS_VALID_LINE).select(
                    "line_id", "run_at", *RECORD_COLUMNS
                ),
                batch_id,
            )
        finally:
            classified_df.unpersist()

    def result(self) -> DataFrame:
        return self.records.read()


class LiveReport(StreamJob):
    """Maintains the latest record per URL and republishes the buyer's report after every batch.

    Each batch looks up its own URLs and writes only deltas to the shortlist and its merit
    histogram. If the cut points are unchanged and no top-k record is retracted, the new top k is
    computed incrementally from the previous one and the batch. Otherwise any score may have
    changed, so the entire shortlist is re-ranked.
    """

    source = "car_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        preferences: Preferences = FAMILY_HATCHBACK,
    ):
        super().__init__(spark, location)
        self._preferences = preferences
        self._newest = partial(latest_per_key, key=["url"], order=LINE_ORDER)
        self.records = KeyedState(spark, f"{location}/records", "url", self._newest)
        self.shortlist = StateTable(spark, f"{location}/shortlist", _consolidate_deltas)
        self.merits = StateTable(spark, f"{location}/merits", _consolidate_deltas)
        self.leaders = VersionedTable(spark, f"{location}/leaders")
        self.report = VersionedTable(spark, f"{location}/report")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.records.add(
            self._newest(select_valid_records(batch_df)), batch_id
        )
        previous_df = (
            materialize(self.records.lookup(incoming_df, batch_id - 1), "before")
            if batch_id
            else incoming_df.limit(0)
        )
        deltas_df = self._newest(previous_df.unionByName(incoming_df)).selectExpr(
            *RECORD_COLUMNS, "1L AS rows"
        )
        deltas_df = deltas_df.union(previous_df.selectExpr(*RECORD_COLUMNS, "-1L"))
        changes_df = self.shortlist.add(
            _consolidate_deltas(
                apply_clauses(deltas_df, self._preferences.requirements)
            ),
            batch_id,
        )

        criteria = self._preferences.scored_criteria
        self.merits.add(
            _consolidate_deltas(
                unpivot(changes_df, {c.name: c.merit() for c in criteria}, ["rows"])
            ),
            batch_id,
        )
        cut_points = compute_cut_points_from_histogram(
            self.merits.read(batch_id), criteria
        )
        points_df = assign_points(
            self._contenders(changes_df, cut_points, batch_id), criteria, cut_points
        )
        scored_df = add_score(points_df, self._preferences.terms)
        top_k_df = self.leaders.publish(
            get_top_k(scored_df, ranking_order(), self._preferences.top), batch_id
        )
        self.report.publish(format_report(top_k_df), batch_id)

    def result(self) -> DataFrame:
        return self.report.read().orderBy("no")

    def _contenders(
        self, changes_df: DataFrame, cut_points: CutPoints, batch_id: int
    ) -> DataFrame:
        if batch_id and cut_points == compute_cut_points_from_histogram(
            self.merits.read(batch_id - 1), self._preferences.scored_criteria
        ):
            previous_top_k_df = self.leaders.read_number(batch_id - 1).select(
                *RECORD_COLUMNS
            )
            if (
                changes_df.filter("rows < 0")
                .join(previous_top_k_df, "url", "left_semi")
                .isEmpty()
            ):
                return previous_top_k_df.union(
                    changes_df.filter("rows > 0").select(*RECORD_COLUMNS)
                )
        return self.shortlist.read(batch_id).select(*RECORD_COLUMNS)


class ArrivalScoring(StreamJob):
    """Scores incoming cars against fixed statistics computed from the ``baseline`` shortlist.

    The statistics (cut points and the rank of each attainable score) are saved on the first run
    and reused afterwards. Scoring is stateless and requires no shuffle.
    """

    source = "car_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        baseline: DataFrame,
        preferences: Preferences = FAMILY_HATCHBACK,
    ):
        super().__init__(spark, location)
        self._preferences = preferences
        stats_table = VersionedTable(spark, f"{location}/standards")
        stats_df = (
            stats_table.read()
            if stats_table.current_folder()
            else stats_table.publish(self._measure(baseline))
        )
        self._cuts = stats_df.select("cuts.*").first().asDict()
        self._places = stats_df.selectExpr("inline(places)")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        eligible_df = apply_clauses(
            classify_lines(stream_df).filter(IS_VALID_LINE),
            self._preferences.requirements,
        )
        points_df = assign_points(
            eligible_df, self._preferences.scored_criteria, self._cuts
        )
        ranked_df = add_score(points_df, self._preferences.terms).join(
            F.broadcast(self._places), "score"
        )
        output_df = ranked_df.select("line_id", "url", "score", "would_rank")
        return output_df.writeStream.format("parquet").option(
            "path", f"{self.location}/scored"
        )

    def result(self) -> DataFrame:
        schema = "line_id bigint, url string, score double, would_rank bigint"
        return self.spark.read.schema(schema).parquet(f"{self.location}/scored")

    def _measure(self, baseline: DataFrame) -> DataFrame:
        """Compute the baseline statistics as one row, whose size depends only on the scales and terms."""
        shortlist_df = apply_clauses(baseline, self._preferences.requirements)
        criteria = self._preferences.scored_criteria
        cut_points = compute_cut_points(shortlist_df, criteria)
        scored_df = add_score(
            assign_points(shortlist_df, criteria, cut_points), self._preferences.terms
        )
        score_counts = dict(sorted(scored_df.groupBy("score").count().collect()))
        scores = list(score_counts)
        cumulative_counts = list(accumulate(score_counts.values(), initial=0))
        rank_lookup = [
            {
                "score": score,
                "would_rank": 1
                + cumulative_counts[-1]
                - cumulative_counts[bisect_right(scores, score)],
            }
            for score in self._preferences.attainable_scores()
        ]
        return self.spark.createDataFrame(
            pa.table({"cuts": [cut_points], "places": [rank_lookup]})
        )


class ProfileAlerts(StreamJob):
    """Emits one alert per profile and matching car whose URL is not in ``known_cars``.

    Batches must arrive in line ID order so that the first match seen is the earliest.
    """

    source = "car_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        known_cars: DataFrame,
        profiles: DataFrame,
    ):
        super().__init__(spark, location)
        self._known_urls = materialize(known_cars.select("url").distinct(), "known")
        self._profiles = prepare_profiles(profiles)
        self.alerts = KeyedState(spark, f"{location}/alerts", "url")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["profile_id", "url"]
        incoming_df = materialize(select_valid_records(batch_df), "arrived")
        matches_df = match_profiles(
            anti_join_large_table(incoming_df, self._known_urls, ["url"]),
            self._profiles,
        )
        alerts_df = earliest_per_key(
            matches_df.select(*dedup_keys, "line_id", "run_at", "name"),
            dedup_keys,
            ["line_id"],
        )
        if batch_id > 0:
            alerts_df = materialize(alerts_df, "matches")
            alerts_df = alerts_df.join(
                self.alerts.lookup(alerts_df, batch_id - 1), dedup_keys, "left_anti"
            )
        self.alerts.add(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming crawl lines into the Parquet record table exactly once."""
    return replay(JsonIngest(spark, new_scratch_path(spark, "ingest")), data_dir)


def stream_best_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the top-100 report up to date as incoming crawl records are upserted."""
    return replay(LiveReport(spark, new_scratch_path(spark, "report")), data_dir)


def stream_scored_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record on arrival and compute the rank it would have in the baseline ranking."""
    return replay(
        ArrivalScoring(
            spark, new_scratch_path(spark, "arrivals"), load(spark, data_dir, "cars")
        ),
        data_dir,
    )


def stream_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved buyer profile for each new car that matches its filters."""
    cars_df = load(spark, data_dir, "cars")
    profiles_df = load(spark, data_dir, "buyer_profiles")
    return replay(
        ProfileAlerts(spark, new_scratch_path(spark, "alerts"), cars_df, profiles_df),
        data_dir,
    )


def _consolidate_deltas(signed: DataFrame) -> DataFrame:
    """Sum the signed ``rows`` counts, grouped by all other columns, and drop groups that net to zero."""
    return (
        signed.groupBy(*signed.drop("rows").columns)
        .agg(F.sum("rows").alias("rows"))
        .filter("rows <> 0")
    )
