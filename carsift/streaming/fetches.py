"""Streaming jobs over the fetch log of a running crawl."""

from datetime import timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG
from carsift.functions.fetches import (
    IS_DEFINITIVE,
    FETCH_ORDER,
    IS_GONE,
    IS_REDIRECT,
    IS_SUCCESSFUL,
)
from carsift.functions.sql import all_of, exprs, listed, literal
from carsift.functions.urls import resolve_link, extract_site
from carsift.operators.extraction import extract_matches, filter_stored_pages
from carsift.operators.joins import fits_broadcast, join_lookup, anti_join_large_table
from carsift.operators.ordering import earliest_per_key, latest_per_key
from carsift.operators.records import (
    engine_key,
    filter_engine_pages,
    join_pages,
    page_values,
)
from carsift.sources.folders import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from carsift.sources.tables import load
from carsift.streaming.job import StreamJob, replay
from carsift.streaming.state import KeyedState, StateTable, Transform

_PAGE_KINDS = [kind.name for kind in CAR_CATALOG.kinds]
_TIME_SPAN = tuple(
    f"coalesce(unix_micros({agg_func}(fetched_at)), 0)" for agg_func in ("min", "max")
)
_HEALTH_COUNTS = {
    "fetches": "true",
    "successful": IS_SUCCESSFUL,
    "redirected": IS_REDIRECT,
    "gone": IS_GONE,
    "failed": f"NOT {IS_DEFINITIVE}",
    "late": "unix_micros(logged_at) - unix_micros(fetched_at) > 3600000000",
}


def pair_visits(fetches: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match each spec page fetch to the next fetch of each companion page within ``tolerance``.

    This is a sort-based forward as-of join, which avoids generating all candidate pairs.
    Time is bucketed into intervals of ``tolerance``, and each companion fetch is assigned to its
    own bucket and the previous one. This limits skew by spreading a continuously polled page
    over one window partition per bucket.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    bucket_expr = f"unix_micros(fetched_at) DIV {tolerance_micros}"
    stack_args = listed(f"{literal(kind)}, {kind}_url" for kind in _PAGE_KINDS[1:])
    visits_df = filter_engine_pages(
        fetches.select("fetch_id", "url", "fetched_at").distinct()
    ).selectExpr(
        "fetch_id",
        "url",
        "fetched_at",
        f"{bucket_expr} AS slot",
        f"stack({len(_PAGE_KINDS) - 1}, {stack_args}) AS (kind, page)",
    )
    candidates_df = (
        fetches.filter(~CAR_CATALOG.kinds[0].covers())
        .groupBy("url", "fetched_at")
        .agg(
            F.expr(
                "struct(unix_micros(fetched_at) AS at, min(fetch_id) AS id) AS offer"
            )
        )
        .selectExpr(
            "url AS page",
            "fetched_at",
            "offer",
            f"explode(array({bucket_expr}, {bucket_expr} - 1)) AS slot",
        )
    )
    window_spec = "PARTITION BY page, slot ORDER BY fetched_at DESC, offer IS NULL ROWS UNBOUNDED PRECEDING"
    within_tolerance = f"next.at - unix_micros(fetched_at) <= {tolerance_micros}"
    fetch_id_exprs = (
        f"max(next.id) FILTER (WHERE kind = '{kind}' AND {within_tolerance}) AS {kind}_fetch_id"
        for kind in _PAGE_KINDS[1:]
    )
    return (
        visits_df.unionByName(candidates_df, allowMissingColumns=True)
        .selectExpr("*", f"last(offer, true) OVER ({window_spec}) AS next")
        .filter("offer IS NULL")
        .groupBy("fetch_id", "url", "fetched_at")
        .agg(*exprs(*fetch_id_exprs))
    )


class LiveRecords(StreamJob):
    """Maintains each page's latest values and a record for each engine whose pages are all fetched."""

    source = "page_fetches"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._newest = partial(latest_per_key, key=["url"], order=FETCH_ORDER)
        self.pages = KeyedState(spark, f"{location}/pages", "engine", self._newest)
        self.records = StateTable(
            spark, f"{location}/records", _latest_batch_resolver("url")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_fetches_df = self._newest(
            _filter_engine_page_fetches(batch_df).select("url", *FETCH_ORDER, "html")
        )
        incoming_df = self.pages.add(
            page_values(latest_fetches_df).withColumn("engine", engine_key()), batch_id
        )
        pages_df = materialize(self.pages.lookup(incoming_df, batch_id), "pages")
        engines_df = join_pages(
            filter_engine_pages(pages_df.select("url")), pages_df, carry=["fetched_at"]
        )
        as_of_expr = (
            f"greatest({listed(f'{kind}_fetched_at' for kind in _PAGE_KINDS)}) AS as_of"
        )
        complete_df = engines_df.filter(all_of(f"{kind}_found" for kind in _PAGE_KINDS))
        self.records.add(
            complete_df.selectExpr(
                *CAR_CATALOG.columns, as_of_expr, f"{batch_id}L AS batch"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.records.read().drop("batch")


class VisitPairing(StreamJob):
    """Matches visits to their companion fetches, updating a match when an earlier fetch arrives late.

    Each batch recomputes only the visits for its engines whose match windows overlap its time range.
    """

    source = "page_fetches"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tolerance: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, location)
        self._patience = tolerance
        self.fetches = StateTable(spark, f"{location}/fetches")
        self.visits = StateTable(
            spark, f"{location}/visits", _latest_batch_resolver("fetch_id")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fetches_df = _filter_engine_page_fetches(batch_df).select(
            "fetch_id", "url", "fetched_at", engine_key().alias("engine")
        )
        incoming_df = self.fetches.add(fetches_df, batch_id)
        start_micros, end_micros = incoming_df.agg(*exprs(*_TIME_SPAN)).first()
        tolerance_micros = self._patience // timedelta(microseconds=1)
        in_range_df = self.fetches.read(up_to=batch_id).filter(
            _fetched_between(
                start_micros - tolerance_micros, end_micros + tolerance_micros
            )
        )
        engine_keys_df = incoming_df.select("engine").distinct()
        affected_df = join_lookup(
            in_range_df,
            engine_keys_df,
            ["engine"],
            "left_semi",
            fits_broadcast(incoming_df),
        )
        visits_df = pair_visits(affected_df, self._patience).filter(
            _fetched_between(start_micros - tolerance_micros, end_micros)
        )
        self.visits.add(visits_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id)

    def result(self) -> DataFrame:
        return self.visits.read().drop("batch")


class EngineDiscovery(StreamJob):
    """Maintains a crawl frontier of engine URLs linked from fetched listings but missing from ``snapshot``.

    Each URL is enqueued in ``frontier`` once. If an earlier occurrence of a queued URL arrives
    late, it is written to ``corrections``.
    """

    source = "page_fetches"

    def __init__(self, spark: SparkSession, location: str, snapshot: DataFrame):
        super().__init__(spark, location)
        self._stored_urls = materialize(
            filter_stored_pages(snapshot).select("url"), "stored"
        )
        self._earliest = partial(
            earliest_per_key, key=["url"], order=["first_seen", "found_on"]
        )
        self.frontier = KeyedState(spark, f"{location}/frontier", "url")
        self.corrections = StateTable(spark, f"{location}/corrections", self._earliest)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listings_df = batch_df.filter(IS_SUCCESSFUL).select("url", "fetched_at", "html")
        links_df = extract_matches(listings_df, [CAR_CATALOG.levels[-1].links])
        resolved_links_df = links_df.filter("text <> ''").select(
            resolve_link(href="text"), "fetched_at", "url"
        )
        discovered_df = materialize(
            self._earliest(resolved_links_df.toDF("url", "first_seen", "found_on")),
            "listed",
        )
        missing_df = materialize(
            anti_join_large_table(discovered_df, self._stored_urls, ["url"]), "unstored"
        )
        queued_df = (
            self.frontier.lookup(missing_df, batch_id - 1)
            if batch_id
            else missing_df.limit(0)
        )
        joined_df = missing_df.join(
            queued_df.selectExpr("url", "struct(first_seen, found_on) AS queued"),
            "url",
            "left",
        )
        self.corrections.add(
            joined_df.filter("struct(first_seen, found_on) < queued").drop("queued"),
            batch_id,
        )
        self.frontier.add(joined_df.filter("queued IS NULL").drop("queued"), batch_id)

    def result(self) -> DataFrame:
        return self._earliest(self.frontier.read().unionByName(self.corrections.read()))


class FetchHealth(StreamJob):
    """Maintains deduplicated counts of fetch outcomes per site and UTC hour.

    A redelivered fetch has the same event time as the original, so deduplication only scans
    previously counted fetches within the batch's time range.
    """

    source = "page_fetches"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.counted = StateTable(spark, f"{location}/counted")
        self.hours = StateTable(spark, f"{location}/hours", _sum_by_hour)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes_df = batch_df.withColumn("site", extract_site()).selectExpr(
            "fetch_id",
            "fetched_at",
            "site",
            "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600)) AS hour_start",
            *(
                f"BIGINT({condition}) AS {name}"
                for name, condition in _HEALTH_COUNTS.items()
            ),
        )
        deduped_df, start_micros, end_micros = materialize_with_metrics(
            outcomes_df.distinct(), "outcomes", *_TIME_SPAN
        )
        if batch_id > 0:
            deduped_df = anti_join_large_table(
                deduped_df,
                self.counted.read(up_to=batch_id - 1).filter(
                    _fetched_between(start_micros, end_micros)
                ),
                ["fetch_id"],
            )
        self.hours.add(_sum_by_hour(self.counted.add(deduped_df, batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current engine records from fetched pages, regardless of arrival order."""
    return replay(LiveRecords(spark, new_scratch_path(spark, "records")), data_dir)


def stream_visit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each spec page fetch to its visit's fuel and rating fetches, exposing incomplete visits."""
    return replay(VisitPairing(spark, new_scratch_path(spark, "visits")), data_dir)


def stream_new_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the distinct engines that appear on recrawled listings but not in the snapshot."""
    snapshot_df = load(spark, data_dir, "site_pages")
    return replay(
        EngineDiscovery(spark, new_scratch_path(spark, "frontier"), snapshot_df),
        data_dir,
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, redirects, 404/410 responses, failures and late rows per site and hour."""
    return replay(FetchHealth(spark, new_scratch_path(spark, "health")), data_dir)


def _latest_batch_resolver(key: str) -> Transform:
    return partial(latest_per_key, key=[key], order=["batch"])


def _filter_engine_page_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.filter(IS_SUCCESSFUL).filter(
        reduce(or_, (kind.covers() for kind in CAR_CATALOG.kinds))
    )


def _fetched_between(start_micros: int, end_micros: int) -> str:
    return f"fetched_at >= timestamp_micros({start_micros}) AND fetched_at <= timestamp_micros({end_micros})"


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("site", "hour_start").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _HEALTH_COUNTS))
    )
