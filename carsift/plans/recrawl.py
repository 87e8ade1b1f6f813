"""Incrementally update pages and records from the recrawl log, and plan the next fetches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.fetches import IS_DEFINITIVE, FETCH_ORDER, IS_GONE, IS_SUCCESSFUL
from carsift.functions.sql import exprs, listed
from carsift.operators.extraction import filter_stored_pages
from carsift.operators.joins import (
    KeyBloomFilter,
    broadcast_if_small,
    join_lookup,
    exclude_keys,
)
from carsift.operators.ordering import latest_per_key
from carsift.operators.records import engine_key, record_struct_sql, page_values
from carsift.plans.fields import assemble_engines, read_stored_engines
from carsift.schema import RECORD_COLUMNS
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import VersionedTable, publish
from carsift.sources.tables import load


def find_page_changes(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Materialize and return the fetches that change the snapshot, one per URL, with an ``action``.

    A URL's latest success, 404 or 410 applies if it is newer than the stored page. Other
    outcomes are ignored, so an error page never replaces content.
    """
    applicable_fetches = fetches.filter(f"{IS_SUCCESSFUL} OR {IS_GONE}").selectExpr(
        "url", *FETCH_ORDER, f"IF({IS_SUCCESSFUL}, html, NULL) AS html"
    )
    existing_pages = pages.selectExpr("url", "brand", "fetched_at AS stored_at")
    action_expr = "CASE WHEN html IS NULL THEN 'deleted' WHEN stored_at IS NULL THEN 'inserted' ELSE 'replaced' END"
    newer_fetches = (
        latest_per_key(applicable_fetches, ["url"], FETCH_ORDER)
        .join(existing_pages, "url", "left")
        .filter("stored_at IS NULL OR stored_at < fetched_at")
    )
    return materialize(
        newer_fetches.selectExpr(
            "url", "brand", "fetched_at", "html", f"{action_expr} AS action"
        ),
        "changes",
    )


def apply_page_changes(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the snapshot with ``changes`` applied. Unchanged pages bypass the shuffle."""
    unchanged_pages = exclude_keys(pages, changes.select("url"))
    return unchanged_pages.withColumn("action", F.lit("kept")).unionByName(
        changes.filter("action <> 'deleted'")
    )


def parse_updated_snapshot(
    pages: DataFrame, changes: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the snapshot and ``changes``, then merge the results by ``url``. Parsing first avoids shuffling HTML."""
    parsed_pages, parsed_changes = (
        parse(filter_stored_pages(df).select("url", "fetched_at", "html"))
        for df in (pages, changes)
    )
    return parsed_pages.join(
        broadcast_if_small(changes.select("url")), "url", "left_anti"
    ).unionByName(parsed_changes)


def merge_snapshot(pages: DataFrame, fetches: DataFrame, output_path: str) -> DataFrame:
    """Publish the updated snapshot to ``output_path``, which may also be the source path of ``pages``."""
    return publish(
        apply_page_changes(pages, find_page_changes(pages, fetches)), output_path
    )


def refresh_records(
    table: VersionedTable, pages: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Incrementally refresh the stored records of ``pages`` from a recrawl and return the diff.

    Only engines with a changed spec, fuel or rating page are re-extracted. ``change`` is 'added',
    'changed' or 'removed'; a removed record retains its old values.
    """
    changes = find_page_changes(pages, fetches)
    affected_engine_filter = KeyBloomFilter(
        changes.select(engine_key().alias("engine"))
    )

    def filter_affected_engines(df: DataFrame) -> DataFrame:
        return affected_engine_filter.possible(
            df.withColumn("engine", engine_key()), "engine"
        )

    stored_records = table.read()
    old_records = filter_affected_engines(stored_records).selectExpr(
        "url", record_struct_sql("old")
    )
    parsed_values = parse_updated_snapshot(
        filter_affected_engines(pages), changes, page_values
    )
    new_records = assemble_engines(parsed_values).selectExpr(
        "url", record_struct_sql("new")
    )
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    changed_pairs = old_records.join(new_records, "url", "full").filter(
        "NOT old <=> new"
    )
    classified_changes = changed_pairs.selectExpr(
        "url", "coalesce(new, old) AS record", change_expr
    )
    record_diff = materialize(
        classified_changes.select("url", "record.*", "change"), "differences"
    )

    unchanged_records = exclude_keys(stored_records, record_diff.select("url"))
    table.publish(
        unchanged_records.unionByName(
            record_diff.filter("change <> 'removed'").drop("change")
        )
    )
    return record_diff


def find_failing_urls(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return URLs whose latest fetch failed, with the count and start time of their consecutive failures."""
    classified_fetches = fetches.selectExpr(
        "url",
        record_struct_sql("at", FETCH_ORDER),
        "status",
        f"{IS_DEFINITIVE} AS answered",
        f"{IS_SUCCESSFUL} AS successful",
    )
    attempts = materialize(classified_fetches, "attempts")
    outcomes = attempts.groupBy("url").agg(
        *exprs(
            "max_by(answered, at) AS ends_answered",
            "max_by(status, at) AS last_status",
            "max(IF(answered, at, NULL)) AS last_answer",
            "bool_or(successful) AS succeeded",
        )
    )
    stored_urls = filter_stored_pages(pages).selectExpr("url", "true AS stored")
    failing_urls = outcomes.filter("NOT ends_answered").join(stored_urls, "url", "left")
    failing_urls = failing_urls.selectExpr(
        "url", "last_answer", "last_status", "succeeded OR stored IS TRUE AS has_copy"
    )
    return (
        join_lookup(
            attempts.filter("NOT answered").select("url", "at"),
            materialize(failing_urls, "failing"),
            ["url"],
        )
        .filter("last_answer IS NULL OR at > last_answer")
        .groupBy("url", "last_status", "has_copy")
        .agg(
            *exprs(
                "count(DISTINCT at.fetch_id) AS failures",
                "min(at.fetched_at) AS failing_since",
            )
        )
        .select("url", "failures", "failing_since", "last_status", "has_copy")
    )


def measure_page_changes(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Count content changes between consecutive observations of each successfully fetched URL.

    Content is compared by hash. To limit skew from heavily polled pages, rows are partitioned by
    URL and hour: changes are counted within each hour, then across hour boundaries.
    """
    content_hash_expr = "unhex(sha2(html, 256)) AS content"
    fetched_hashes = (
        fetches.filter(IS_SUCCESSFUL)
        .selectExpr("url", *FETCH_ORDER, content_hash_expr)
        .distinct()
    )
    # A null fetch_id sorts the stored page before fetches with the same timestamp.
    stored_hashes = filter_stored_pages(pages).selectExpr(
        "url", "fetched_at", "BIGINT(NULL) AS fetch_id", content_hash_expr
    )
    fetched_hashes = materialize(fetched_hashes, "fetched")
    stored_hashes = materialize(
        stored_hashes.join(fetched_hashes.select("url").distinct(), "url"), "stored"
    )
    observations = fetched_hashes.unionByName(stored_hashes)

    order_by = listed(FETCH_ORDER)
    hourly_stats = (
        observations.selectExpr("*", "unix_seconds(fetched_at) DIV 3600 AS hour")
        .selectExpr(
            "*",
            f"content <> lag(content) OVER (PARTITION BY url, hour ORDER BY {order_by}) AS changed",
        )
        .groupBy("url", "hour")
        .agg(
            *exprs(
                "count(*) AS observations",
                "count_if(changed) AS changes",
                "max(IF(changed, fetched_at, NULL)) AS changed_at",
                "min(fetched_at) AS opened_at",
                f"min_by(content, struct({order_by})) AS opening",
                f"max_by(content, struct({order_by})) AS closing",
            )
        )
    )
    change_stats = (
        hourly_stats.selectExpr(
            "*",
            "opening <> lag(closing) OVER (PARTITION BY url ORDER BY hour) AS opens_changed",
        )
        .groupBy("url")
        .agg(
            *exprs(
                "sum(observations) AS observations",
                "sum(changes) + count_if(opens_changed) AS changes",
                "max(coalesce(changed_at, IF(opens_changed, opened_at, NULL))) AS last_changed_at",
            )
        )
    )
    version_counts = observations.groupBy("url").agg(
        F.expr("count(DISTINCT content) AS versions")
    )
    return change_stats.join(version_counts, "url").select(
        "url", "observations", "changes", "versions", "last_changed_at"
    )


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetch log into the snapshot, publish it, and return its pages with their content hashes."""
    pages = load(spark, data_dir, "site_pages")
    fetches = load(spark, data_dir, "page_fetches")
    merged = merge_snapshot(pages, fetches, new_scratch_path(spark, "snapshot"))
    return merged.selectExpr(
        "url", "fetched_at", "sha2(html, 256) AS html_sha256", "action"
    )


def records_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot's records, refresh them from the fetch log, and return the diff."""
    pages = load(spark, data_dir, "site_pages", spread=True)
    table = VersionedTable(spark, new_scratch_path(spark, "records"))
    table.publish(read_stored_engines(pages).select(*RECORD_COLUMNS))
    return refresh_records(table, pages, load(spark, data_dir, "page_fetches"))


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frontier for restarting a crawl: the URLs whose latest fetch failed."""
    frontier = find_failing_urls(
        load(spark, data_dir, "page_fetches"), load(spark, data_dir, "site_pages")
    )
    return publish(frontier, new_scratch_path(spark, "frontier"))


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each page's content changes, for tuning its recrawl frequency."""
    return measure_page_changes(
        load(spark, data_dir, "page_fetches"), load(spark, data_dir, "site_pages")
    )
