"""Plan the next crawl: find the pages to fetch for extraction and schedule the requests per site."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG, SiteCatalog
from carsift.functions.fetches import IS_GONE
from carsift.functions.sql import literal
from carsift.functions.urls import extract_site
from carsift.operators.extraction import match_fields
from carsift.operators.ordering import numbered_in_order
from carsift.operators.walk import union_frontiers, walk_catalog
from carsift.plans.recrawl import find_page_changes, parse_updated_snapshot
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import VersionedTable
from carsift.sources.tables import load

START = datetime(2024, 3, 31, tzinfo=UTC)
MAX_PAGE_AGE = timedelta(days=14)
CRAWL_DELAY = timedelta(seconds=1)


def find_required_pages(
    pages: DataFrame, fetches: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return each same-site ``url`` needed to extract the updated snapshot, with its ``site``.

    The fetch ``reason`` is 'stale' if the page is stored, 'gone' if it returned 404 or 410, and
    'missing' otherwise. ``last_seen`` is the timestamp of that stored copy or response.
    """
    changes = find_page_changes(pages, fetches)
    page_links = parse_updated_snapshot(
        pages,
        changes,
        lambda stored_pages: match_fields(stored_pages, catalog.link_fields),
    )
    page_links = materialize(page_links, "links")
    is_engine = F.col("level") == catalog.levels[-1].name
    page_urls = F.when(
        is_engine, F.array(*catalog.page_urls("site", "path").values())
    ).otherwise(F.array("url"))
    reachable_urls = union_frontiers(walk_catalog(page_links, catalog)).select(
        "site", F.explode(page_urls).alias("url")
    )
    index_urls = pages.select(extract_site().alias("site")).selectExpr(
        "site", f"concat(site, {literal(catalog.index_path)})"
    )
    gone_pages = (
        fetches.filter(IS_GONE).groupBy("url").agg(F.max("fetched_at").alias("gone_at"))
    )
    reason_expr = "CASE WHEN fetched_at IS NOT NULL THEN 'stale' WHEN gone_at IS NOT NULL THEN 'gone' ELSE 'missing' END"
    return (
        reachable_urls.union(index_urls)
        .filter(extract_site() == F.col("site"))
        .select("url")
        .distinct()
        .join(page_links.select("url", "fetched_at"), "url", "left")
        .join(gone_pages, "url", "left")
        .withColumn("site", extract_site())
        .selectExpr(
            "url",
            "site",
            f"{reason_expr} AS reason",
            "coalesce(fetched_at, gone_at) AS last_seen",
        )
    )


def plan_recrawl(
    pages: DataFrame,
    fetches: DataFrame,
    output_path: str,
    start: datetime = START,
    max_age: timedelta = MAX_PAGE_AGE,
    crawl_delay: timedelta = CRAWL_DELAY,
) -> DataFrame:
    """Replace the plan at ``output_path`` with required pages unseen or older than ``max_age``, partitioned by site.

    ``slot`` is a page's 1-based position in its site's queue: never-seen pages first, then oldest first.
    Consecutive ``due_at`` times are ``crawl_delay`` apart to rate-limit requests to each site.
    """
    needs_fetch = F.col("last_seen").isNull() | (F.col("last_seen") < start - max_age)
    due_pages = materialize(
        find_required_pages(pages, fetches).filter(needs_fetch), "due"
    )
    offset_micros = (F.col("slot") - 1) * (crawl_delay // timedelta(microseconds=1))
    due_at = F.timestamp_micros(F.unix_micros(F.lit(start)) + offset_micros)
    with numbered_in_order(due_pages, ["last_seen", "url"], ["site"], "slot") as queues:
        scheduled_pages = queues.withColumn("due_at", due_at).sortWithinPartitions(
            "site", "slot"
        )
        plan = VersionedTable(pages.sparkSession, output_path, split_by="site").publish(
            scheduled_pages
        )
    return plan.select("url", "site", "slot", "due_at", "reason", "last_seen")


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rate-limited queue per site of the missing and stale pages needed for extraction."""
    pages = load(spark, data_dir, "site_pages", spread=True)
    fetches = load(spark, data_dir, "page_fetches")
    return plan_recrawl(pages, fetches, new_scratch_path(spark, "plan"))
