"""Snapshot link analysis: page lookups, hierarchy traversal, broken links and orphan pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG, SiteCatalog
from carsift.functions.sql import exprs, literal, quoted
from carsift.functions.urls import resolve_link, extract_path
from carsift.operators.extraction import raise_on_errors, filter_stored_pages
from carsift.operators.joins import fits_broadcast, join_lookup
from carsift.operators.ordering import repeat_rows
from carsift.operators.walk import (
    explode_links,
    extract_links,
    find_missing_listings,
    union_frontiers,
    walk_catalog,
)
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load


def lookup_pages(
    requests: DataFrame, pages: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up each request's stored page by an exact match on site and path.

    An empty body counts as ``found``; a null body does not. If ``strict``, raise when a page is not found.
    """
    request_urls = requests.selectExpr("request_id", "concat(site, path) AS url")
    join_keys = request_urls.select("url")
    can_broadcast = fits_broadcast(join_keys)
    stored = (
        filter_stored_pages(pages).join(F.broadcast(join_keys), "url", "left_semi")
        if can_broadcast
        else filter_stored_pages(pages)
    )
    digests = stored.selectExpr("url", "fetched_at", "sha2(html, 256) AS html_sha256")
    resolved = join_lookup(
        request_urls, digests, ["url"], "left", can_broadcast
    ).selectExpr(
        "request_id",
        "url",
        "html_sha256 IS NOT NULL AS found",
        "fetched_at",
        "html_sha256",
    )
    if strict:
        resolved = materialize(resolved, "resolved")
        raise_on_errors(resolved.filter("NOT found").select("request_id", "url"))
    return resolved


def materialize_links(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Materialize the links of every stored page so that downstream steps do not reread the HTML."""
    return materialize(extract_links(pages, catalog), "links")


def list_routes(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG, strict: bool = False
) -> DataFrame:
    """Return one row per route from an index page to an engine, with its path at every level.

    A missing intermediate page drops its branch, or raises an error if ``strict``.
    """
    linked_pages = materialize_links(pages, catalog)
    levels = [level.name for level in catalog.levels]
    frontiers = walk_catalog(linked_pages, catalog, trace=levels)
    if strict:
        raise_on_errors(
            find_missing_listings(union_frontiers(frontiers), linked_pages, catalog)
        )
    routes = frontiers[levels[-1]].select(
        "site", *(f"{level}_path" for level in levels), "routes"
    )
    return repeat_rows(routes, "routes")


def describe_levels(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Return each level's distinct paths with their route counts and traversal outcomes."""
    linked_pages = materialize_links(pages, catalog)
    has_links_exprs = (
        f"size({quoted(level.container)}) > 0 AS lists_{level.name}"
        for level in catalog.levels
    )
    page_flags = linked_pages.selectExpr("url", "true AS stored", *has_links_exprs)
    outcome_cases = " ".join(
        f"WHEN level = {literal(level.name)} THEN IF(lists_{next_level.name}, "
        f"'expanded', {literal('passed' if next_level.optional else 'dropped')})"
        for level, next_level in zip(catalog.levels, catalog.levels[1:])
    )
    frontiers = union_frontiers(walk_catalog(linked_pages, catalog)).join(
        page_flags, "url", "left"
    )
    return frontiers.selectExpr(
        "site",
        "level",
        "path",
        "IF(stored, routes, routes - passed) AS routes",  # Exclude pass-through routes for missing pages.
        f"CASE WHEN stored IS NULL THEN 'missing' {outcome_cases} ELSE 'found' END AS outcome",
    ).filter("routes > 0")


def find_broken_links(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return link targets that are not stored, with counts of their inbound links and source pages."""
    linked_pages = materialize_links(pages, catalog)
    targets = (
        explode_links(linked_pages, catalog)
        .groupBy(resolve_link().alias("target"))
        .agg(
            *exprs(
                "count(*) AS links",
                "count(DISTINCT url) AS sources",
                "min(url) AS first_source",
            )
        )
    )
    missing = targets.join(
        linked_pages.selectExpr("url AS target"), "target", "left_anti"
    )
    return missing.join(
        pages.selectExpr("url AS target", "true AS known"), "target", "left"
    ).selectExpr(
        "target",
        "IF(known, 'no_body', 'absent') AS reason",
        "links",
        "sources",
        "first_source",
    )


def find_orphans(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Return unreachable stored engine pages, with their linking page count and first linking page."""
    linked_pages = materialize_links(pages, catalog)
    leaf_level = catalog.levels[-1]
    reachable = walk_catalog(linked_pages, catalog)[leaf_level.name].selectExpr(
        "concat(site, path) AS url"
    )
    inbound_links = (
        linked_pages.selectExpr(
            "url", f"explode(array_distinct({quoted(leaf_level.container)})) AS href"
        )
        .select(resolve_link().alias("url"), F.expr("url AS source"))
        .groupBy("url")
        .agg(*exprs("count(*) AS sources", "min(source) AS first_linking_page"))
    )
    orphans = (
        linked_pages.filter(catalog.kinds[0].covers())
        .select("url")
        .join(reachable, "url", "left_anti")
    )
    return orphans.join(inbound_links, "url", "left").selectExpr(
        "url", "coalesce(sources, 0) AS linking_pages", "first_linking_page"
    )


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl request's page is stored, with its fetch time and digest."""
    return lookup_pages(
        load(spark, data_dir, "crawl_requests"), load(spark, data_dir, "site_pages")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's catalogue links as a table, numbered in document order."""
    return publish(
        explode_links(extract_links(_snapshot(spark, data_dir))),
        new_scratch_path(spark, "links"),
    )


def catalog_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route through brand, model, generation and version to an engine."""
    return list_routes(_snapshot(spark, data_dir))


def walk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier at each traversal level, showing where branches pass through or end."""
    return describe_levels(_snapshot(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue link targets that are missing from the snapshot and still need fetching."""
    return find_broken_links(_snapshot(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored engine pages that are missing from the records because they are unreachable."""
    return find_orphans(_snapshot(spark, data_dir))


def brand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand links on each site's index page."""
    index_path = CAR_CATALOG.index_path
    index_pages = load(spark, data_dir, "site_pages").filter(
        F.col("url").endswith(index_path) & (extract_path() == index_path)
    )
    return walk_catalog(extract_links(index_pages))["brand"].select(
        "site", "path", "routes"
    )


def model_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's model links, dropping brands that have none."""
    return _frontier(spark, data_dir, "model")


def generation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's generation links, falling back to its own path if it has none."""
    return _frontier(spark, data_dir, "generation")


def version_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation's version links, falling back to its own path if it has none."""
    return _frontier(spark, data_dir, "version")


def engine_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's engine links, dropping versions that have none."""
    return _frontier(spark, data_dir, "engine")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "site_pages", spread=True)


def _frontier(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return (
        walk_levels(spark, data_dir)
        .filter(f"level = {literal(level)}")
        .select("site", "path", "routes")
    )
