"""Traverse a catalog's hierarchy as a fixed chain of joins over its link table.

Links form a multiset: a link listed twice gives two routes. The traversal tracks this as a count in
``routes`` instead of duplicating rows, so a heavily linked page is one row in every join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG, SiteCatalog, Level
from carsift.functions.sql import exprs, literal, quoted
from carsift.functions.urls import extract_path, extract_site
from carsift.operators.extraction import (
    explode_fields,
    match_fields,
    filter_stored_pages,
)
from carsift.operators.joins import fits_broadcast, salted_join
from carsift.sources.folders import materialize


def extract_links(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Return one row per stored page, with its ``url`` and the hrefs in each container class."""
    return match_fields(
        filter_stored_pages(pages).select("url", "html"), catalog.link_fields
    )


def explode_links(
    page_links: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Convert ``extract_links`` output to long format: url, container, pos and href."""
    containers = [rule.name for rule in catalog.link_fields]
    return explode_fields(page_links, containers, ["url"]).toDF(
        "url", "container", "pos", "href"
    )


def walk_catalog(
    page_links: DataFrame, catalog: SiteCatalog = CAR_CATALOG, trace: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Traverse the catalog from each site's index page and return the frontier of every level.

    A frontier has ``site``, ``path``, the number of ``routes`` to that path, and how many of them
    ``passed`` through from the parent level without following a link. Routes are also grouped
    by ``<level>_path`` for each level in ``trace``; otherwise, routes to the same page are merged.

    A missing page has no links. It can pass through optional levels but is dropped at a required one.
    """
    first_level, *remaining_levels = catalog.levels
    frontier = (
        _explode_level_links(
            page_links.filter(extract_path() == catalog.index_path), first_level
        )
        .groupBy(extract_site().alias("site"), F.expr("href AS path"))
        .agg(*exprs("count(*) AS routes", "0L AS passed"))
    )
    # Merged routes have one row per page, but many traced routes can share a page and skew the join.
    use_salting = bool(trace) and not fits_broadcast(explode_links(page_links, catalog))
    frontiers, keys = {}, ["site"]
    for level in (first_level, *remaining_levels):
        if level is not first_level:
            frontier = _expand_frontier(
                frontier,
                keys,
                _explode_level_links(page_links, level),
                level.optional,
                use_salting,
            )
        if level.name in trace:
            keys = [*keys, f"{level.name}_path"]
            frontier = frontier.selectExpr("*", f"path AS {level.name}_path")
        frontiers[level.name] = frontier
    return frontiers


def union_frontiers(frontiers: dict[str, DataFrame]) -> DataFrame:
    """Union the frontiers into one DataFrame, adding the ``level`` and the ``url`` of each path."""
    columns = ("site", "path", "concat(site, path) AS url", "routes", "passed")
    labelled = (
        frontier.selectExpr(f"{literal(name)} AS level", *columns)
        for name, frontier in frontiers.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def find_missing_listings(
    all_frontiers: DataFrame, page_links: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return the ``url`` of each frontier page above the last level that is missing from the snapshot."""
    listings = all_frontiers.filter(f"level <> {literal(catalog.levels[-1].name)}")
    return (
        listings.select("url")
        .distinct()
        .join(page_links.select("url"), "url", "left_anti")
    )


def _explode_level_links(page_links: DataFrame, level: Level) -> DataFrame:
    return page_links.selectExpr("url", f"explode({quoted(level.container)}) AS href")


def _expand_frontier(
    frontier: DataFrame,
    keys: Sequence[str],
    links: DataFrame,
    optional: bool,
    use_salting: bool,
) -> DataFrame:
    pages = frontier.selectExpr(*keys, "path", "routes", "concat(site, path) AS url")
    how = "left" if optional else "inner"
    if use_salting:
        joined = salted_join(materialize(pages, "routes"), links, ["url"], how)
    else:
        joined = pages.join(links, "url", how)
    agg_exprs = exprs(
        "sum(routes) AS routes", "sum(IF(href IS NULL, routes, 0)) AS passed"
    )
    return joined.groupBy(*keys, F.expr("coalesce(href, path) AS path")).agg(*agg_exprs)
