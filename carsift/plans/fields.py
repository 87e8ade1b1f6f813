"""Extract fields from stored pages as raw matches, one table per page type, or one record per request."""

from pyspark.sql import DataFrame, SparkSession

from carsift.catalog import (
    CAR_CATALOG,
    FUEL_PAGE,
    RATING_PAGE,
    SPEC_PAGE,
    SiteCatalog,
    FieldRule,
)
from carsift.functions.markup import Selector
from carsift.operators.extraction import (
    extract_matches,
    extract_page_table,
    filter_stored_pages,
)
from carsift.operators.joins import fits_broadcast, join_lookup
from carsift.operators.records import (
    filter_engine_pages,
    join_pages,
    page_values,
    read_engine_records,
    with_page_urls,
)
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

# Example of user-defined rules, for generic article pages.
ARTICLE_RULES = (
    FieldRule("nav_link", Selector("a", inside="nav", attribute="href")),
    FieldRule("heading", Selector("h1")),
    FieldRule("ad", Selector("div.ad")),
)


def read_requested_records(
    requests: DataFrame, pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return the record for each request, with its companion URLs and ``*_found`` flags.

    Lookups are deduplicated by (site, path), so each record is extracted only once.
    """
    request_keys = materialize(
        requests.filter("path IS NOT NULL").select("site", "path").distinct(),
        "addresses",
    )
    records = read_engine_records(with_page_urls(request_keys, catalog), pages, catalog)
    joined = join_lookup(
        requests, records, ["site", "path"], "left", small=fits_broadcast(request_keys)
    )
    return joined.selectExpr(
        "request_id",
        *catalog.columns,
        *(f"{kind.name}_url" for kind in catalog.kinds[1:]),
        *(f"{kind.name}_found IS TRUE AS {kind.name}_found" for kind in catalog.kinds),
    )


def read_stored_engines(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return one record per stored engine page, linked or not, with ``*_found`` flags for its companion pages."""
    return assemble_engines(page_values(pages.select("url", "html"), catalog), catalog)


def assemble_engines(
    values: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Build the same records as ``read_stored_engines`` from already parsed page values."""
    values = materialize(values, "values")
    joined = join_pages(
        filter_engine_pages(values.select("url"), catalog), values, catalog
    )
    return joined.select(
        *catalog.columns, *(f"{kind.name}_found" for kind in catalog.kinds[1:])
    )


def page_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every labelled value and heading in the snapshot as a long-format table, in document order."""
    pages = filter_stored_pages(
        load(spark, data_dir, "site_pages", spread=True)
    ).select("url", "html")
    return publish(
        extract_matches(pages, CAR_CATALOG.fields), new_scratch_path(spark, "matches")
    )


def custom_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links, headings and ads from article pages using custom rules."""
    pages = filter_stored_pages(load(spark, data_dir, "pages", spread=True)).select(
        "page_id", "html"
    )
    return extract_matches(pages, ARTICLE_RULES)


def spec_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and technical data from each spec page."""
    return extract_page_table(
        load(spark, data_dir, "site_pages", spread=True), SPEC_PAGE
    )


def fuel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract owner-reported consumption from each fuel page: the primary fuel first, then LPG."""
    return extract_page_table(
        load(spark, data_dir, "site_pages", spread=True), FUEL_PAGE
    )


def rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the mean owner rating and rating count from each rating page."""
    return extract_page_table(
        load(spark, data_dir, "site_pages", spread=True), RATING_PAGE
    )


def requested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of specs, fuel consumption and ratings for each crawl request."""
    return read_requested_records(
        load(spark, data_dir, "crawl_requests"),
        load(spark, data_dir, "site_pages", spread=True),
    )


def companion_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spec, fuel and rating URLs that a crawler must fetch for each request."""
    return with_page_urls(load(spark, data_dir, "crawl_requests")).drop("site", "path")


def companion_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored spec page, linked or not, with its fuel and rating pages."""
    return read_stored_engines(load(spark, data_dir, "site_pages", spread=True))
