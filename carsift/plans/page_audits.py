"""Extraction rule audits to detect layout changes, which silently produce null values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import (
    CAR_CATALOG,
    FUEL_PAGE,
    PARAMETER,
    SPEC_PAGE,
    SiteCatalog,
    FieldRule,
    PageKind,
)
from carsift.functions.markup import Selector
from carsift.functions.sql import exprs, listed, literal, quoted
from carsift.functions.urls import extract_site
from carsift.operators.extraction import (
    match_elements,
    match_fields,
    filter_stored_pages,
)
from carsift.operators.ordering import get_top_k_per_group
from carsift.sources.folders import materialize
from carsift.sources.tables import load

_BRAND = "coalesce(brand, '') AS brand"


def measure_coverage(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Count, per brand and field, the pages of the field's kind where it is matched, repeated or empty."""
    page_kind = F.coalesce(
        *(F.when(kind.covers(), kind.name) for kind in catalog.kinds)
    )
    classified_pages = filter_stored_pages(pages).select(
        F.expr(_BRAND), page_kind.alias("page_kind"), "html"
    )
    matched = match_fields(
        classified_pages.filter("page_kind IS NOT NULL"), catalog.fields
    )
    stack_rows = [
        f"{literal(kind.name)}, {literal(rule.name)}, {quoted(rule.name)}"
        for kind in catalog.kinds
        for rule in kind.fields
    ]
    return (
        matched.selectExpr(
            "brand",
            "page_kind",
            f"stack({len(stack_rows)}, {listed(stack_rows)}) AS (kind, field, texts)",
        )
        .filter("kind = page_kind")
        .groupBy("brand", "field")
        .agg(
            *exprs(
                "count(*) AS pages",
                "count_if(size(texts) > 0) AS matched",
                "count_if(size(texts) > 1) AS repeated",
                "count_if(get(texts, 0) = '') AS empty_first",
            )
        )
        .selectExpr("*", "matched / pages AS coverage")
    )


def find_unmapped_labels(
    pages: DataFrame, kind: PageKind = SPEC_PAGE, selector: Selector = PARAMETER
) -> DataFrame:
    """Count occurrences, pages and sites per label for ``selector`` matches not mapped to a field of ``kind``."""
    matched = match_elements(
        filter_stored_pages(pages, kind).select("url", "html"),
        [*kind.fields, FieldRule("any", selector)],
    )
    mapped_positions_sql = (
        f"concat({listed(f'{quoted(rule.name)}.order' for rule in kind.fields)})"
    )
    return (
        matched.selectExpr("url", "`any`", f"{mapped_positions_sql} AS read")
        .selectExpr("url", "read", "inline(`any`)")
        .filter("NOT array_contains(read, `order`)")
        .groupBy("label", "url")
        .agg(*exprs("count(*) AS occurrences", "min(text) AS example"))
        .withColumn("site", extract_site())
        .groupBy("label")
        .agg(
            *exprs(
                "sum(occurrences) AS occurrences",
                "count(*) AS pages",
                "count(DISTINCT site) AS sites",
                "min(example) AS example",
            )
        )
    )


def audit_fuel_positions(pages: DataFrame, lpg_heading: str = "LPG") -> DataFrame:
    """Return fuel pages that deviate from the expected layout: primary fuel first, LPG second."""
    rules = [*FUEL_PAGE.fields, FieldRule("headings", Selector("h3"))]
    matched = match_elements(
        filter_stored_pages(pages, FUEL_PAGE).select("url", "html"), rules
    )

    def build_heading_predicate(position: int, operator: str) -> str:
        conditions = []
        for rule in FUEL_PAGE.fields:
            preceding_headings = (
                f"filter(headings, h -> h.order < get({rule.name}, {position}).order)"
            )
            heading = f"coalesce(try_element_at({preceding_headings}, -1).text, '')"
            conditions.append(
                f"(size({rule.name}) > {position} AND {heading} {operator} {literal(lpg_heading)})"
            )
        return " OR ".join(conditions)

    return matched.selectExpr(
        "url",
        "size(fuel_reports_count) AS counts",
        "size(fuel_avg) AS averages",
        "size(fuel_reports_count) <> size(fuel_avg) AS unpaired",
        f"{build_heading_predicate(0, '=')} AS lpg_first",
        f"{build_heading_predicate(1, '<>')} AS second_not_lpg",
        "greatest(size(fuel_reports_count), size(fuel_avg)) > 2 AS extra",
    ).filter("unpaired OR lpg_first OR second_not_lpg OR extra")


def sample_by_brand(
    pages: DataFrame, sample_size: int = 20, kind: PageKind = SPEC_PAGE
) -> DataFrame:
    """Return a page sample stratified by brand, with a sampling weight for each page.

    Sampling is deterministic: it selects each brand's pages with the smallest URL hashes.
    """
    population = materialize(
        filter_stored_pages(pages, kind).selectExpr("url", _BRAND), "population"
    )
    page_counts = population.groupBy("brand").agg(F.expr("count(*) AS brand_pages"))
    sampled = get_top_k_per_group(
        population, ["brand"], [F.sha2("url", 256)], sample_size, "place"
    ).join(page_counts, "brand")
    return sampled.selectExpr(
        "url",
        "brand",
        "place",
        "brand_pages",
        f"brand_pages / least(brand_pages, {sample_size}) AS stands_for",
    )


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's match rate per brand."""
    return measure_coverage(load(spark, data_dir, "site_pages", spread=True))


def unread_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped spec page labels, which indicate new fields or variants of known labels."""
    return find_unmapped_labels(load(spark, data_dir, "site_pages", spread=True))


def fuel_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel pages where positional extraction assigns values to the wrong fuel."""
    return audit_fuel_positions(load(spark, data_dir, "site_pages", spread=True))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 spec pages per brand for manual review of the extraction."""
    return sample_by_brand(load(spark, data_dir, "site_pages"))
