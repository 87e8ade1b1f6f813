"""Assemble engine records from their pages and deduplicate records by URL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG, SiteCatalog
from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import extract_path, extract_site
from carsift.operators.extraction import match_fields, parse_values, filter_stored_pages
from carsift.operators.joins import KeyBloomFilter
from carsift.operators.ordering import earliest_per_key
from carsift.schema import RECORD_COLUMNS, VALUE_COLUMNS
from carsift.sources.jsonl import IS_VALID_LINE, classify_lines

# Row order within a URL: most ratings and fuel reports first, with the value columns as tie-breakers.
SUPPORT_ORDER = (
    "-(coalesce(rating_count, 0) + coalesce(fuel_reports_count, 0))",
    *VALUE_COLUMNS,
)

# Line order within a URL: oldest run first, so a late-arriving file never overrides a newer run.
LINE_ORDER = ("run_at", "line_id")


def with_page_urls(engines: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Add a ``<kind>_url`` column for each of an engine's pages, derived from ``site`` and ``path``."""
    return engines.withColumns(catalog.page_urls("site", "path"))


def filter_engine_pages(
    urls: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Keep rows whose ``url`` is an engine's main page and add the URLs of all its pages."""
    return urls.filter(catalog.kinds[0].covers()).withColumns(
        catalog.page_urls(extract_site(), extract_path())
    )


def engine_key(catalog: SiteCatalog = CAR_CATALOG) -> Column:
    """Derive from ``url`` a join key shared by all pages of an engine: the URL of its last page kind.

    URL rewrites are not reversible, so this key is used to map a changed page back to its engines.
    """
    return list(catalog.page_urls(extract_site(), extract_path()).values())[-1]


def page_values(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Parse each stored page with the rules for every page kind, since a URL may serve any kind."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return parse_values(
        match_fields(filter_stored_pages(pages), catalog.fields),
        catalog.kinds,
        passthrough_columns,
    )


def join_pages(
    engines: DataFrame,
    parsed_pages: DataFrame,
    catalog: SiteCatalog = CAR_CATALOG,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the record columns, ``<kind>_found`` and ``<kind>_malformed`` to distinct engines with page URLs.

    ``parsed_pages`` has one row per stored page. Columns from a missing page are null. Extra
    ``parsed_pages`` columns listed in ``carry`` are added once per page, as ``<kind>_<column>``.
    The URLs are unpivoted so that only one join is needed, regardless of the number of page kinds.
    """
    url_columns = listed(f"{kind.name}_url" for kind in catalog.kinds)
    keys = [name for name in engines.columns if name != "url"]
    pages = engines.selectExpr(
        *keys, f"posexplode(array({url_columns})) AS (kind, url)"
    ).join(parsed_pages, "url", "left")
    agg_exprs = []
    for kind_index, kind in enumerate(catalog.kinds):
        aliases = {name: name for name in (*kind.columns, f"{kind.name}_malformed")}
        aliases |= {name: f"{kind.name}_{name}" for name in carry}
        agg_exprs += [
            f"first({name}) FILTER (WHERE kind = {kind_index}) AS {alias}"
            for name, alias in aliases.items()
        ]
    joined = pages.repartition(*keys).groupBy(*keys).agg(*exprs(*agg_exprs))
    found_flags = {
        f"{kind.name}_found": F.expr(f"{kind.name}_malformed IS NOT NULL")
        for kind in catalog.kinds
    }
    return joined.withColumns(
        {"url": F.col(f"{catalog.kinds[0].name}_url"), **found_flags}
    )


def read_engine_records(
    engines: DataFrame, pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Parse pages and apply ``join_pages`` for a materialized subset of a snapshot's engines.

    A Bloom filter skips almost all unrelated pages. Parsing runs in the scan task, so no HTML is shuffled.
    """
    url_columns = listed(f"{kind.name}_url" for kind in catalog.kinds)
    url_filter = KeyBloomFilter(
        engines.selectExpr(f"explode(array({url_columns})) AS url")
    )
    return join_pages(
        engines,
        page_values(url_filter.possible(pages.select("url", "html"), "url"), catalog),
        catalog,
    )


def find_page_faults(
    records: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return the missing pages and malformed values in ``join_pages`` output, as (url, kind, attr, text)."""
    fault_exprs = [
        f"""IF({kind.name}_found,
            transform({kind.name}_malformed,
                m -> struct({kind.name}_url AS url, 'malformed' AS kind, m.attr AS attr, m.text AS text)),
            array(struct({kind.name}_url AS url, 'missing_detail' AS kind, '' AS attr, STRING(NULL) AS text)))"""
        for kind in catalog.kinds
    ]
    return records.selectExpr(f"inline(concat({listed(fault_exprs)}))").distinct()


def deduplicate_engines(cars: DataFrame) -> DataFrame:
    """Keep the row with the most ratings and fuel reports for each non-null URL."""
    return earliest_per_key(
        cars.filter("url IS NOT NULL").select(*RECORD_COLUMNS), ["url"], SUPPORT_ORDER
    )


def select_valid_records(lines: DataFrame) -> DataFrame:
    """Select ``line_id``, ``run_at`` and the record columns from valid lines with a non-null URL."""
    return (
        classify_lines(lines)
        .filter(f"{IS_VALID_LINE} AND url IS NOT NULL")
        .select("line_id", "run_at", *RECORD_COLUMNS)
    )


def record_struct_sql(alias: str, columns: Sequence[str] = VALUE_COLUMNS) -> str:
    """Build SQL that packs a record's values into a struct, whose fields compare null-safely."""
    return f"struct({listed(columns)}) AS {alias}"


def changed_columns_sql(old: str, new: str) -> str:
    """Build SQL for a comma-separated list of the columns that differ between two record structs."""
    diff_exprs = (
        f"IF({old}.{name} <=> {new}.{name}, NULL, {literal(name)})"
        for name in VALUE_COLUMNS
    )
    return f"concat_ws(',', {listed(diff_exprs)})"
