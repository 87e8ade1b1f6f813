"""Extract stage: convert a page snapshot to JSON Lines, with one record per route to an engine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carsift.catalog import CAR_CATALOG, SiteCatalog
from carsift.functions.sql import literal, quoted
from carsift.operators.extraction import (
    match_fields,
    parse_values,
    raise_on_errors,
    filter_stored_pages,
)
from carsift.operators.ordering import repeat_rows
from carsift.operators.records import join_pages, find_page_faults, with_page_urls
from carsift.operators.walk import find_missing_listings, union_frontiers, walk_catalog
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.jsonl import publish_jsonl, read_jsonl
from carsift.sources.published import publish
from carsift.sources.tables import load, read_table, table_path


@dataclass(frozen=True)
class ExtractionResult:
    """Records extracted from a snapshot and the distinct extraction faults (url, kind, attr, text)."""

    records: DataFrame
    faults: DataFrame


def parse_snapshot(pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Materialize each stored page's links and typed values, partitioned by ``is_listing`` since few pages have links."""
    matched = match_fields(
        filter_stored_pages(pages).select("url", "html"),
        catalog.link_fields + catalog.fields,
    )
    link_columns = [quoted(rule.name) for rule in catalog.link_fields]
    is_listing = " OR ".join(f"size({column}) > 0" for column in link_columns)
    values = parse_values(matched, catalog.kinds, ["url", *link_columns])
    return materialize(
        values.selectExpr("*", f"{is_listing} AS is_listing"),
        "parsed",
        split_by="is_listing",
    )


def extract_records(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> ExtractionResult:
    """Traverse every site and extract engine records. An engine reached by two routes appears twice.

    A single pass over the HTML extracts both links and values. All joins use that narrow table,
    at one row per engine; rows are expanded to one per route only at the end. A missing page or
    malformed number produces nulls in the record and is reported as a fault.
    """
    parsed = parse_snapshot(pages, catalog)
    frontiers = materialize(
        union_frontiers(walk_catalog(parsed.filter("is_listing"), catalog)), "frontiers"
    )
    engine_paths = frontiers.filter(
        f"level = {literal(catalog.levels[-1].name)}"
    ).select("site", "path", "routes")
    engines = materialize(
        join_pages(with_page_urls(engine_paths, catalog), parsed, catalog), "engines"
    )
    missing_listings = find_missing_listings(frontiers, parsed, catalog).selectExpr(
        "url", "'missing_listing' AS kind", "'' AS attr", "STRING(NULL) AS text"
    )
    return ExtractionResult(
        records=repeat_rows(engines.select(*catalog.columns, "routes"), "routes"),
        faults=missing_listings.unionByName(find_page_faults(engines, catalog)),
    )


def run_extract(
    spark: SparkSession,
    snapshot_path: str,
    output_path: str,
    faults_path: str,
    catalog: SiteCatalog = CAR_CATALOG,
    strict: bool = False,
) -> str:
    """Extract a Parquet snapshot, overwriting the JSON Lines at ``output_path`` and the table at ``faults_path``.

    If ``strict``, any fault raises ``ExtractionError`` and the existing JSON Lines are left unchanged.
    Returns ``output_path``.
    """
    extraction = extract_records(
        read_table(spark, snapshot_path, "site_pages", spread=True), catalog
    )
    faults = publish(extraction.faults, faults_path)
    if strict:
        raise_on_errors(faults)
    return publish_jsonl(extraction.records, output_path)


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's records, one per route, without a JSON Lines round trip."""
    return extract_records(load(spark, data_dir, "site_pages", spread=True)).records


def catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage and read the records back from its JSON Lines output."""
    work_dir = new_scratch_path(spark, "extract")
    run_extract(
        spark,
        table_path(data_dir, "site_pages"),
        f"{work_dir}/records",
        f"{work_dir}/faults",
    )
    return read_jsonl(spark, f"{work_dir}/records")


def extract_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missing pages and malformed numbers that would abort a strict extraction."""
    faults = extract_records(load(spark, data_dir, "site_pages", spread=True)).faults
    return publish(faults, new_scratch_path(spark, "faults"))
