"""Sketch-based approximations for tables where exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import SPEC_PAGE
from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import (
    extract_brand,
    extract_model,
    extract_path,
    extract_site,
)
from carsift.operators.extraction import filter_stored_pages
from carsift.operators.scoring import (
    INFINITE_CUT_POINTS,
    CutPoints,
    add_score,
    assign_points,
)
from carsift.plans.filtering import shortlist
from carsift.plans.ranking import CRITERIA, POINTS_COLUMNS
from carsift.preferences import Criterion
from carsift.sources.folders import new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load


def estimate_cuts(
    cars: DataFrame,
    criteria: Sequence[Criterion] = CRITERIA,
    relative_error: float = 0.001,
) -> CutPoints:
    """Estimate quartile cut points in bounded memory, with a rank error of at most ``relative_error``."""
    quartiles = cars.agg(
        *exprs(
            *(
                f"{_approx_quartiles_sql(c.merit(), relative_error)} AS {c.name}"
                for c in criteria
            )
        )
    ).first()
    return {
        criterion.name: quartiles[criterion.name] or INFINITE_CUT_POINTS
        for criterion in criteria
    }


def estimate_brand_quartiles(
    cars: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Return the exact non-null count and approximate quartiles for each brand and column."""
    summaries = listed(
        f"struct({literal(name)} AS criterion, count({name}) AS n, {_approx_quartiles_sql(f'DOUBLE({name})', relative_error)} AS q)"
        for name in columns
    )
    return (
        cars.groupBy(extract_brand().alias("brand"))
        .agg(F.expr(f"array({summaries}) AS summaries"))
        .selectExpr("brand", "inline(summaries)")
        .filter("brand IS NOT NULL AND n > 0")
        .selectExpr("brand", "criterion", "n", "q[0] AS q1", "q[1] AS q2", "q[2] AS q3")
    )


def sketch_catalog(pages: DataFrame, precision: int = 14) -> DataFrame:
    """Count spec pages and build HyperLogLog sketches of engines and models for each site and brand.

    The default precision gives a standard error of about 0.8%.
    """
    model = F.concat(extract_brand(), F.lit("/"), extract_model())
    return (
        filter_stored_pages(pages, SPEC_PAGE)
        .withColumns({"site": extract_site(), "path": extract_path(), "model": model})
        .groupBy("site", F.expr("coalesce(brand, '') AS brand"))
        .agg(
            *exprs(
                "count(*) AS pages",
                f"hll_sketch_agg(path, {precision}) AS engines",
                f"hll_sketch_agg(model, {precision}) AS models",
            )
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge per-site sketches to estimate distinct engine and model counts per brand and overall."""
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in ("engines", "models")
    )
    agg_exprs = exprs("coalesce(sum(pages), 0) AS pages", *estimates)
    per_brand = (
        sketches.groupBy("brand").agg(*agg_exprs).selectExpr("'brand' AS level", "*")
    )
    return per_brand.union(sketches.agg(*agg_exprs).selectExpr("'all'", "''", "*"))


def find_hot_urls(fetches: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return the URLs whose share of fetch log rows is at least ``min_support``.

    A frequent-items sketch yields a few hundred candidates with no false negatives. Only those
    are counted exactly, so the long tail of rare URLs is never shuffled.
    """
    candidates = fetches.freqItems(["url"], min_support / 2).first()[0]
    total = fetches.count()
    return (
        fetches.filter(f"url IN ({listed(map(literal, candidates or [None]))})")
        .groupBy("url")
        .agg(*exprs("count(*) AS fetches", f"{total}L AS total"))
        .filter(f"fetches / total >= {literal(min_support)}")
    )


def approx_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points and scores for the shortlist using approximate quartile cut points."""
    cars = shortlist(spark, data_dir)
    return add_score(assign_points(cars, CRITERIA, estimate_cuts(cars))).select(
        "url", *POINTS_COLUMNS, "score"
    )


def approx_brand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per brand and criterion over the unfiltered catalog, to help choose thresholds."""
    return estimate_brand_quartiles(
        load(spark, data_dir, "cars"), [criterion.name for criterion in CRITERIA]
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable sketches per site and brand, then estimate distinct engine and model counts."""
    sketches = publish(
        sketch_catalog(load(spark, data_dir, "site_pages")),
        new_scratch_path(spark, "sketches"),
    )
    return merge_sketches(sketches)


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently fetched URLs in the crawl."""
    return find_hot_urls(load(spark, data_dir, "page_fetches"))


def _approx_quartiles_sql(value_expr: str, relative_error: float) -> str:
    return f"percentile_approx({value_expr}, array(0.25, 0.5, 0.75), {round(1 / relative_error)})"
