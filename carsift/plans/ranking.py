"""Percent ranks, points, scores and rankings for shortlisted cars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import extract_brand, extract_model, extract_site
from carsift.operators.distribution import with_cumulative_counts
from carsift.operators.ordering import numbered_in_order, get_top_k_per_group
from carsift.operators.report import (
    REPORT_LAYOUT,
    format_report,
    get_top_cars,
    format_decimal,
)
from carsift.operators.scoring import (
    add_score,
    assign_points,
    bucket_sql,
    build_merit_histogram,
    add_percent_ranks,
    rank_shortlist,
    ranking_order,
    score_shortlist,
)
from carsift.plans.filtering import shortlist
from carsift.preferences import (
    CONFIDENCE_SCALE,
    FAMILY_HATCHBACK,
    STANDARD_SCALE,
    ZERO_FLOOR_SCALE,
    Criterion,
    Preferences,
    Scale,
)
from carsift.sources.folders import new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

CRITERIA = FAMILY_HATCHBACK.criteria
POINTS_COLUMNS = tuple(f"{criterion.name}_s" for criterion in CRITERIA)


def describe_buckets(
    cars: DataFrame, criteria: Sequence[Criterion] = CRITERIA
) -> DataFrame:
    """Return the points, car count and value range of each non-empty bucket per criterion."""
    config_entries = listed(
        f"{literal(c.name)}, struct({c.higher_is_better} AS rising, "
        f"array({listed(literal(float(points)) for points in c.scale)}) AS scale)"
        for c in criteria
    )
    config_sql = f"map({config_entries})[attr]"
    return (
        with_cumulative_counts(build_merit_histogram(cars, criteria))
        .selectExpr(
            "attr",
            "rows",
            f"{bucket_sql('below / greatest(total - 1, 1)')} AS bucket",
            f"IF({config_sql}.rising, value, 0 - value) AS value",
        )
        .groupBy("attr", "bucket")
        .agg(*exprs("sum(rows) AS cars", "min(value) AS low", "max(value) AS high"))
        .selectExpr(
            "attr AS criterion",
            "bucket",
            f"{config_sql}.scale[bucket - 1] AS points",
            "cars",
            "low",
            "high",
        )
    )


def rank_each_site(
    cars: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Return the top cars per site, scored only against that site's shortlist."""
    cars_with_site = cars.filter("url IS NOT NULL").withColumn("site", extract_site())
    scored = score_shortlist(cars_with_site, preferences, within=["site"])
    top_cars = get_top_k_per_group(scored, ["site"], ranking_order(), preferences.top)
    return top_cars.selectExpr(
        "site", "no", "url", "name", "score", "population AS shortlisted"
    )


def get_top_models_per_brand(ranking: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each brand's top models, each represented by its best engine in a numbered ranking."""
    models = (
        ranking.withColumns({"brand": extract_brand(), "model": extract_model()})
        .filter("brand IS NOT NULL AND model IS NOT NULL")
        .groupBy("brand", "model")
        .agg(
            *exprs(
                "min(struct(no, url, name, score)) AS best",
                "count(DISTINCT url) AS engines",
            )
        )
        .select("brand", "model", "best.*", "engines")
    )
    top_models = get_top_k_per_group(models, ["brand"], ["no"], top_n, "place")
    return top_models.selectExpr(
        "brand", "place", "model", "INT(no) AS no", "url", "name", "score", "engines"
    )


def percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shortlisted car's exact percent rank for every criterion."""
    return _percent_ranks_by_url(shortlist(spark, data_dir), CRITERIA)


def catalog_percent_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent ranks over the unfiltered catalogue, with nulls and high-cardinality power-to-weight."""
    criteria = (*CRITERIA, Criterion("power_to_weight", higher_is_better=True))
    cars = load(spark, data_dir, "cars").selectExpr(
        "*", "try_divide(hp, weight) AS power_to_weight"
    )
    return _percent_ranks_by_url(cars, criteria)


def criterion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortlisted car's points per criterion and total score."""
    return add_score(assign_points(shortlist(spark, data_dir), CRITERIA)).select(
        "url", *POINTS_COLUMNS, "score"
    )


def bucket_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's value range and points to explain the scores."""
    return describe_buckets(shortlist(spark, data_dir))


def full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full scored shortlist as a table whose files are sorted by ``no``."""
    with numbered_in_order(
        score_shortlist(load(spark, data_dir, "cars")), ranking_order()
    ) as ranking:
        return publish(
            ranking.withColumn("no", F.expr("INT(no)")),
            new_scratch_path(spark, "ranking"),
        )


def best_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cars for every catalogue site in a single run."""
    return rank_each_site(load(spark, data_dir, "cars"))


def best_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three models, so that variants of one model do not dominate the results."""
    return get_top_models_per_brand(rank_shortlist(load(spark, data_dir, "cars")))


def points_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values and points for the criteria that use the standard scale."""
    return _points_for_scale(spark, data_dir, STANDARD_SCALE)


def points_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report and rating counts with their confidence multipliers."""
    return _points_for_scale(spark, data_dir, CONFIDENCE_SCALE)


def points_zero_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trunk sizes and their points; the bottom quartile scores zero."""
    return _points_for_scale(spark, data_dir, ZERO_FLOOR_SCALE)


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded score of each shortlisted car."""
    return score_shortlist(load(spark, data_dir, "cars")).select("url", "name", "score")


def formatted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each shortlisted car, formatted for the report."""
    return weighted_score(spark, data_dir).selectExpr(
        "url", "name", f"{format_decimal('score')} AS score"
    )


def rank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each shortlisted car."""
    return _load_ranking(spark, data_dir).select("no", "url", "score")


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist sorted by descending score."""
    return score_shortlist(load(spark, data_dir, "cars")).orderBy(*ranking_order())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the top 100 records, with their rank and unrounded score."""
    return get_top_cars(load(spark, data_dir, "cars"))


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranking in the report layout, without the top-k limit."""
    return format_report(_load_ranking(spark, data_dir))


def value_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every record's fuel consumption, LPG consumption and rating with their report counts."""
    layout = {
        "url": "url",
        **{
            heading: REPORT_LAYOUT[heading] for heading in ("fuel_avg", "lpg", "rating")
        },
    }
    return format_report(load(spark, data_dir, "cars"), layout)


def _percent_ranks_by_url(cars: DataFrame, criteria: Sequence[Criterion]) -> DataFrame:
    columns = [criterion.name for criterion in criteria]
    return add_percent_ranks(cars.select("url", *columns), criteria).drop(*columns)


def _load_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_shortlist(load(spark, data_dir, "cars")).withColumn(
        "no", F.expr("INT(no)")
    )


def _points_for_scale(spark: SparkSession, data_dir: str, scale: Scale) -> DataFrame:
    criteria = [criterion for criterion in CRITERIA if criterion.scale == scale]
    columns = (
        column
        for criterion in criteria
        for column in (criterion.name, f"{criterion.name}_s")
    )
    return assign_points(shortlist(spark, data_dir), criteria).select("url", *columns)
