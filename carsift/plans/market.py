"""Catalogue aggregations by brand, engine size and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import all_of, exprs, literal
from carsift.functions.urls import extract_brand, extract_model
from carsift.operators.distribution import histogram, medians
from carsift.operators.records import deduplicate_engines
from carsift.preferences import FAMILY_HATCHBACK, Preferences
from carsift.sources.tables import load


def roll_up_brands(
    engines: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Aggregate owner-reported metrics per model, per brand and overall, weighted by report count."""

    def build_weighted_mean_exprs(
        value_col: str, count_col: str, total_alias: str
    ) -> list[str]:
        weight = f"IF({value_col} IS NOT NULL AND {count_col} > 0, {count_col}, 0)"
        return [
            f"sum({weight}) AS {total_alias}",
            f"try_divide(sum({value_col} * {weight}), sum({weight})) AS mean_{value_col}",
        ]

    return (
        engines.withColumns({"brand": extract_brand(), "model": extract_model()})
        .filter("brand IS NOT NULL AND model IS NOT NULL")
        .rollup("brand", "model")
        .agg(
            *exprs(
                "count(*) AS engines",
                f"count_if({all_of(clause.condition() for clause in preferences.clauses)}) AS shortlisted",
                *build_weighted_mean_exprs("rating", "rating_count", "ratings"),
                *build_weighted_mean_exprs(
                    "fuel_avg", "fuel_reports_count", "fuel_reports"
                ),
            )
        )
        .selectExpr(
            "CASE WHEN brand IS NULL THEN 'all' WHEN model IS NULL THEN 'brand' ELSE 'model' END AS level",
            "*",
        )
        .fillna("", ["brand", "model"])
    )


def compare_lpg_consumption(
    engines: DataFrame, petrol_label: str = "benzynowy", min_reports: int = 5
) -> DataFrame:
    """Compute exact median petrol and LPG consumption by engine size, rounded to the nearest 100 cc."""
    lpg_engines = engines.filter(
        f"""fuel = {literal(petrol_label)} AND cc > 0 AND fuel_avg > 0 AND lpg_fuel_avg > 0
            AND fuel_reports_count >= {min_reports} AND lpg_reports_count >= {min_reports}"""
    ).selectExpr("*", "(cc + 50) DIV 100 * 100 AS cc_class")
    metrics = {
        "petrol": "fuel_avg",
        "lpg": "lpg_fuel_avg",
        "ratio": "lpg_fuel_avg / fuel_avg",
    }
    return (
        medians(histogram(lpg_engines, metrics, ["cc_class"]), ["cc_class"])
        .groupBy("cc_class")
        .agg(
            *exprs(
                "max(total) AS engines",
                *(
                    f"{_pivot_attr_sql('median', name)} AS median_{name}"
                    for name in metrics
                ),
            )
        )
    )


def count_production(
    engines: DataFrame, first_year: int = 1950, last_year: int = 2024
) -> DataFrame:
    """Count engines in production and launched by year and fuel, with median power and consumption.

    Rows are pre-aggregated by production period before each period is exploded into years.
    """
    periods = engines.filter("year_from IS NOT NULL").selectExpr(
        "coalesce(fuel, '') AS fuel",
        "year_from",
        f"least(year_to, {last_year}) AS year_to",
        "hp",
        "fuel_avg",
    )
    start_year_sql = f"greatest(year_from, {first_year})"
    metrics = {"hp": "hp", "fuel_avg": "fuel_avg", "engines": "0", "launched": "0"}
    yearly_histogram = (
        histogram(
            periods.filter(f"{start_year_sql} <= year_to"),
            metrics,
            ["fuel", "year_from", "year_to"],
        )
        .selectExpr(
            "*", f"explode(sequence(INT({start_year_sql}), INT(year_to))) AS year"
        )
        .filter("attr <> 'launched' OR year = year_from")
        .groupBy("year", "fuel", "attr", "value")
        .agg(F.expr("sum(rows) AS rows"))
    )
    return (
        medians(yearly_histogram, ["year", "fuel"])
        .groupBy("year", "fuel")
        .agg(
            *exprs(
                f"{_pivot_attr_sql('total', 'engines')} AS engines",
                f"coalesce({_pivot_attr_sql('total', 'launched')}, 0) AS launched",
                f"{_pivot_attr_sql('median', 'hp')} AS median_hp",
                f"{_pivot_attr_sql('median', 'fuel_avg')} AS median_fuel_avg",
            )
        )
    )


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up owner ratings and fuel consumption to model, brand and catalogue level."""
    return roll_up_brands(deduplicate_engines(load(spark, data_dir, "cars")))


def lpg_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LPG with petrol consumption for buyers considering a conversion."""
    return compare_lpg_consumption(deduplicate_engines(load(spark, data_dir, "cars")))


def production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engines in production by fuel for each year from 1950 to 2024."""
    return count_production(deduplicate_engines(load(spark, data_dir, "cars")))


def _pivot_attr_sql(value_col: str, attr: str) -> str:
    return f"max({value_col}) FILTER (WHERE attr = {literal(attr)})"
