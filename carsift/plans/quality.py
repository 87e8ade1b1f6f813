"""Data quality checks for the record table: duplicates, missing values, outliers and conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import extract_path
from carsift.operators.distribution import histogram, medians, unpivot
from carsift.operators.joins import join_lookup
from carsift.operators.records import SUPPORT_ORDER, deduplicate_engines
from carsift.schema import (
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    TECHNICAL_COLUMNS,
    VALUE_COLUMNS,
)
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

OUTLIER_COLUMNS = ("length", "trunk", "hp", "weight", "fuel_avg")
COMPARED_COLUMNS = tuple(name for name in TECHNICAL_COLUMNS if name in NUMERIC_COLUMNS)


def deduplicate(cars: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write each URL's row with the most ratings and fuel reports, and quarantine rows with a null URL.

    ``copies`` is the row count per URL and ``versions`` is the distinct row count.
    """
    publish(cars.filter("url IS NULL"), quarantine_path)
    best_record_sql = f"min(struct({listed(SUPPORT_ORDER)})) AS kept"
    versions = cars.filter("url IS NOT NULL").groupBy(*RECORD_COLUMNS).count()
    engines = versions.groupBy("url").agg(
        *exprs(best_record_sql, "sum(count) AS copies", "count(*) AS versions")
    )
    return publish(
        engines.select(
            "url", *(f"kept.{name}" for name in VALUE_COLUMNS), "copies", "versions"
        ),
        output_path,
    )


def profile_columns(cars: DataFrame) -> DataFrame:
    """Profile all record columns in one pass: null, empty string and exact distinct counts, range and mean."""
    stack_args = listed(
        (
            f"{literal(name)}, NULL, DOUBLE({name})"
            if name in NUMERIC_COLUMNS
            else f"{literal(name)}, {name}, NULL"
        )
        for name in RECORD_COLUMNS
    )
    column_stats = (
        cars.selectExpr(
            f"stack({len(RECORD_COLUMNS)}, {stack_args}) AS (attr, text, number)"
        )
        .groupBy("attr", "text", "number")
        .count()
        .groupBy("attr")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(IF(text IS NULL AND number IS NULL, count, 0)) AS nulls",
                "sum(IF(text = '', count, 0)) AS empties",
                "count(text) + count(number) AS distinct_values",
                "min(number) AS low",
                "max(number) AS high",
                "sum(number * count) / sum(IF(number IS NULL, NULL, count)) AS mean",
            )
        )
    )
    attrs = cars.sparkSession.sql(
        f"VALUES {listed(map(literal, RECORD_COLUMNS))} AS attrs(attr)"
    )
    return attrs.join(column_stats, "attr", "left").fillna(
        0, ["row_count", "nulls", "empties", "distinct_values"]
    )


def find_outliers(
    engines: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    factor: float = 4.0,
    min_peers: int = 5,
) -> DataFrame:
    """Return values more than ``factor`` times above or below the exact median for their fuel type."""
    cars = materialize(
        engines.selectExpr("url", "coalesce(fuel, '') AS fuel", *columns), "engines"
    )
    medians_by_fuel = medians(histogram(cars, columns, ["fuel"]), ["fuel"]).filter(
        f"total >= {min_peers} AND median > 0"
    )
    return (
        join_lookup(
            unpivot(cars, columns, ["url", "fuel"]),
            materialize(medians_by_fuel, "medians"),
            ["fuel", "attr"],
        )
        .filter(
            f"value > median * {literal(factor)} OR value < median / {literal(factor)}"
        )
        .selectExpr("url", "attr", "value", "median", "total AS peers")
    )


def find_conflicts(
    engines: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return the range and mode for each path and column whose values differ across sites.

    Conflicts are rare, so paths are pre-filtered by comparing min and max before values are counted.
    """
    cars = materialize(
        engines.select(extract_path().alias("path"), *columns).filter("path <> ''"),
        "engines",
    )
    conflict_attrs_sql = listed(
        f"IF(min({name}) < max({name}), {literal(name)}, NULL)" for name in columns
    )
    conflicts = (
        cars.groupBy("path")
        .agg(F.expr(f"array_compact(array({conflict_attrs_sql})) AS attrs"))
        .filter("size(attrs) > 0")
    )
    return (
        unpivot(
            join_lookup(cars, materialize(conflicts, "disputed"), ["path"]),
            columns,
            ["path", "attrs"],
        )
        .filter("value IS NOT NULL AND array_contains(attrs, attr)")
        .groupBy("path", "attr", "value")
        .count()
        .groupBy("path", "attr")
        .agg(
            *exprs(
                "sum(count) AS sites",
                "min(value) AS low",
                "max(value) AS high",
                "min_by(value, struct(-count, value)) AS majority",
                "max(count) AS majority_sites",
            )
        )
    )


def records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record table from one row per route to one row per engine."""
    scratch_dir = new_scratch_path(spark, "dedup")
    return deduplicate(
        load(spark, data_dir, "cars"),
        f"{scratch_dir}/engines",
        f"{scratch_dir}/quarantine",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every record column to help validate a crawl and choose filter thresholds."""
    return profile_columns(load(spark, data_dir, "cars"))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausible parsed values, such as a fuel consumption of 6-7 parsed as 67."""
    return find_outliers(deduplicate_engines(load(spark, data_dir, "cars")))


def cross_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engines whose technical specifications differ across sites."""
    return find_conflicts(deduplicate_engines(load(spark, data_dir, "cars")))
