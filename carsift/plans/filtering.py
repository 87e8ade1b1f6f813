"""Build the shortlist and measure how many cars each of the buyer's filters removes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal, quoted
from carsift.operators.filters import apply_clauses, with_failures
from carsift.preferences import FAMILY_HATCHBACK, Clause, Present
from carsift.schema import NUMERIC_COLUMNS
from carsift.sources.tables import load


def compute_filter_funnel(
    cars: DataFrame, clauses: Sequence[Clause] = FAMILY_HATCHBACK.clauses
) -> DataFrame:
    """Count the rows that fail each clause (in total, due to a null, or only that clause) and those remaining after it.

    A single pass groups cars by an outcome string with one code per clause: passed (p), failed (f) or null (n).
    """
    outcome_codes = (
        f"IF({clause.condition()}, 'p', IF({quoted(clause.attr)} IS NULL, 'n', 'f'))"
        for clause in clauses
    )
    counts = cars.groupBy(F.expr(f"concat({listed(outcome_codes)}) AS verdict")).count()
    zero_count_row = cars.sparkSession.sql(
        f"VALUES (repeat('p', {len(clauses)}), 0L)"
    )  # Ensures a row per clause on empty input.
    attrs = listed(literal(clause.attr) for clause in clauses)
    return (
        counts.union(zero_count_row)
        .selectExpr("*", f"posexplode(array({attrs})) AS (index, attr)")
        .selectExpr(
            "*", "index + 1 AS clause", "substring(verdict, index + 1, 1) AS letter"
        )
        .groupBy("clause", "attr")
        .agg(
            *exprs(
                "sum(IF(letter <> 'p', count, 0)) AS failing",
                "sum(IF(letter = 'n', count, 0)) AS failing_null",
                "sum(IF(replace(verdict, 'p', '') = letter, count, 0)) AS failing_only",
                "sum(IF(startswith(verdict, repeat('p', clause)), count, 0)) AS remaining",
            )
        )
    )


def find_near_misses(
    cars: DataFrame, clauses: Sequence[Clause] = FAMILY_HATCHBACK.clauses
) -> DataFrame:
    """Return rows that fail exactly one clause, with the tested value and its distance from the nearest threshold."""

    def build_miss_struct(clause: Clause) -> str:
        value = f"DOUBLE({quoted(clause.attr) if clause.attr in NUMERIC_COLUMNS else 'NULL'})"
        gaps = listed(
            [
                "DOUBLE(NULL)",
                *(f"abs({value} - {literal(limit)})" for limit in clause.limits()),
            ]
        )
        return f"struct({literal(clause.attr)} AS attr, {value} AS value, array_min(array({gaps})) AS gap)"

    cases = " ".join(
        f"WHEN {number} THEN {build_miss_struct(clause)}"
        for number, clause in enumerate(clauses, 1)
    )
    return (
        with_failures(cars, clauses)
        .filter("failures = 1")
        .selectExpr(
            "url",
            "name",
            "first_failed AS clause",
            f"CASE first_failed {cases} END AS miss",
        )
        .select("url", "name", "clause", "miss.*")
    )


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records to rank: those that pass all of the default buyer's filters."""
    return apply_clauses(load(spark, data_dir, "cars"))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars each filter removes, individually and cumulatively."""
    return compute_filter_funnel(load(spark, data_dir, "cars"))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars that fail exactly one shortlist filter, with their distance from its threshold."""
    return find_near_misses(load(spark, data_dir, "cars"))


def exclude_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose name contains none of the excluded models or body styles."""
    return _filter_by_attrs(spark, data_dir, "name")


def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records for petrol cars with five seats."""
    return _filter_by_attrs(spark, data_dir, "seats", "fuel")


def filter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that satisfy the buyer's one-sided thresholds."""
    return _filter_by_attrs(
        spark, data_dir, "doors", "cc", "acc", "trunk", "rating", "weight", "vmax"
    )


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose power, first production year and length are within the buyer's ranges."""
    return _filter_by_attrs(spark, data_dir, "hp", "year_from", "length")


def filter_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that meet the minimum sample size for ratings and fuel reports."""
    return _filter_by_attrs(spark, data_dir, "rating_count", "fuel_reports_count")


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with non-null fuel consumption, trunk size and rating."""
    return apply_clauses(
        load(spark, data_dir, "cars"),
        [Present("fuel_avg"), Present("trunk"), Present("rating")],
    )


def _filter_by_attrs(spark: SparkSession, data_dir: str, *attrs: str) -> DataFrame:
    clauses = [clause for clause in FAMILY_HATCHBACK.clauses if clause.attr in attrs]
    return apply_clauses(load(spark, data_dir, "cars"), clauses)
