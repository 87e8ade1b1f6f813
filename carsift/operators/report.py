"""Build the buyer's report of top-ranked cars, formatted for display."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carsift.functions.sql import quoted
from carsift.operators.ordering import get_top_k
from carsift.operators.scoring import ranking_order, score_shortlist
from carsift.preferences import FAMILY_HATCHBACK, Preferences


def format_decimal(value: str, digits: int = 2) -> str:
    """Build SQL that formats a number with fixed decimal places, rounding half to even."""
    return f"format_number({value}, {digits})"


def format_with_count(value: str, count: str) -> str:
    """Build SQL that formats an owner-reported metric and its count, e.g. 9.0(5); null if either is null."""
    return f"concat(STRING({value}), '(', STRING({count}), ')')"


# Maps each report column name to its SQL expression.
REPORT_LAYOUT = {
    "no": "no",
    "name": "name",
    "score": format_decimal("score"),
    "from": "year_from",
    "to": "year_to",
    "cc": "cc",
    "acc": "acc",
    "vmax": "vmax",
    "hp": "hp",
    "weight": "weight",
    "trunk": "trunk",
    "length": "length",
    "fuel_avg": format_with_count("fuel_avg", "fuel_reports_count"),
    "lpg": format_with_count("lpg_fuel_avg", "lpg_reports_count"),
    "rating": format_with_count("rating", "rating_count"),
    "doors": "doors",
}


def get_top_cars(
    cars: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Return the top records in rank order, with their rank ``no`` and unrounded ``score``."""
    return get_top_k(
        score_shortlist(cars, preferences), ranking_order(), preferences.top
    )


def format_report(
    ranked_cars: DataFrame, layout: Mapping[str, str] = REPORT_LAYOUT
) -> DataFrame:
    """Project ranked records onto the report columns. The score becomes a string, so rank first."""
    return ranked_cars.selectExpr(
        *(f"{expression} AS {quoted(alias)}" for alias, expression in layout.items())
    )


def build_ranking_report(
    cars: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Filter, score and report the top cars. The records are scanned twice and never shuffled."""
    return format_report(get_top_cars(cars, preferences))
