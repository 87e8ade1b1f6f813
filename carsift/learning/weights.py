"""Learn criterion weights from owner ratings, for comparison with a buyer's manually set weights."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from carsift.functions.sql import exprs, listed, literal
from carsift.operators.scoring import assign_points
from carsift.plans.filtering import shortlist
from carsift.preferences import CONFIDENCE_SCALE, FAMILY_HATCHBACK, Criterion

EXPLANATORY_CRITERIA = tuple(
    c
    for c in FAMILY_HATCHBACK.criteria
    if c.scale != CONFIDENCE_SCALE and c.name != "rating"
)


def fit_weights(
    cars: DataFrame,
    criteria: Sequence[Criterion] = EXPLANATORY_CRITERIA,
    label_col: str = "rating",
) -> DataFrame:
    """Fit an ordinary least squares regression of ``label_col`` on the criteria's points, with an intercept.

    A single aggregation computes the sums of products. Points are multiples of 0.25, so those
    sums are exact, and rational arithmetic reliably detects whether the solution is unique.
    If it is not, the coefficients and ``r_squared`` are null.
    """
    features = ["1D", *(f"{criterion.name}_s" for criterion in criteria)]
    products = listed(
        f"array({listed(f'sum({a} * {b})' for b in [*features, label_col])})"
        for a in features
    )
    stats = (
        assign_points(cars, criteria)
        .filter(f"{label_col} IS NOT NULL")
        .agg(
            *exprs(
                "count(*) AS cars",
                f"var_pop({label_col}) AS variance",
                f"array({products}) AS equations",
            )
        )
        .first()
    )
    equations = [[Fraction(value or 0) for value in row] for row in stats.equations]
    solution, r_squared = _solve_normal_equations(equations), None
    if solution and stats.variance:
        mean = equations[0][-1] / stats.cars
        explained_variance = (
            sum(weight * row[-1] for weight, row in zip(solution, equations))
            / stats.cars
            - mean**2
        )
        r_squared = float(explained_variance) / stats.variance

    terms = ["intercept", *(criterion.name for criterion in criteria)]
    coefficients = map(float, solution) if solution else [None] * len(terms)
    rows = listed(
        f"({literal(term)}, DOUBLE({literal(coefficient)}), DOUBLE({literal(r_squared)}), {stats.cars}L)"
        for term, coefficient in zip(terms, coefficients)
    )
    return cars.sparkSession.sql(
        f"VALUES {rows} AS weights(term, coefficient, r_squared, cars)"
    )


def learned_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each criterion's points contribute to the owner ratings of shortlisted cars."""
    return fit_weights(shortlist(spark, data_dir))


def _solve_normal_equations(rows: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination. Return None on a zero pivot (collinear features)."""
    for index in range(len(rows)):
        if not rows[index][index]:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [row[-1] for row in rows]
