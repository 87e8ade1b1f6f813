"""Apply a buyer's filter clauses to car records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carsift.functions.sql import all_of
from carsift.preferences import FAMILY_HATCHBACK, Clause


def apply_clauses(
    cars: DataFrame, clauses: Sequence[Clause] = FAMILY_HATCHBACK.clauses
) -> DataFrame:
    """Return the rows that pass every clause, using one native filter to allow Parquet predicate pushdown."""
    return cars.filter(all_of(clause.condition() for clause in clauses))


def with_failures(cars: DataFrame, clauses: Sequence[Clause]) -> DataFrame:
    """Add ``failures`` (the number of failed clauses) and ``first_failed`` (a 1-based index, null if none)."""
    failure_exprs = [f"({clause.condition()}) IS NOT TRUE" for clause in clauses]
    count_expr = " + ".join(f"INT({expr})" for expr in failure_exprs)
    case_branches = " ".join(
        f"WHEN {expr} THEN {index}" for index, expr in enumerate(failure_exprs, 1)
    )
    return cars.selectExpr(
        "*", f"{count_expr} AS failures", f"CASE {case_branches} END AS first_failed"
    )
