"""Assign points by quartile and compute the weighted score.

A car's bucket for a criterion depends on its percent rank p, the fraction of other cars that
are strictly worse: 1 for p <= 0.25, 2 for p <= 0.5, 3 for p < 0.75, else 4. At least k cars are
worse if and only if the car is better than the k-th worst. Three *cut points* per criterion therefore
determine every bucket, and scoring is a per-row comparison that needs no sort or shuffle.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, literal
from carsift.operators.distribution import (
    with_cumulative_counts,
    histogram,
    value_at_rank,
    with_percent_ranks,
)
from carsift.operators.filters import apply_clauses
from carsift.operators.joins import get_broadcast_row_limit, join_lookup
from carsift.operators.ordering import add_row_number
from carsift.preferences import FAMILY_HATCHBACK, Criterion, Preferences, Term
from carsift.schema import RECORD_COLUMNS
from carsift.sources.folders import materialize

# Maps each criterion to the merit thresholds a car must exceed to reach buckets 2, 3 and 4.
CutPoints = Mapping[str, Sequence[float]]

INFINITE_CUT_POINTS = (math.inf,) * 3

# Each (a, b) places a cut point at rank (a * n + b) // 4 among n cars, ordered worst first.
_CUT_POSITIONS = ((1, 3), (2, 2), (3, 0))


def add_percent_ranks(
    cars: DataFrame, criteria: Sequence[Criterion] = FAMILY_HATCHBACK.criteria
) -> DataFrame:
    """Add ``<criterion>_p``, the exact percent rank among ``cars``. Equal values share a rank."""
    return with_percent_ranks(
        cars, {f"{criterion.name}_p": criterion.merit() for criterion in criteria}
    )


def bucket_sql(percent_rank: str) -> str:
    """Build SQL that maps a percent rank to its quartile bucket, 1 to 4."""
    p = percent_rank
    return f"CASE WHEN {p} <= 0.25D THEN 1 WHEN {p} <= 0.5D THEN 2 WHEN {p} < 0.75D THEN 3 ELSE 4 END"


def build_merit_histogram(
    cars: DataFrame, criteria: Sequence[Criterion], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count cars by group, criterion and merit value."""
    return histogram(
        cars, {criterion.name: criterion.merit() for criterion in criteria}, group_by
    )


def compute_cut_points_by_group(
    merit_histogram: DataFrame,
    criteria: Sequence[Criterion],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute and materialize one row per group with its ``population`` and ``<criterion>_cuts``."""
    cut_candidates = with_cumulative_counts(merit_histogram, group_by).selectExpr(
        *group_by,
        "attr",
        *(
            f"{value_at_rank(f'({a} * total + {b}) DIV 4')} AS cut_{a}"
            for a, b in _CUT_POSITIONS
        ),
        "total",
    )

    def cut_array_sql(name: str) -> str:
        cut_exprs = (
            f"max(cut_{a}) FILTER (WHERE attr = {literal(name)} AND total > 1)"
            for a, _ in _CUT_POSITIONS
        )
        return f"array({', '.join(f'coalesce({cut}, {literal(math.inf)})' for cut in cut_exprs)}) AS {name}_cuts"

    agg_exprs = exprs(
        "max(total) AS population",
        *(cut_array_sql(criterion.name) for criterion in criteria),
    )
    return materialize(cut_candidates.groupBy(*group_by).agg(*agg_exprs), "cuts")


def compute_cut_points(cars: DataFrame, criteria: Sequence[Criterion]) -> CutPoints:
    """Compute the exact cut points over all ``cars``."""
    return compute_cut_points_from_histogram(
        build_merit_histogram(cars, criteria), criteria
    )


def compute_cut_points_from_histogram(
    merit_histogram: DataFrame, criteria: Sequence[Criterion]
) -> CutPoints:
    """Compute cut points from a merit histogram.

    Measurements have low cardinality regardless of the number of cars, so the histogram is
    usually small enough to collect to the driver. Larger histograms are aggregated in Spark.
    """
    limit = get_broadcast_row_limit(merit_histogram.sparkSession)
    counts = merit_histogram.take(limit + 1)
    if len(counts) <= limit:
        return {
            c.name: _cut_points_from_counts(
                [row for row in counts if row.attr == c.name]
            )
            for c in criteria
        }
    cut_points_row = compute_cut_points_by_group(merit_histogram, criteria).first()
    return {c.name: tuple(cut_points_row[f"{c.name}_cuts"]) for c in criteria}


def assign_points(
    cars: DataFrame, criteria: Sequence[Criterion], cut_points: CutPoints | None = None
) -> DataFrame:
    """Add each criterion's points as ``<criterion>_s``. By default, ``cut_points`` is computed from ``cars``."""
    cut_points = (
        compute_cut_points(cars, criteria) if cut_points is None else cut_points
    )
    return cars.selectExpr(
        "*",
        *(
            _points_sql(c, [literal(cut) for cut in cut_points[c.name]])
            for c in criteria
        ),
    )


def assign_points_by_group(
    cars: DataFrame,
    criteria: Sequence[Criterion],
    group_by: Sequence[str],
    cut_points: DataFrame | None = None,
) -> DataFrame:
    """Add ``<criterion>_s`` relative to each row's group, and the group's size as ``population``.

    ``cut_points`` is the output of ``compute_cut_points_by_group``, computed from ``cars`` by default.
    """
    cut_points = (
        compute_cut_points_by_group(
            build_merit_histogram(cars, criteria, group_by), criteria, group_by
        )
        if cut_points is None
        else cut_points
    )
    points_exprs = (
        _points_sql(c, [f"{c.name}_cuts[{index}]" for index in range(3)])
        for c in criteria
    )
    return join_lookup(cars, cut_points, group_by).selectExpr(
        *cars.columns, "population", *points_exprs
    )


def add_score(
    points: DataFrame,
    terms: Sequence[Term] = FAMILY_HATCHBACK.terms,
    output_column: str = "score",
) -> DataFrame:
    """Add a column that sums the terms left to right as doubles, without rounding."""
    return points.selectExpr(
        "*", f"{' + '.join(term.value() for term in terms)} AS {output_column}"
    )


def score_shortlist(
    cars: DataFrame,
    preferences: Preferences = FAMILY_HATCHBACK,
    within: Sequence[str] = (),
) -> DataFrame:
    """Filter cars by the buyer's requirements and add a ``score`` relative to that shortlist.

    If ``within`` is given, each group is scored separately and its size is added as ``population``.
    """
    shortlist = apply_clauses(cars, preferences.requirements)
    criteria = preferences.scored_criteria
    points = (
        assign_points_by_group(shortlist, criteria, within)
        if within
        else assign_points(shortlist, criteria)
    )
    return add_score(points, preferences.terms).drop(
        *(f"{criterion.name}_s" for criterion in criteria)
    )


def ranking_order() -> list[Column | str]:
    """Return deterministic sort keys: descending score, with the record columns as tie-breakers."""
    return [F.desc("score"), *RECORD_COLUMNS]


def rank_shortlist(
    cars: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Return the full scored shortlist with a 1-based rank in ``no``."""
    return add_row_number(score_shortlist(cars, preferences), ranking_order())


def _points_sql(criterion: Criterion, cut_exprs: Sequence[str]) -> str:
    *lower_points, top_points = (literal(float(points)) for points in criterion.scale)
    branches = " ".join(
        f"WHEN {criterion.merit()} <= {cut} THEN {points}"
        for cut, points in zip(cut_exprs, lower_points)
    )
    return f"CASE {branches} ELSE {top_points} END AS {criterion.name}_s"


def _cut_points_from_counts(counts: list[Row]) -> tuple[float, ...]:
    counts = sorted(counts, key=lambda row: row.value)
    cumulative_counts = list(running_totals(row.rows for row in counts))
    if not cumulative_counts or cumulative_counts[-1] < 2:
        return INFINITE_CUT_POINTS
    return tuple(
        counts[
            bisect_left(cumulative_counts, (a * cumulative_counts[-1] + b) // 4)
        ].value
        for a, b in _CUT_POSITIONS
    )
