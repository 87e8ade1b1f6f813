"""Buyer preferences for filtering and scoring cars, including the default profile."""

import math
from dataclasses import dataclass, replace

from carsift.functions.sql import all_of, literal, quoted

Scale = tuple[float, float, float, float]


@dataclass(frozen=True)
class Clause:
    """A filter on the column ``attr``. A null value fails every clause."""

    attr: str

    def condition(self) -> str:
        """Return the predicate as a Spark SQL expression."""
        raise NotImplementedError

    def limits(self) -> list[float]:
        """Return the numeric bounds that the column is compared against."""
        return []


@dataclass(frozen=True)
class Present(Clause):
    """Require a non-null value."""

    def condition(self) -> str:
        return f"{quoted(self.attr)} IS NOT NULL"


@dataclass(frozen=True)
class Lacks(Clause):
    """Exclude values that contain ``term`` as a literal, case-sensitive substring."""

    term: str

    def condition(self) -> str:
        return f"NOT contains({quoted(self.attr)}, {literal(self.term)})"


@dataclass(frozen=True)
class Equals(Clause):
    """Require the column to equal ``value``."""

    value: str | float

    def condition(self) -> str:
        return f"{quoted(self.attr)} = {literal(self.value)}"

    def limits(self) -> list[float]:
        return [] if isinstance(self.value, str) else [self.value]


@dataclass(frozen=True)
class Within(Clause):
    """Require a value within the given bounds. ``strict`` makes the bounds exclusive."""

    low: float | None = None
    high: float | None = None
    strict: bool = False

    def condition(self) -> str:
        column = quoted(self.attr)
        operator = "<" if self.strict else "<="
        predicates = [f"{column} IS NOT NULL"]
        if self.low is not None:
            predicates.append(f"{literal(self.low)} {operator} {column}")
        if self.high is not None:
            predicates.append(f"{column} {operator} {literal(self.high)}")
        return all_of(predicates)

    def limits(self) -> list[float]:
        return [bound for bound in (self.low, self.high) if bound is not None]


# Points for each quartile of the shortlist, from worst to best.
STANDARD_SCALE: Scale = (0.75, 1.0, 1.25, 1.5)
CONFIDENCE_SCALE: Scale = (0.8, 0.9, 1.0, 1.1)
ZERO_FLOOR_SCALE: Scale = (0.0, 1.0, 1.25, 1.5)


@dataclass(frozen=True)
class Criterion:
    """A scoring column that awards points by quartile."""

    name: str
    higher_is_better: bool
    scale: Scale = STANDARD_SCALE

    def merit(self) -> str:
        """Return SQL for the value as a double, negated if lower is better. Nulls count as the lowest raw value."""
        value = f"coalesce(DOUBLE({quoted(self.name)}), {literal(-math.inf)})"
        return value if self.higher_is_better else f"(0 - {value})"


@dataclass(frozen=True)
class Term:
    """An additive score term: weighted points, optionally scaled by the points of a ``confidence`` criterion."""

    criterion: str
    weight: float = 1.0
    confidence: str | None = None

    def value(self, weight_expr: str | None = None) -> str:
        """Return SQL for the term over the points columns. ``weight_expr`` overrides the term's weight."""
        weighted = f"{weight_expr or literal(float(self.weight))} * {self.criterion}_s"
        return (
            f"({weighted} * {self.confidence}_s)"
            if self.confidence
            else f"({weighted})"
        )


@dataclass(frozen=True)
class Preferences:
    """A buyer's filters, criteria, score terms and top-N limit.

    Terms are summed as doubles in the given order. Reordering them can change floating-point
    rounding, and therefore the ranking of cars whose scores are mathematically tied.
    """

    clauses: tuple[Clause, ...]
    criteria: tuple[Criterion, ...]
    terms: tuple[Term, ...]
    top: int = 100

    def __post_init__(self):
        known = {None, *(criterion.name for criterion in self.criteria)}
        unknown = {
            name for term in self.terms for name in (term.criterion, term.confidence)
        } - known
        if unknown:
            raise ValueError(
                f"The score uses {', '.join(sorted(unknown))}, which no criterion defines."
            )
        if not self.terms or any(
            len(criterion.scale) != 4 for criterion in self.criteria
        ):
            raise ValueError(
                "A score needs at least one term, and each scale needs four points."
            )

    @staticmethod
    def from_settings(settings: dict) -> "Preferences":
        """Return the default preferences with overrides from the parsed JSON ``settings``.

        Clauses, criteria and terms are JSON objects keyed by field name. A clause's ``test`` key is
        its lowercased class name: 'isnotnull', 'notcontains', 'equals' or 'inrange'.
        """
        types = {cls.__name__.lower(): cls for cls in (Present, Lacks, Equals, Within)}
        builders = {
            "clauses": lambda test, **fields: types[test](**fields),
            "criteria": Criterion,
            "terms": Term,
        }
        overrides = {
            name: (
                tuple(builders[name](**fields) for fields in value)
                if name in builders
                else value
            )
            for name, value in settings.items()
        }
        return replace(FAMILY_HATCHBACK, **overrides)

    @property
    def scored_criteria(self) -> list[Criterion]:
        """The criteria referenced by the score terms."""
        used = {
            name for term in self.terms for name in (term.criterion, term.confidence)
        }
        return [criterion for criterion in self.criteria if criterion.name in used]

    @property
    def requirements(self) -> list[Clause]:
        """The filters a car must pass to be ranked: the clauses plus a not-null check per scored criterion."""
        return [
            *self.clauses,
            *(Present(criterion.name) for criterion in self.scored_criteria),
        ]

    def attainable_scores(self) -> list[float]:
        """Return every possible floating-point sum of the terms, in ascending order."""
        scales = {criterion.name: criterion.scale for criterion in self.criteria}
        totals = {0.0}
        for term in self.terms:
            factors = scales[term.confidence] if term.confidence else (1.0,)
            values = {
                term.weight * points * factor
                for points in scales[term.criterion]
                for factor in factors
            }
            totals = {total + value for total in totals for value in values}
        return sorted(totals)


# Default filters and weights: a well-rated, roomy petrol hatchback from 2008 to 2013.
# Older models earn more points. Top speed earns points but does not contribute to the score.
FAMILY_HATCHBACK = Preferences(
    clauses=(
        Lacks("name", "Renault Thalia"),
        Lacks("name", "Dacia Logan"),
        Lacks("name", "Nissan Note"),
        Lacks("name", "Sedan"),
        Lacks("name", "Kombi"),
        Lacks("name", "Tourer"),
        Lacks("name", "Wagon"),
        Lacks("name", "Variant"),
        Equals("seats", 5),
        Within("doors", low=5),
        Equals("fuel", "benzynowy"),
        Within("cc", high=1850),
        Within("acc", high=12.0, strict=True),
        Present("fuel_avg"),
        Within("trunk", low=385),
        Present("rating"),
        Within("rating", low=4.0),
        Within("weight", high=1400),
        Within("hp", low=80, high=150, strict=True),
        Within("year_from", low=2008, high=2013),
        Within("rating_count", low=5),
        Within("fuel_reports_count", low=5),
        Within("length", low=3850, high=4500),
        Within("vmax", low=180),
    ),
    criteria=(
        Criterion("acc", higher_is_better=False),
        Criterion("cc", higher_is_better=False),
        Criterion("fuel_avg", higher_is_better=False),
        Criterion("fuel_reports_count", higher_is_better=True, scale=CONFIDENCE_SCALE),
        Criterion("trunk", higher_is_better=True, scale=ZERO_FLOOR_SCALE),
        Criterion("rating", higher_is_better=True),
        Criterion("rating_count", higher_is_better=True, scale=CONFIDENCE_SCALE),
        Criterion("weight", higher_is_better=False),
        Criterion("vmax", higher_is_better=True),
        Criterion("year_from", higher_is_better=False),
    ),
    terms=(
        Term("year_from"),
        Term("weight"),
        Term("acc"),
        Term("cc"),
        Term("fuel_avg", 3.0, confidence="fuel_reports_count"),
        Term("trunk"),
        Term("rating", 3.5, confidence="rating_count"),
    ),
)
