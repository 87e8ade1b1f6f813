"""Compare cars without scoring weights, using Pareto layers and nearest-neighbour search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carsift.functions.sql import listed
from carsift.functions.urls import extract_brand
from carsift.operators.distribution import with_percent_ranks
from carsift.operators.filters import apply_clauses
from carsift.operators.neighbours import find_nearest_in_other_groups
from carsift.operators.records import deduplicate_engines
from carsift.operators.skyline import with_pareto_layers
from carsift.preferences import FAMILY_HATCHBACK, Criterion
from carsift.sources.folders import materialize
from carsift.sources.tables import load

SIMILARITY_COLUMNS = ("length", "height", "trunk", "hp", "weight", "acc")
PARETO_CRITERIA = tuple(
    c
    for c in FAMILY_HATCHBACK.criteria
    if c.name in ("acc", "fuel_avg", "trunk", "rating")
)


def build_rank_vectors(
    engines: DataFrame, columns: Sequence[str] = SIMILARITY_COLUMNS
) -> DataFrame:
    """Materialize the ``url`` and feature vector (``position``) of each car with no missing ``columns``.

    Features are normalized to percent ranks so that units and outliers do not distort distances.
    """
    complete_rows = materialize(engines.select("url", *columns).dropna(), "complete")
    ranked = with_percent_ranks(complete_rows, {f"{name}_p": name for name in columns})
    return materialize(
        ranked.selectExpr(
            "url", f"array({listed(f'{name}_p' for name in columns)}) AS position"
        )
    )


def find_similar(
    engines: DataFrame, k: int = 5, columns: Sequence[str] = SIMILARITY_COLUMNS
) -> DataFrame:
    """Find each car's ``k`` nearest neighbours from other brands."""
    vectors = build_rank_vectors(engines.filter(extract_brand().isNotNull()), columns)
    points = vectors.select("url", extract_brand(), "position").toDF(
        "id", "group", "position"
    )
    return find_nearest_in_other_groups(points, k).toDF(
        "url", "place", "similar_url", "distance"
    )


def find_pareto_layers(
    engines: DataFrame,
    criteria: Sequence[Criterion] = PARETO_CRITERIA,
    max_layers: int = 3,
) -> DataFrame:
    """Return the cars in the top Pareto layers. Dominance means no worse on any criterion and better on at least one."""
    criterion_names = [criterion.name for criterion in criteria]
    with_layers = with_pareto_layers(
        engines.select("url", *criterion_names),
        [criterion.merit() for criterion in criteria],
        max_layers,
    )
    return with_layers.select("url", "layer", *criterion_names)


def similar_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each car, find the five cars from other brands that are closest in size and performance."""
    return find_similar(deduplicate_engines(load(spark, data_dir, "cars")))


def pareto_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist's first three Pareto layers by acceleration, fuel consumption, trunk size and rating."""
    return find_pareto_layers(
        apply_clauses(deduplicate_engines(load(spark, data_dir, "cars")))
    )
