"""Entity resolution for cars with multiple URLs: listed on other sites or sold under other brands."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from carsift.functions.sql import all_of, exprs, listed, literal
from carsift.functions.urls import extract_brand, extract_path, extract_site
from carsift.operators.graph import connected_components
from carsift.operators.joins import join_many_to_many, join_lookup
from carsift.operators.records import deduplicate_engines
from carsift.sources.folders import materialize
from carsift.sources.tables import load

BUILD_SPEC_COLUMNS = ("length", "width", "height", "cc", "hp", "weight")

# Regex patterns for abbreviations in lowercased names, mapped to their expansions.
ABBREVIATIONS = {r"\bhb\b": "hatchback", r"(?<=[0-9]) ?t\b": " turbo"}

# Disjoint sets that each mix body and engine columns, so that one bad value affects only one set.
_BLOCKING_COLUMN_SETS = (
    ("length", "cc", "vmax", "year_from"),
    ("height", "hp", "acc", "doors"),
    ("width", "trunk", "weight", "seats"),
)
_COMPARISON_COLUMNS = tuple(
    name for columns in _BLOCKING_COLUMN_SETS for name in columns
)

# Default agreement for a missing name or missing specs. The rest must then be nearly identical to reach the threshold.
_MISSING_VALUE_AGREEMENT = 0.75
# Pseudo-count that smooths spec agreement towards that default, so that a few equal values score lower than many.
_PRIOR_VALUES = 1.0
# The best match must beat the runner-up by more than the penalty for one bad value.
_MIN_MATCH_MARGIN = 0.04


def group_duplicates(
    engines: DataFrame, spec_columns: Sequence[str] = BUILD_SPEC_COLUMNS
) -> DataFrame:
    """Group cars transitively connected by equal URL paths or equal, positive ``spec_columns``.

    Each path is a single node across all sites. Paths with the same specs link only to the
    smallest of those paths, so the graph has at most one edge per car.
    """
    node_expr = "IF(path = '', concat('@', url), path) AS node"
    nodes = engines.withColumn("path", extract_path()).selectExpr(
        "url", node_expr, *spec_columns
    )
    cars = materialize(nodes, "cars")

    with_specs = cars.filter(all_of(f"{name} > 0" for name in spec_columns)).selectExpr(
        "node AS source", *spec_columns
    )
    spec_groups = with_specs.groupBy(*spec_columns).agg(
        *exprs("min(source) AS target", "max(source) AS last")
    )
    shared_specs = materialize(spec_groups.filter("target < last"), "builds")
    components = connected_components(
        join_lookup(with_specs, shared_specs, spec_columns)
    )

    labelled = join_lookup(cars, components, ["node"], "left")
    members = labelled.selectExpr("url", "coalesce(component, node) AS twins")
    groups = (
        members.withColumn("brand", extract_brand())
        .groupBy("twins")
        .agg(
            *exprs(
                "min(url) AS group_url",
                "count(*) AS group_size",
                "count(DISTINCT brand) AS group_brands",
            )
        )
    )
    return join_lookup(members, materialize(groups, "groups"), ["twins"]).drop("twins")


def match_across_sites(
    engines: DataFrame,
    threshold: float = 0.85,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Match records of the same engine across sites by name and spec similarity.

    Cars are deduplicated by description before comparison and mapped back to URLs at the end. Only
    unambiguous mutual best matches per site are kept, since most pairs of near-duplicates would be
    false positives. Incomplete records are included; the similarity accounts for missing data.
    """
    measures_expr = f"array({listed(_COMPARISON_COLUMNS)}) AS measures"
    car_expr = f"struct({_name_tokens_expr(abbreviations)} AS words, lower(trim(fuel)) AS fuel, {measures_expr}) AS car"
    cars = engines.withColumn("site", extract_site()).selectExpr(
        "url", "site", car_expr
    )
    cars = materialize(
        cars.selectExpr("*", "unhex(md5(to_json(car))) AS description"), "described"
    )
    by_site = cars.groupBy("description", "site").agg(
        *exprs("min(url) AS url", "count(*) AS cars")
    )

    pairs = materialize(
        _find_similar_descriptions(cars, threshold - _MIN_MATCH_MARGIN), "links"
    )
    candidates = join_many_to_many(
        materialize(by_site.withColumnRenamed("description", "other"), "shown"),
        pairs,
        ["other"],
    )
    max_similarity = "max(similarity) OVER (PARTITION BY description, site)"
    best_matches = (
        candidates.selectExpr(
            "*",
            f"similarity > {max_similarity} - {literal(_MIN_MATCH_MARGIN)} AS contending",
        )
        .filter("contending")
        .groupBy("description", "site")
        .agg(
            *exprs(
                "sum(cars) AS cars",
                "min(other) AS other",
                "min(url) AS url",
                "min(similarity) AS similarity",
            )
        )
        .filter(f"cars = 1 AND similarity >= {literal(threshold)}")
    )
    best_matches = materialize(
        best_matches.select("description", "other", "site", "url", "similarity"),
        "choices",
    )
    reverse_matches = best_matches.drop("similarity").toDF(
        "other", "description", "other_site", "other_url"
    )
    mutual_matches = join_many_to_many(
        best_matches, reverse_matches, ["description", "other"]
    )
    return mutual_matches.filter("url < other_url AND site <> other_site").select(
        "url", "other_url", "similarity"
    )


def twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each car to a group of duplicate records."""
    return group_duplicates(deduplicate_engines(load(spark, data_dir, "cars")))


def cross_site_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the same engine across sites without relying on its URL."""
    return match_across_sites(
        deduplicate_engines(load(spark, data_dir, "cars")).filter(extract_path() != "")
    )


def _find_similar_descriptions(cars: DataFrame, threshold: float) -> DataFrame:
    """Return the (``description``, ``other``) pairs, including self-pairs, whose ``similarity`` meets the threshold.

    Each description has several blocking keys, which together tolerate a few bad values or a
    different name. All descriptions that share a key are compared; skewed keys are split into chunks.
    """
    keyed = cars.selectExpr(
        f"explode(array_compact({_blocking_keys_expr()})) AS key", "description"
    )
    keys = materialize(keyed.distinct(), "keys")
    pairs = join_many_to_many(
        keys, keys.withColumnRenamed("description", "other"), ["key"]
    ).filter("description < other")
    pairs = (
        pairs.select("description", "other")
        .union(cars.select("description", "description"))
        .distinct()
    )
    features = cars.select("description", "car").distinct()
    symmetric = "array_distinct(array(struct(description, other), struct(other AS description, description AS other)))"
    return (
        pairs.join(features.toDF("description", "a"), "description")
        .join(features.toDF("other", "b"), "other")
        .selectExpr(
            "description",
            "other",
            f"explode(array({_similarity_expr('a', 'b')})) AS similarity",
        )
        .filter(f"similarity >= {literal(threshold)}")
        .selectExpr(f"inline({symmetric})", "similarity")
    )


def _name_tokens_expr(abbreviations: Mapping[str, str]) -> str:
    """Build SQL that tokenizes a name into words and numbers, normalizing case, punctuation and abbreviations."""
    name_expr = "replace(lower(coalesce(name, '')), ',', '.')"
    for pattern, replacement in abbreviations.items():
        name_expr = (
            f"regexp_replace({name_expr}, {literal(pattern)}, {literal(replacement)})"
        )
    token_pattern = literal(r"[\p{L}\p{M}]+|[0-9]+(?:\.[0-9]+)?")
    return f"regexp_extract_all({name_expr}, {token_pattern}, 0)"


def _blocking_keys_expr() -> str:
    """Build blocking keys: the full name with up to one column set, make and model with two, or all three alone."""
    full_name = "array_join(car.words, '')"
    name_exprs = {
        0: full_name,
        1: full_name,
        2: "array_join(slice(car.words, 1, 2), '')",
        3: "'any name'",
    }
    keys = []
    for num_sets, name_expr in name_exprs.items():
        for column_sets in combinations(_BLOCKING_COLUMN_SETS, num_sets):
            indices = [
                _COMPARISON_COLUMNS.index(column)
                for column_set in column_sets
                for column in column_set
            ]
            key_parts = listed(
                [
                    name_expr,
                    *(f"coalesce(car.measures[{index}], -1)" for index in indices),
                ]
            )
            keys.append(
                f"IF({name_expr} = '', NULL, xxhash64({len(keys)}, {key_parts}))"
            )
    return f"array({listed(keys)})"


def _similarity_expr(a: str, b: str) -> str:
    """Build SQL for the mean of name and spec similarity, or 0 if the names differ in make or model."""
    value_score = "CASE WHEN x = y THEN 1 WHEN abs(x - y) <= 0.1 * abs(x + y) / 2 THEN 0.5D WHEN x <> y THEN 0 END"
    same_fuel = f"DOUBLE(nullif({a}.fuel, '') = nullif({b}.fuel, ''))"
    scores = f"array_compact(concat(zip_with({a}.measures, {b}.measures, (x, y) -> {value_score}), array({same_fuel})))"
    score_sum = f"aggregate({scores}, {literal(_MISSING_VALUE_AGREEMENT * _PRIOR_VALUES)}, (total, x) -> total + x)"
    spec_score = f"{score_sum} / (size({scores}) + {literal(_PRIOR_VALUES)})"
    min_token_count = (
        f"least(size(array_distinct({a}.words)), size(array_distinct({b}.words)))"
    )
    token_overlap = f"size(array_intersect({a}.words, {b}.words)) / {min_token_count}"
    same_model = all_of(
        f"startswith(array_join({left}.words, ''), array_join(slice({right}.words, 1, 2), ''))"
        for left, right in ((a, b), (b, a))
    )
    return f"""CASE WHEN {min_token_count} = 0 THEN ({_MISSING_VALUE_AGREEMENT} + {spec_score}) / 2
        WHEN array_join({a}.words, '') = array_join({b}.words, '') THEN (1 + {spec_score}) / 2
        WHEN {same_model} THEN ({token_overlap} + {spec_score}) / 2
        ELSE 0 END"""
