"""Batch matching and ranking for buyer profiles, each with its own filters, weights and result limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, literal
from carsift.functions.urls import extract_brand
from carsift.operators.ordering import get_top_k_per_group
from carsift.operators.profiles import match_profiles, prepare_profiles
from carsift.operators.records import deduplicate_engines
from carsift.operators.scoring import assign_points_by_group
from carsift.preferences import FAMILY_HATCHBACK, Term
from carsift.sources.folders import materialize
from carsift.sources.tables import load

# Score terms with default weights, which a profile can override.
PROFILE_TERMS = (*FAMILY_HATCHBACK.terms, Term("vmax", 0.0))


def count_matches(engines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count matching cars and distinct brands per profile, including profiles with no matches."""
    counts = (
        match_profiles(
            engines.withColumn("brand", extract_brand()), prepare_profiles(profiles)
        )
        .groupBy("profile_id")
        .agg(*exprs("count(*) AS cars", "count(DISTINCT brand) AS brands"))
    )
    return (
        profiles.select("profile_id")
        .join(counts, "profile_id", "left")
        .fillna(0, ["cars", "brands"])
    )


def rank_for_profiles(engines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each profile's top cars, scored against its matching cars with no null criteria.

    Scores are rounded to six decimal places, and ties are broken by URL.
    """
    criteria = FAMILY_HATCHBACK.criteria
    prepared_profiles = prepare_profiles(
        profiles.fillna(FAMILY_HATCHBACK.top, ["top_n"])
    )
    complete_engines = materialize(
        engines.dropna(subset=[criterion.name for criterion in criteria]), "engines"
    )
    # Older models score higher by default; negate the year for profiles that prefer newer ones.
    matches = match_profiles(
        complete_engines, prepared_profiles, keep=["weights", "prefer_newer", "top_n"]
    ).withColumn("year_from", F.expr("IF(prefer_newer, -year_from, year_from)"))
    score_sql = " + ".join(
        t.value(f"coalesce(weights.{t.criterion}, {literal(t.weight)})")
        for t in PROFILE_TERMS
    )
    scored = assign_points_by_group(matches, criteria, ["profile_id"]).selectExpr(
        "profile_id", "url", f"round({score_sql}, 6) AS score", "population", "top_n"
    )
    max_top_n = prepared_profiles.agg(F.max("top_n")).first()[0] or 0
    top_cars = get_top_k_per_group(
        scored, ["profile_id"], [F.desc("score"), "url"], max_top_n
    ).filter("no <= top_n")
    return top_cars.select("profile_id", "no", "url", "score", "population")


def profile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars and brands that match each saved buyer profile."""
    return count_matches(
        deduplicate_engines(load(spark, data_dir, "cars")),
        load(spark, data_dir, "buyer_profiles"),
    )


def profile_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked cars for each saved buyer profile."""
    return rank_for_profiles(
        deduplicate_engines(load(spark, data_dir, "cars")),
        load(spark, data_dir, "buyer_profiles"),
    )
