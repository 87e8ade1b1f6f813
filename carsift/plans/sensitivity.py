"""Sensitivity of the ranking to the buyer's criterion directions, weights and filters."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.operators.filters import with_failures
from carsift.operators.ordering import add_row_number, get_top_k_per_group
from carsift.operators.report import get_top_cars
from carsift.operators.scoring import (
    add_score,
    assign_points,
    assign_points_by_group,
    bucket_sql,
    compute_cut_points_by_group,
    build_merit_histogram,
    add_percent_ranks,
    rank_shortlist,
    ranking_order,
)
from carsift.plans.filtering import shortlist
from carsift.preferences import FAMILY_HATCHBACK, Criterion, Preferences, Term
from carsift.sources.folders import materialize
from carsift.sources.tables import load

# The default preferences, modified to favor newer models and include top speed in the score.
NEWER_AND_FASTER = replace(
    FAMILY_HATCHBACK,
    criteria=tuple(
        (
            replace(criterion, higher_is_better=True)
            if criterion.name == "year_from"
            else criterion
        )
        for criterion in FAMILY_HATCHBACK.criteria
    ),
    terms=(*FAMILY_HATCHBACK.terms, Term("vmax")),
)


def compare_rankings(
    ranking: DataFrame, alternative: Preferences = NEWER_AND_FASTER
) -> DataFrame:
    """Rescore an existing ranking with alternative criteria and terms, and return each car's rank change."""
    baseline = ranking.withColumnsRenamed({"no": "old_no", "score": "old_score"})
    rescored = add_score(
        assign_points(baseline, alternative.scored_criteria),
        alternative.terms,
        "new_score",
    )
    scores = rescored.select("old_no", "url", "old_score", "new_score")
    return add_row_number(
        scores, [F.desc("new_score"), "old_no"], name="new_no"
    ).selectExpr(
        "INT(old_no) AS old_no",
        "INT(new_no) AS new_no",
        "url",
        "old_score",
        "new_score",
        "INT(old_no - new_no) AS climb",
    )


def compute_weight_sensitivity(
    cars: DataFrame,
    preferences: Preferences = FAMILY_HATCHBACK,
    percents: Sequence[int] = (0, 50, 200),
) -> DataFrame:
    """Scale one score term at a time and compare each resulting top K with the baseline."""

    def build_scenario_sql(scaled_term: Term, percent: int) -> str:
        factor = literal(percent / 100)
        score_expr = " + ".join(
            f"{t.value()} * {factor}" if t is scaled_term else t.value()
            for t in preferences.terms
        )
        return f"struct({literal(scaled_term.criterion)} AS term, {percent} AS percent, {score_expr} AS score)"

    points = assign_points(
        rank_shortlist(cars, preferences), preferences.scored_criteria
    )
    scenarios = listed(
        build_scenario_sql(term, percent)
        for term in preferences.terms
        for percent in percents
    )
    rescored = points.selectExpr("no", "url", f"inline(array({scenarios}))")
    top_cars = get_top_k_per_group(
        rescored, ["term", "percent"], [F.desc("score"), "no"], preferences.top, "place"
    )
    return top_cars.groupBy("term", "percent").agg(
        *exprs(
            f"INT(count_if(no <= {preferences.top})) AS kept",
            "INT(max(no)) AS deepest_no",
            "min_by(url, place) AS winner_url",
            "max(score) AS winner_score",
        )
    )


def compute_filter_sensitivity(
    cars: DataFrame, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Drop one filter clause at a time, rerank that population, and compare its top K with the baseline.

    A population is the shortlist plus the cars that fail only that clause. Each subset's histogram is
    computed once, and the histograms are summed per clause. Every population contains the baseline
    top K, so only cars that reach the baseline's minimum score in that population need to be sorted.
    """
    criteria = preferences.scored_criteria
    num_clauses = len(preferences.clauses)
    explode_clauses_expr = f"explode(sequence(coalesce(first_failed, 1), coalesce(first_failed, {num_clauses}))) AS clause"

    def filter_eligible(df: DataFrame) -> DataFrame:
        complete_rows = df.dropna(
            subset=[criterion.name for criterion in preferences.criteria]
        )
        return with_failures(complete_rows, preferences.clauses).filter("failures <= 1")

    histograms = (
        build_merit_histogram(filter_eligible(cars), criteria, ["first_failed"])
        .selectExpr("*", explode_clauses_expr)
        .groupBy("clause", "attr", "value")
        .agg(F.expr("sum(rows) AS rows"))
    )
    cut_points = compute_cut_points_by_group(histograms, criteria, ["clause"])

    def score_per_clause(df: DataFrame) -> DataFrame:
        points = assign_points_by_group(
            filter_eligible(df).selectExpr("*", explode_clauses_expr),
            criteria,
            ["clause"],
            cut_points,
        )
        return add_score(points, preferences.terms)

    baseline = materialize(
        get_top_cars(cars, preferences).select(*cars.columns), "original"
    )
    threshold_expr = F.expr(
        f"IF(count(*) = {preferences.top}, min(score), NULL) AS floor"
    )
    thresholds = F.broadcast(
        score_per_clause(baseline).groupBy("clause").agg(threshold_expr)
    )  # One row per clause.
    candidates = (
        score_per_clause(cars)
        .join(thresholds, "clause", "left")
        .filter("floor IS NULL OR score >= floor")
    )
    summary = (
        get_top_k_per_group(candidates, ["clause"], ranking_order(), preferences.top)
        .join(
            F.broadcast(baseline.selectExpr("url", "url AS kept_url").distinct()),
            "url",
            "left",
        )
        .groupBy("clause")
        .agg(
            *exprs(
                "max(population) AS population",
                "INT(sum(failures)) AS newcomers",
                "INT(count(DISTINCT kept_url)) AS kept",
                "min_by(url, no) AS winner_url",
                "max(score) AS winner_score",
            )
        )
    )
    clauses = cars.sparkSession.range(1, num_clauses + 1, numPartitions=1).selectExpr(
        "INT(id) AS clause"
    )
    return clauses.join(summary, "clause", "left").fillna(
        0, ["population", "newcomers", "kept"]
    )


def correlate_criteria(
    cars: DataFrame, criteria: Sequence[Criterion] = FAMILY_HATCHBACK.criteria
) -> DataFrame:
    """For each pair of criteria, correlate their percent ranks and count the cars in the same bucket."""
    pairs = list(combinations(sorted(criterion.name for criterion in criteria), 2))
    rank_structs = listed(
        f"struct({first}_p AS x, {second}_p AS y)" for first, second in pairs
    )
    pair_stats = (
        add_percent_ranks(cars, criteria)
        .selectExpr(f"posexplode(array({rank_structs})) AS (pair, p)")
        .groupBy("pair")
        .agg(
            *exprs(
                "try_divide(covar_pop(p.x, p.y), stddev_pop(p.x) * stddev_pop(p.y)) AS correlation",
                f"count_if({bucket_sql('p.x')} = {bucket_sql('p.y')}) AS same_bucket",
            )
        )
    )
    values_sql = listed(
        f"({pair_id}, {literal(first)}, {literal(second)})"
        for pair_id, (first, second) in enumerate(pairs)
    )
    pair_names = cars.sparkSession.sql(
        f"VALUES {values_sql} AS names(pair, first_criterion, second_criterion)"
    )
    return (
        pair_names.join(pair_stats, "pair", "left")
        .fillna(0, ["same_bucket"])
        .drop("pair")
    )


def corrected_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default ranking with one that favors newer models and includes top speed."""
    return compare_rankings(rank_shortlist(load(spark, data_dir, "cars")))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zeroing, halving and doubling each weight affects the top 100."""
    return compute_weight_sensitivity(load(spark, data_dir, "cars"))


def filter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each filter affects the top 100, rescoring because scores are relative to the shortlist."""
    return compute_filter_sensitivity(load(spark, data_dir, "cars"))


def criteria_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the criteria over the shortlist to detect double counting in the score."""
    return correlate_criteria(shortlist(spark, data_dir))
