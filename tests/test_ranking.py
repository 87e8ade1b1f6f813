"""Boundary tests for filters, score buckets and the ranking report."""

import random
from dataclasses import replace

import pytest

from carsift.operators.filters import apply_clauses
from carsift.operators.report import build_ranking_report
from carsift.operators.scoring import (
    assign_points,
    assign_points_by_group,
    bucket_sql,
    add_percent_ranks,
)
from carsift.plans.ranking import full_ranking
from carsift.preferences import FAMILY_HATCHBACK, Criterion, Lacks, Preferences, Term
from tests.samples import car
from tests.support import assert_same_rows, make_df, collect_sorted_rows

# Five cars with percent ranks 1, 0.75, 0.5, 0.25 and 0 on every criterion.
COLUMNS = "name acc cc fuel_avg fuel_reports_count trunk rating rating_count weight vmax year_from".split()
RANKED_CARS = [
    car(values[0], **dict(zip(COLUMNS, values)))
    for values in [
        ("A", 8.0, 1200, 5.0, 50, 500, 4.8, 50, 1000, 220, 2008),
        ("B", 9.0, 1400, 6.0, 40, 470, 4.6, 40, 1100, 210, 2009),
        ("C", 10.0, 1500, 7.0, 30, 440, 4.4, 30, 1200, 200, 2010),
        ("D", 11.0, 1600, 8.0, 20, 410, 4.2, 20, 1300, 190, 2011),
        ("E", 11.9, 1850, 9.0, 5, 385, 4.0, 5, 1400, 180, 2013),
    ]
]
ASC_DESC_CRITERIA = [
    Criterion("up", True, (1, 2, 3, 4)),
    Criterion("down", False, (1, 2, 3, 4)),
]


def random_populations(spark, group_sizes):
    rng = random.Random(0)
    values = [
        None,
        -1e300,
        -2.5,
        -0.0,
        0.0,
        1e-300,
        1.0,
        1.0000001,
        1.0000002,
        7.0,
        7.0,
        1e300,
    ]
    rows = [
        (group, rng.choice(values), rng.choice([rng.random(), rng.random(), None]))
        for group, size in enumerate(group_sizes)
        for _ in range(size)
    ]
    return make_df(spark, rows, "grp int, up double, down double")


def window_ranks(df):
    return df.selectExpr(
        "*",
        "percent_rank() OVER (PARTITION BY grp ORDER BY up) AS up_p",
        "percent_rank() OVER (PARTITION BY grp ORDER BY down DESC) AS down_p",
    )


def window_points(df):
    return window_ranks(df).selectExpr(
        *df.columns,
        *(f"DOUBLE({bucket_sql(rank_col)})" for rank_col in ("up_p", "down_p")),
    )


def test_report_scores_at_bucket_boundaries(spark):
    report = build_ranking_report(make_df(spark, RANKED_CARS[::-1], "cars")).collect()
    assert [(row.no, row.name, row.score) for row in report] == [
        (1, "A", "18.23"),
        (2, "B", "18.23"),
        (3, "C", "10.85"),
        (4, "D", "6.90"),
        (5, "E", "6.90"),
    ]
    assert (report[4].fuel_avg, report[4].lpg, report[4].rating, report[4]["from"]) == (
        "9.0(5)",
        None,
        "4.0(5)",
        2013,
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_single_or_all_tied_cars_get_minimum_score(spark, copies):
    assert [
        row.score
        for row in build_ranking_report(
            make_df(spark, [car()] * copies, "cars")
        ).collect()
    ] == ["6.90"] * copies


def test_filter_boundaries(spark):
    passing = {
        "name": ["", "Auto Sportwagon", "sedan"],
        "hp": [81, 149],
        "length": [3850, 4500],
        "width": [None],
    }
    failing = {
        "name": [None, "Auto Wagon"],
        "hp": [80, 150],
        "acc": [12.0],
        "cc": [1851],
        "fuel_avg": [None],
    }
    cars = [
        car(expected_outcome, **{column: value})
        for expected_outcome, cases in (("pass", passing), ("fail", failing))
        for column, values in cases.items()
        for value in values
    ]
    assert (
        collect_sorted_rows(apply_clauses(make_df(spark, cars, "cars")).select("url"))
        == [("pass",)] * 8
    )


def test_grouped_points_match_percent_rank_buckets_across_group_sizes(spark):
    df = random_populations(spark, [*range(1, 30)] * 4)
    assert_same_rows(
        assign_points_by_group(df, ASC_DESC_CRITERIA, ["grp"]).drop("population"),
        window_points(df),
    )


@pytest.mark.parametrize("size", [2, 3, 4, 9, 400])
def test_ungrouped_points_match_percent_rank_buckets(spark, size):
    df = random_populations(spark, [size])
    assert_same_rows(assign_points(df, ASC_DESC_CRITERIA), window_points(df))


@pytest.mark.usefixtures("large_scale")
def test_ranks_match_percent_rank_for_ties_nulls_and_unique_values(spark):
    df = random_populations(spark, [3000])
    assert collect_sorted_rows(
        add_percent_ranks(df, ASC_DESC_CRITERIA)
    ) == collect_sorted_rows(window_ranks(df))


def test_report_applies_custom_preferences(spark):
    preferences = Preferences(
        (Lacks("name", "E"),),
        (Criterion("cc", higher_is_better=True),),
        (Term("cc", 2),),
        top=2,
    )
    report_df = build_ranking_report(make_df(spark, RANKED_CARS, "cars"), preferences)
    assert [(row.name, row.score) for row in report_df.collect()] == [
        ("D", "3.00"),
        ("C", "2.50"),
    ]


def test_report_excludes_cars_missing_required_values(spark):
    cars = [
        car(name="Unknown consumption", fuel_avg=None),
        car(name="Unknown top speed", vmax=None),
    ]
    report_df = build_ranking_report(
        make_df(spark, cars, "cars"), replace(FAMILY_HATCHBACK, clauses=())
    )
    assert [row.name for row in report_df.collect()] == ["Unknown top speed"]


def test_score_term_requires_matching_criterion():
    with pytest.raises(ValueError, match="hp"):
        replace(FAMILY_HATCHBACK, terms=(Term("hp"),))


def test_attainable_scores_preserve_floating_point_differences():
    scores = FAMILY_HATCHBACK.attainable_scores()
    assert len(scores) == 1004
    assert {10.3, 10.299999999999999} <= set(scores)


@pytest.mark.usefixtures("large_scale")
def test_full_ranking_is_written_in_rank_order(spark, tables):
    files = sorted(full_ranking(spark, tables).inputFiles())
    ranks = [row.no for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) > 1
    assert ranks == list(range(1, len(ranks) + 1))
