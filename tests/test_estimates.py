"""Check that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from carsift.operators.scoring import assign_points, add_percent_ranks
from carsift.plans import estimates
from carsift.plans.ranking_sql import CRITERIA, RANKING, SCORE
from carsift.plans.shared_sql import BRAND, IS_SPEC, MODEL, URL_PATH, STORED_PAGES
from carsift.preferences import Criterion
from tests.samples import car, engine_path, page_row
from tests.support import collect_sorted_rows, run_sql, write_tables


def test_approx_cut_points_misclassify_only_rows_near_boundaries(spark):
    ids_df = spark.range(0, 60_000, numPartitions=7)
    df = ids_df.selectExpr("DOUBLE(hash(id)) AS spread", "least(id % 30, 20) AS tied")
    criteria = [
        Criterion("spread", False, (1, 2, 3, 4)),
        Criterion("tied", True, (1, 2, 3, 4)),
    ]
    scored_df = add_percent_ranks(
        assign_points(df, criteria, estimates.estimate_cuts(df, criteria)), criteria
    )
    for name in ("spread", "tied"):
        assert scored_df.filter(
            f"{name}_p NOT BETWEEN ({name}_s - 1) / 4 - 0.002 AND {name}_s / 4 + 0.002"
        ).isEmpty()


def test_approx_points_are_within_rank_tolerance(spark, tables):
    exact_rows = run_sql(
        f"FROM ({RANKING}) QUALIFY count(*) OVER (PARTITION BY url) = 1", tables
    ).to_pylist()
    approx_df = estimates.approx_scores(spark, tables)
    approx_by_url = {row.url: row for row in approx_df.collect()}
    num_cars = exact_rows[0]["population"]
    assert approx_df.count() == num_cars
    assert approx_df.filter(f"score <> {SCORE}").isEmpty()
    tolerance = 0.001 + 2 / num_cars
    for row in exact_rows:
        for name, (_, scale) in CRITERIA.items():
            quartile = scale.index(approx_by_url[row["url"]][f"{name}_s"])
            assert (
                quartile / 4 - tolerance
                <= row[f"{name}_p"]
                <= (quartile + 1) / 4 + tolerance
            )


def test_approx_brand_quartiles_are_within_rank_tolerance(spark, any_tables):
    criterion_queries = (
        f"SELECT {BRAND} AS brand, '{name}', list({name}::DOUBLE ORDER BY {name}) FROM cars "
        f"WHERE brand IS NOT NULL AND {name} IS NOT NULL GROUP BY brand"
        for name in CRITERIA
    )
    groups = collect_sorted_rows(
        run_sql(" UNION ALL ".join(criterion_queries), any_tables)
    )
    actual = collect_sorted_rows(estimates.approx_brand_quartiles(spark, any_tables))
    assert [row[:3] for row in actual] == [
        (brand, name, len(values)) for brand, name, values in groups
    ]
    for (_, _, n, *quartiles), (_, _, values) in zip(actual, groups):
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert (
                bisect_left(values, quartile) - 1
                <= probability * n
                <= bisect_right(values, quartile) + 1
            )


def test_approx_catalog_counts_are_close_to_exact_counts(spark, any_tables):
    exact_sql = f"""
        SELECT if(grouping(brand) = 1, 'all', 'brand'), coalesce(brand, ''), count(*),
            count(DISTINCT {URL_PATH}), count(DISTINCT {BRAND} || '/' || {MODEL})
        FROM (SELECT url, coalesce(brand, '') AS brand FROM ({STORED_PAGES} AND {IS_SPEC})) GROUP BY ROLLUP (brand)"""
    actual = collect_sorted_rows(estimates.approx_catalog_counts(spark, any_tables))
    for approx_row, exact_row in zip(
        actual, collect_sorted_rows(run_sql(exact_sql, any_tables)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03, abs=1)


def test_estimates_handle_null_and_empty_values(spark, tmp_path):
    pages = [
        page_row(engine_path(), "", brand=None),
        page_row(engine_path(), "", site="https://b.example", brand=""),
        page_row(engine_path(model=""), "", brand="no model"),
        page_row(engine_path("2"), None),
    ]
    data_dir = write_tables(
        tmp_path,
        site_pages=pages,
        cars=[car(acc=9.0), car(None, seats=2), car(acc=None), {}],
    )
    assert collect_sorted_rows(estimates.approx_catalog_counts(spark, data_dir)) == [
        ("all", "", 3, 2, 1),
        ("brand", "", 2, 1, 1),
        ("brand", "no model", 1, 1, 0),
    ]
    assert collect_sorted_rows(estimates.approx_brand_quartiles(spark, data_dir))[
        0
    ] == ("b", "acc", 1, 9.0, 9.0, 9.0)
    assert [
        row.score for row in estimates.approx_scores(spark, data_dir).collect()
    ] == [pytest.approx(6.9)]
