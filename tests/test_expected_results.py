"""Compare queries with their reference SQL on sample and edge-case tables, and check row counts on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carsift.directory import find_queries
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    expected_sql,
    write_tables,
)

ALL_QUERIES = find_queries()
QUERIES = {name: query for name, query in ALL_QUERIES.items() if expected_sql(query)}

EMPTY_INPUT_ROW_COUNTS = {
    "approx_catalog_counts": 1,
    "column_profile": 22,
    "criteria_correlation": 45,
    "filter_funnel": 24,
    "filter_sensitivity": 24,
    "learned_weights": 8,
}


def count_rows(spark, query, data_dir):
    return len(query(spark, data_dir).collect())


def submit_checks(request, check, data_dir, spark_conf):
    """Run ``check`` on the selected queries concurrently, since a single small job leaves cores idle."""
    session = request.getfixturevalue("spark").newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(check, session, ALL_QUERIES[name], data_dir)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_runs(request, tables):
    yield from submit_checks(request, assert_matches_sql, tables, {})


@pytest.fixture(scope="module")
def odd_runs(request, odd_tables):
    spark_conf = {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    yield from submit_checks(request, assert_matches_sql, odd_tables, spark_conf)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    yield from submit_checks(
        request, count_rows, write_tables(tmp_path_factory.mktemp("empty")), {}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(sample_runs, name):
    assert sample_runs[name].result().num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcasts(odd_runs, name):
    assert odd_runs[name].result().num_rows > 0


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_row_count_on_empty_tables(empty_runs, name):
    assert empty_runs[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
