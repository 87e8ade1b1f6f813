"""Scalability tests for predicate pushdown, data skew handling and shuffle size."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import carsift
from carsift.operators.joins import join_lookup, salted_join
from carsift.operators.ordering import add_row_number, repeat_rows, get_top_k_per_group
from carsift.plans.page_audits import measure_coverage, review_sample
from carsift.plans.stages import best_cars
from carsift.sources.jsonl import IS_VALID_LINE, classify_lines
from carsift.sources.tables import load
from tests.support import assert_same_rows, collect_sorted_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of rows share the same key."""
    return spark.range(0, 40_000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, nullif(id, 10), -1) AS key"
    )


@pytest.fixture
def many_tasks(spark, large_scale):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_report_pushes_down_filters_and_avoids_shuffle(spark, tables, capsys):
    plan = get_query_plan(best_cars(spark, tables), capsys)
    assert (
        "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert (
        "GreaterThanOrEqual(vmax,180)" in plan
        and "Not(StringContains(name,Sedan))" in plan
    )


def test_html_is_parsed_once_and_never_shuffled(spark, tables, capsys):
    plan = get_query_plan(measure_coverage(load(spark, tables, "site_pages")), capsys)
    assert len(re.findall(r"\) MapInArrow", plan)) == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def test_filters_do_not_reparse_json(spark, tables, capsys):
    plan = get_query_plan(
        classify_lines(load(spark, tables, "car_lines")).filter(
            f"{IS_VALID_LINE} AND hp > 1 AND cc > 1"
        ),
        capsys,
    )
    assert plan.count("parseJson") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, tables, capsys):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(review_sample(spark, tables), capsys),
    )


@pytest.mark.usefixtures("large_scale")
def test_lookup_above_threshold_is_not_broadcast(spark, skewed, capsys):
    assert "Broadcast" in get_query_plan(
        join_lookup(skewed, spark.range(1).toDF("key"), ["key"]), capsys
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(skewed, spark.range(2).toDF("key"), ["key"]), capsys
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("many_tasks")
def test_add_row_number_distributes_duplicates_across_partitions(spark, skewed):
    numbered_df = add_row_number(skewed, ["key"])
    assert collect_sorted_rows(numbered_df) == [
        (row_number, key)
        for row_number, (key,) in enumerate(collect_sorted_rows(skewed), 1)
    ]
    rows_per_file_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.2 * skewed.count()


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_matches_row_number_for_small_and_large_k(spark, k):
    df = spark.range(0, 6000, numPartitions=5).selectExpr(
        "IF(id % 10 = 0, id % 7, 9) AS grp", "hash(id) AS value"
    )
    row_number_expr = "row_number() OVER (PARTITION BY grp ORDER BY value DESC) AS no"
    expected_df = df.selectExpr(row_number_expr, "*").filter(f"no <= {k}")
    assert_same_rows(
        get_top_k_per_group(df, ["grp"], [F.desc("value")], k), expected_df
    )


@pytest.mark.usefixtures("many_tasks")
def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES ('hot', 400001L), ('even', 20000L), ('once', 1L) AS counts(key, copies)"
    )
    repeated_df = repeat_rows(counts_df, "copies")
    assert_same_rows(repeated_df.groupBy("key").count(), counts_df)
    assert largest_partition_fraction(repeated_df) < 0.25


def test_jobs_run_without_package_installed_on_executors(small_tables, tmp_path):
    driver_script = f"""
import sys
sys.path.insert(0, {str(Path(carsift.__file__).parents[1])!r})
from carsift.plans import alternatives, fields
from carsift.session import build_session

spark = build_session(local_cores=2)
for query in (fields.rating_table, alternatives.similar_cars, alternatives.pareto_layers):
    assert query(spark, {small_tables!r}).collect()
"""
    result = subprocess.run(
        [sys.executable, "-c", driver_script],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]
