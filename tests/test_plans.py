"""Tests for the scans and shuffles in each job's executed query plans."""

import re

import pytest
from pyspark.sql import functions as F
from carsift.operators.joins import KeyBloomFilter, join_many_to_many, exclude_keys
from carsift.plans import recrawl
from carsift.plans.crawl_plan import plan_recrawl
from carsift.plans.extract import extract_records
from carsift.plans.fields import read_stored_engines
from carsift.plans.links import brand_links
from carsift.plans.ranking import full_ranking, percent_ranks
from carsift.plans.resume import ResumableExtract
from carsift.schema import RECORD_COLUMNS
from carsift.sources.published import VersionedTable
from carsift.sources.tables import load
from tests.support import assert_same_rows


def find_plan_nodes(plans, node_name):
    """Return the details of each node named ``node_name`` in the final physical plans."""
    nodes = []
    for plan in plans:
        tree, _, details = plan.partition("\n\n")
        node_ids = set(
            re.findall(
                rf"[ *]{node_name} +\((\d+)\)",
                tree.rpartition("== Initial Plan ==")[0] or tree,
            )
        )
        nodes += [
            node
            for node in details.strip().split("\n\n")
            if node[1:].partition(")")[0] in node_ids
        ]
    return nodes


def find_html_shuffles(plans):
    return [node for node in find_plan_nodes(plans, "Exchange") if "html#" in node]


@pytest.fixture
def pages(spark, small_tables):
    return load(spark, small_tables, "site_pages")


@pytest.mark.usefixtures("large_scale")
def test_recrawl_shuffles_html_only_from_fetch_log(
    spark, small_tables, pages, tmp_path, plans
):
    table = VersionedTable(spark, str(tmp_path / "records"))
    fetches_df = load(spark, small_tables, "page_fetches")
    table.publish(read_stored_engines(pages).select(*RECORD_COLUMNS))
    recrawl.refresh_records(table, pages, fetches_df)
    plan_recrawl(pages, fetches_df, str(tmp_path / "plan"))
    shuffles = find_html_shuffles(plans())
    assert all("fetch_id" in node for node in shuffles)


@pytest.mark.usefixtures("large_scale")
def test_exclude_keys_avoids_shuffling_unmatched_rows(spark):
    df = spark.range(0, 20_000, numPartitions=2).withColumn(
        "home", F.spark_partition_id()
    )
    unmatched_df = exclude_keys(df, spark.range(0, 20_000, 10)).withColumn(
        "moved", F.col("home") != F.spark_partition_id()
    )
    unmatched_df = unmatched_df.toPandas()
    assert (
        sorted(unmatched_df.id) == [key for key in range(20_000) if key % 10]
        and unmatched_df.moved.mean() < 0.01
    )


def test_bloom_filter_splits_all_rows_without_false_negatives(spark):
    df = spark.range(1000).selectExpr("nullif(STRING(id), '7') AS key")
    bloom_filter = KeyBloomFilter(df.where("key LIKE '%1'"))
    assert_same_rows(
        bloom_filter.possible(df, "key").union(bloom_filter.impossible(df, "key")), df
    )
    assert bloom_filter.impossible(df, "key").where("key LIKE '%1'").isEmpty()
    assert KeyBloomFilter(df.limit(0)).possible(df, "key").isEmpty()


@pytest.mark.usefixtures("large_scale")
def test_skewed_many_to_many_join_matches_standard_join(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("least(id, 100) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, ["key"], block_rows=16),
        left_df.join(right_df, "key"),
    )


def test_brand_links_pushes_down_index_page_filter(spark, small_tables, plans):
    brand_links(spark, small_tables).collect()
    [scan] = find_plan_nodes(plans(), "Scan parquet")
    assert "StringEndsWith(url,/dane-techniczne/)" in scan


def test_extract_traverses_only_listing_partitions_and_scans_details_once(pages, plans):
    extract_records(pages)
    scans = [
        node for node in find_plan_nodes(plans(), "Scan parquet") if "/parsed-" in node
    ]
    detail_scans = [node for node in scans if "PartitionFilters" not in node]
    assert len(scans) > len(detail_scans) == 1


def test_resumed_extract_scans_html_once(spark, pages, tmp_path, plans):
    while not ResumableExtract(spark, str(tmp_path), waves=3).run(pages, max_waves=1):
        pass
    assert (
        sum("html:string" in node for node in find_plan_nodes(plans(), "Scan parquet"))
        == 1
    )


def test_full_ranking_is_sorted_once(spark, small_tables, plans):
    full_ranking(spark, small_tables)
    assert set(re.findall(r"rangepartitioning\((\w+)", "".join(plans()))) == {"score"}


def test_percent_ranks_share_one_broadcast(spark, small_tables, plans):
    percent_ranks(spark, small_tables).collect()
    assert len(find_plan_nodes(plans(), "BroadcastExchange")) == 1


@pytest.mark.usefixtures("large_scale")
def test_percent_ranks_prune_unused_columns(spark, small_tables, plans):
    percent_ranks(spark, small_tables)
    scans = find_plan_nodes(plans(), "Scan parquet")
    assert scans and not any("height" in node for node in scans)
