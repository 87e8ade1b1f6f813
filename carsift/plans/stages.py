"""Ranking from stored records, and a restartable pipeline that runs both extraction and ranking."""

from pyspark.sql import DataFrame, SparkSession

from carsift.operators.report import build_ranking_report
from carsift.plans.extract import run_extract
from carsift.plans.files import convert_to_parquet, restore_crawl_files
from carsift.preferences import FAMILY_HATCHBACK, Preferences
from carsift.sources.folders import new_scratch_path
from carsift.sources.jsonl import is_published
from carsift.sources.published import VersionedTable
from carsift.sources.tables import (
    read_records,
    read_table,
    fingerprint_snapshot,
    table_path,
)


def rank_table(
    spark: SparkSession, records: str, preferences: Preferences = FAMILY_HATCHBACK
) -> DataFrame:
    """Build the ranking report from the Parquet record table at ``records``."""
    return build_ranking_report(read_records(spark, records), preferences)


def rank_json(
    spark: SparkSession,
    source: str,
    target: str,
    preferences: Preferences = FAMILY_HATCHBACK,
) -> DataFrame:
    """Convert the JSON Lines at ``source`` to a new Parquet table at ``target`` and rank its records."""
    convert_to_parquet(spark, source, target)
    return rank_table(spark, target, preferences)


def extract_and_rank(
    spark: SparkSession,
    snapshot: str,
    work: str,
    preferences: Preferences = FAMILY_HATCHBACK,
) -> DataFrame:
    """Extract pages to JSON Lines, convert to Parquet and rank, storing intermediate output in ``work``.

    A rerun with the same ``work`` directory skips the stages already completed for the same
    snapshot. A different or modified snapshot is processed from scratch in its own subdirectory.
    """
    staging_dir = f"{work}/snapshot-{fingerprint_snapshot(read_table(spark, snapshot, 'site_pages'))}"
    jsonl_path = f"{staging_dir}/jsonl"
    table = VersionedTable(spark, f"{staging_dir}/records")
    if not is_published(spark, jsonl_path):
        run_extract(spark, snapshot, jsonl_path, f"{staging_dir}/faults")
    if not table.current_folder():
        convert_to_parquet(spark, jsonl_path, table.new_folder())
    return rank_table(spark, table.location, preferences)


def best_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-100 report from the record table, using the default preferences."""
    return rank_table(spark, table_path(data_dir, "cars"))


def best_cars_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-100 report from all lines of the crawl's JSON Lines files."""
    return rank_json(
        spark, restore_crawl_files(spark, data_dir), new_scratch_path(spark, "records")
    )


def site_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-100 report end to end from the stored pages."""
    return extract_and_rank(
        spark, table_path(data_dir, "site_pages"), new_scratch_path(spark, "stages")
    )
