"""Test how stored tables handle repeated, late-arriving and interrupted updates."""

import pytest

from carsift.plans import recrawl, runs, runs_sql
from carsift.plans.fields import read_stored_engines
from carsift.plans.quality import deduplicate
from carsift.schema import RECORD_COLUMNS
from carsift.sources.published import VersionedTable
from carsift.sources.tables import load, read_table
from tests.samples import at, car, line
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql


def test_dedup_quarantines_rows_without_a_url_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    cars_df = load(spark, odd_tables, "cars")
    output_dir = str(tmp_path / "engines")
    quarantine_dir = str(tmp_path / "quarantine")
    deduplicated_df = deduplicate(cars_df, output_dir, quarantine_dir).select(
        *RECORD_COLUMNS
    )
    assert_same_rows(
        VersionedTable(spark, quarantine_dir).read(), cars_df.filter("url IS NULL")
    )
    assert_same_rows(
        deduplicate(deduplicated_df, output_dir, quarantine_dir),
        deduplicated_df.selectExpr("*", "1", "1"),
    )


def test_upsert_of_older_run_does_not_overwrite_newer_records(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "records"))
    quarantine_dir = str(tmp_path / "quarantine")
    table.publish(make_df(spark, [car("a"), car("b")], "cars"))

    def upsert(*lines):
        return collect_sorted_rows(
            runs.upsert_records(
                table, make_df(spark, lines, "car_lines"), quarantine_dir
            ).select("hp", "action")
        )

    newer_lines = [line(1, car("a", hp=120), run=2), line(2, car("c"), run=2)]
    assert upsert(*newer_lines) == [
        (100, "inserted"),
        (100, "untouched"),
        (120, "updated"),
    ]
    assert upsert(*newer_lines) == [
        (100, "unchanged"),
        (100, "untouched"),
        (120, "unchanged"),
    ]
    late_lines = [
        line(3, car("a", hp=90), run=1),
        line(4, "{"),
        line(5, car(None)),
        line(6, ""),
    ]
    assert upsert(*late_lines) == [
        (100, "untouched"),
        (100, "untouched"),
        (120, "untouched"),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, quarantine_dir).read().select("line_id")
    ) == [(4,), (5,)]


def test_snapshot_merge_is_idempotent(spark, odd_tables, tmp_path):
    fetches_df = load(spark, odd_tables, "page_fetches")
    snapshot_dir = str(tmp_path)
    first_merge_df = recrawl.merge_snapshot(
        load(spark, odd_tables, "site_pages"), fetches_df, snapshot_dir
    )
    second_merge_df = recrawl.merge_snapshot(
        read_table(spark, snapshot_dir, "site_pages"), fetches_df, snapshot_dir
    )
    assert_same_rows(
        second_merge_df, first_merge_df.drop("action").selectExpr("*", "'kept'")
    )


def test_incremental_refresh_matches_full_extraction_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    pages_df = load(spark, odd_tables, "site_pages")
    fetches_df = load(spark, odd_tables, "page_fetches")
    table = VersionedTable(spark, str(tmp_path / "records"))
    table.publish(read_stored_engines(pages_df).select(*RECORD_COLUMNS))
    assert not recrawl.refresh_records(table, pages_df, fetches_df).isEmpty()
    assert recrawl.refresh_records(table, pages_df, fetches_df).isEmpty()
    expected_df = read_stored_engines(
        recrawl.merge_snapshot(pages_df, fetches_df, str(tmp_path / "snapshot"))
    )
    assert_same_rows(table.read(), expected_df.select(*RECORD_COLUMNS))


def test_late_files_split_and_merge_validity_periods(spark, tmp_path):
    history = runs.RecordHistory(spark, str(tmp_path))

    def load_and_get_periods(*lines):
        return collect_sorted_rows(
            history.load(make_df(spark, lines, "car_lines")).select(
                "valid_from", "valid_to"
            )
        )

    assert load_and_get_periods(line(1, car(), run=0), line(2, car(), run=2)) == [
        (at(), None)
    ]
    assert load_and_get_periods(line(3, "", run=1)) == [
        (at(), at(days=1)),
        (at(days=2), None),
    ]
    assert load_and_get_periods(line(4, car(), run=1)) == [(at(), None)]


def test_history_is_consistent_after_out_of_order_repeated_and_interrupted_loads(
    spark, odd_tables, tmp_path, monkeypatch
):
    lines_df = load(spark, odd_tables, "car_lines")

    def load_where(condition):
        return runs.RecordHistory(spark, str(tmp_path)).load(lines_df.filter(condition))

    load_where("day(run_at) IN (1, 5) AND file_name <> 'a'")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "publish")
        load_where("day(run_at) IN (2, 3, 6)")
    load_where("day(run_at) = 4 OR file_name = 'a'")
    assert_same_rows(
        load_where("file_name = 'b'"), run_sql(runs_sql.RECORD_HISTORY, odd_tables)
    )
