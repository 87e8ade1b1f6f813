"""Streaming jobs lose and repeat nothing when they are stopped in the middle of a batch."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from carsift.operators.report import build_ranking_report
from carsift.preferences import FAMILY_HATCHBACK
from carsift.sources.published import AppendTable
from carsift.sources.tables import load, split_into_ranges
from carsift.streaming import fetches, fetches_sql, lines, lines_sql
from carsift.streaming.state import KeyedState, StateTable
from tests.samples import car, engine_documents, engine_path, engines, fetch, line
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

JOBS = [
    (lines.JsonIngest, [], lines_sql.STREAM_JSON_INGEST),
    (lines.LiveReport, [], lines_sql.STREAM_BEST_CARS),
    (lines.ProfileAlerts, ["cars", "buyer_profiles"], lines_sql.STREAM_PROFILE_ALERTS),
    (fetches.LiveRecords, [], fetches_sql.STREAM_PAGE_RECORDS),
    (fetches.VisitPairing, [], fetches_sql.STREAM_VISIT_JOIN),
    (fetches.EngineDiscovery, ["site_pages"], fetches_sql.STREAM_NEW_ENGINES),
    (fetches.FetchHealth, [], fetches_sql.STREAM_FETCH_HEALTH),
]


def deliver(job, rows, inbox):
    make_df(job.spark, rows, job.source).write.parquet(str(inbox), mode="append")
    job.catch_up(str(inbox))
    return job.result()


@pytest.mark.parametrize(
    ("kind", "fixed", "sql"), JOBS, ids=[kind.__name__ for kind, _, _ in JOBS]
)
def test_a_stop_after_a_write_changes_nothing(
    spark, odd_tables, tmp_path, monkeypatch, kind, fixed, sql
):
    inbox = str(tmp_path / "inbox")
    table = load(spark, odd_tables, kind.source)
    append = AppendTable.append

    def restarted():
        return kind(
            spark,
            str(tmp_path / "job"),
            *(load(spark, odd_tables, name) for name in fixed),
        )

    def stop_after_a_new_write(self, rows, number):
        known = number in self.finished()
        stored = append(self, rows, number)
        if not known:
            raise InterruptedError("stopped by the test")
        return stored

    earlier, later = split_into_ranges(table, table.columns[0], 2)
    earlier.write.parquet(inbox)
    restarted().catch_up(inbox)
    repeats = (
        earlier.filter("fetch_id % 2 = 0")
        if kind.source == "page_fetches"
        else earlier.limit(0)
    )
    later.union(repeats).write.parquet(inbox, mode="append")

    monkeypatch.setattr(AppendTable, "append", stop_after_a_new_write)
    for stops in range(4):
        try:
            restarted().catch_up(inbox)
            break
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
    assert stops > 0
    assert_same_rows(restarted().result(), run_sql(sql, odd_tables))


def test_merging_keeps_the_content_and_few_folders_to_read(spark, tmp_path):
    def summed(rows):
        return rows.groupBy("key").sum("value").toDF("key", "value")

    for number in range(7):
        table = StateTable(spark, str(tmp_path), summed, fan_in=2)
        for _ in range(2):
            table.add(
                make_df(spark, [("a", 10**number)], "key string, value bigint"), number
            )
        assert collect_sorted_rows(table.read()) == [("a", int("1" * (number + 1)))]
    assert collect_sorted_rows(table.read(up_to=2)) == [("a", 111)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_a_lookup_opens_only_the_buckets_of_its_keys(spark, tmp_path):
    for number, keys in enumerate(
        [spark.range(100), spark.range(0), spark.range(50, 150)]
    ):
        KeyedState(spark, str(tmp_path), "id", fan_in=2).add(keys, number)
    own = spark.sql("SELECT pmod(xxhash64(70L), 16)").first()[0]
    others = [
        file
        for file in tmp_path.glob("*/*/bucket=*/*.parquet")
        if file.parent.name != f"bucket={own}"
    ]
    for file in others:
        file.write_text("damaged on purpose")
    found = KeyedState(spark, str(tmp_path), "id", fan_in=2).lookup(
        spark.range(70, 71), 2
    )
    assert others and collect_sorted_rows(found) == [(70,), (70,)]


def test_an_engine_is_queued_once_however_often_it_is_seen(spark, tmp_path):
    job = fetches.EngineDiscovery(
        spark, str(tmp_path / "job"), make_df(spark, [], "site_pages")
    )
    for number, seconds in enumerate([50, 90, 10]):
        found = deliver(
            job,
            [fetch(number, f"/list-{number}/", seconds, html=engines("/new/"))],
            tmp_path / "inbox",
        )
    assert (
        spark.read.parquet(f"{tmp_path}/job/frontier/batches/*/*/*.parquet").count()
        == 1
    )
    assert [row.found_on[-8:] for row in found.collect()] == ["/list-2/"]


def test_a_batch_that_moves_no_cut_leaves_the_shortlist_unread(
    spark, tmp_path, monkeypatch
):
    preferences = replace(FAMILY_HATCHBACK, top=2)
    inbox = tmp_path / "inbox"
    job = lines.LiveReport(spark, str(tmp_path / "job"), preferences)
    cars = [car(url, name=url) for url in "abcdefgh"]
    deliver(job, [line(number, record) for number, record in enumerate(cars)], inbox)
    monkeypatch.setattr(job.shortlist, "read", None)
    later = [car("h", seats=2), car("z", name="Roomy", trunk=600)]
    report = deliver(
        job, [line(number, record) for number, record in enumerate(later, 10)], inbox
    )
    assert_same_rows(
        report,
        build_ranking_report(make_df(spark, cars[:-1] + later, "cars"), preferences),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/job/shortlist/batches/v00000001-*").count() == 2
    )


def test_ingest_accounts_for_every_line(spark, tmp_path):
    job = lines.JsonIngest(spark, str(tmp_path / "job"))
    deliver(job, [line(1, car()), line(2, " "), line(3, "{")], tmp_path / "inbox")
    records = deliver(
        job, [line(4, car()), line(5, '{"hp": "x"}'), line(6, "{}")], tmp_path / "inbox"
    )
    assert collect_sorted_rows(records.select("line_id")) == [(1,), (4,), (6,)]
    assert collect_sorted_rows(
        job.quarantine.read().select("line_id", "line_class")
    ) == [(3, "broken"), (5, "mistyped")]


def test_the_report_follows_each_batch(spark, tmp_path):
    job = lines.LiveReport(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    assert (
        deliver(
            job, [line(1, car("a"), run=1), line(2, car("b", name="B"), run=1)], inbox
        ).count()
        == 2
    )
    report = deliver(
        job,
        [line(3, car("a", seats=2), run=2), line(4, car("b", seats=2), run=0)],
        inbox,
    )
    assert collect_sorted_rows(report.select("no", "name")) == [(1, "B")]


def test_standards_stay_frozen_across_restarts(spark, tmp_path):
    location = str(tmp_path / "job")
    inbox = tmp_path / "inbox"
    first = lines.ArrivalScoring(
        spark, location, make_df(spark, [car(), car(trunk=500)], "cars")
    )
    deliver(first, [line(1, car()), line(2, car(seats=2))], inbox)
    second = lines.ArrivalScoring(spark, location, make_df(spark, [], "cars"))
    scored = deliver(second, [line(3, car(trunk=450))], inbox).selectExpr(
        "line_id", "round(score, 6)", "would_rank"
    )
    assert collect_sorted_rows(scored) == [(1, 6.9, 2), (3, 8.4, 1)]


def test_a_late_companion_corrects_its_visit(spark, tmp_path):
    job = fetches.VisitPairing(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    spec, fuel, rating = (path for path, _ in engine_documents(engine_path(), car()))

    def companions_after(*rows):
        return collect_sorted_rows(
            deliver(job, rows, inbox).select("fuel_fetch_id", "rating_fetch_id")
        )

    assert companions_after(
        fetch(1, spec, 590), fetch(2, fuel, 1190), fetch(3, rating, 1191)
    ) == [(2, None)]
    unusable = [
        fetch(4, rating, 589),
        fetch(5, rating, 600, status=500),
        fetch(6, fuel, 5_000_000),
    ]
    assert companions_after(*unusable) == [(2, None)]
    assert companions_after(
        fetch(8, fuel, 590), fetch(7, fuel, 590), fetch(9, rating, 1190)
    ) == [(7, 9)]
