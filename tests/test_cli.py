"""CLI tests, run against the test Spark session."""

import json

import pytest

from carsift.cli import main
from carsift.sources.published import VersionedTable
from carsift.streaming.lines import ProfileAlerts
from tests.samples import SITE, at, car, engine_path, fetch, line, build_site_pages
from tests.support import make_df, collect_sorted_rows, write_tables

CARS = [
    car(SITE + engine_path("1"), name="Slow"),
    car(SITE + engine_path("2"), name="Quick", acc=8.0, hp=160),
]
LINES = [line(1, car("new", name="New"))]


@pytest.fixture
def data(spark, tmp_path):
    fetches = [fetch(1, engine_path("2"), 60, status=404)]
    tables = {
        "site_pages": build_site_pages(CARS),
        "cars": CARS,
        "car_lines": LINES,
        "page_fetches": fetches,
    }
    return write_tables(tmp_path, buyer_profiles=[{"profile_id": 7}], **tables)


def read_published_rows(spark, table_path, *columns):
    return collect_sorted_rows(
        VersionedTable(spark, table_path).read().select(*columns)
    )


def test_extract_convert_and_rank(data, capsys):
    assert (
        main(
            [
                "extract",
                f"{data}/site_pages.parquet",
                f"{data}/jsonl",
                f"{data}/faults",
                "--strict",
            ]
        )
        == 0
    )
    assert main(["convert", f"{data}/jsonl", f"{data}/records"]) == 0
    assert main(["rank", f"{data}/records"]) == 0
    report = capsys.readouterr().out
    assert "Slow" in report and "Quick" not in report


def test_rank_reads_exported_jsonl(spark, data):
    main(["export", f"{data}/cars.parquet", f"{data}/jsonl"])
    main(
        [
            "rank",
            f"{data}/records",
            "--from-json",
            f"{data}/jsonl",
            "--output",
            f"{data}/report",
        ]
    )
    assert read_published_rows(spark, f"{data}/report", "name") == [("Slow",)]


def test_rank_loads_preferences_from_file(spark, data, tmp_path):
    preferences = {
        "clauses": [{"test": "within", "attr": "hp", "low": 90}],
        "terms": [{"criterion": "acc", "weight": 2}],
    }
    (tmp_path / "buyer.json").write_text(json.dumps(preferences))
    main(
        [
            "rank",
            f"{data}/cars.parquet",
            "--preferences",
            f"{data}/buyer.json",
            "--output",
            f"{data}/report",
        ]
    )
    assert read_published_rows(spark, f"{data}/report", "no", "name", "score") == [
        (1, "Quick", "3.00"),
        (2, "Slow", "1.50"),
    ]


def test_rank_rejects_invalid_preferences(tmp_path, capsys):
    (tmp_path / "buyer.json").write_text('{"terms": [{"criterion": "colour"}]}')
    with pytest.raises(SystemExit):
        main(["rank", "anywhere", "--preferences", str(tmp_path / "buyer.json")])
    assert "colour" in capsys.readouterr().err


def test_strict_extract_fails_on_page_deleted_by_merge(data, capsys):
    main(
        [
            "merge",
            f"{data}/site_pages.parquet",
            f"{data}/page_fetches.parquet",
            f"{data}/merged",
        ]
    )
    assert (
        main(
            ["extract", f"{data}/merged", f"{data}/jsonl", f"{data}/faults", "--strict"]
        )
        == 1
    )
    assert engine_path("2") in capsys.readouterr().err


def test_upsert_into_published_query_output(spark, data):
    main(["query", "records_dedup", data, "--output", f"{data}/records"])
    main(
        ["upsert", f"{data}/car_lines.parquet", f"{data}/records", f"{data}/quarantine"]
    )
    assert read_published_rows(spark, f"{data}/records", "name") == [
        ("New",),
        ("Quick",),
        ("Slow",),
    ]


def test_rank_reads_consolidated_master_table(spark, tmp_path):
    duplicates = [
        car(f"https://{site}/engine", hp=hp, rating_count=2)
        for site, hp in zip("abc", (90, 110, 110))
    ]
    data_dir = write_tables(tmp_path, cars=[*duplicates, car(None), car(SITE)])
    main(
        [
            "consolidate",
            f"{data_dir}/cars.parquet",
            f"{data_dir}/master",
            f"{data_dir}/quarantine",
        ]
    )
    main(["rank", f"{data_dir}/master", "--output", f"{data_dir}/report"])
    assert read_published_rows(spark, f"{data_dir}/report", "hp", "rating") == [
        (110, "4.5(6)")
    ]
    assert read_published_rows(spark, f"{data_dir}/quarantine", "url") == [
        (None,),
        (SITE,),
    ]


def test_plan_overwrites_previous_crawl_plan(spark, data):
    command = [
        "plan",
        f"{data}/site_pages.parquet",
        f"{data}/page_fetches.parquet",
        f"{data}/plan",
    ]
    main(command)
    main(
        [*command, "--start", "2024-03-02T00:00:30", "--max-age", "1", "--pause", "2.5"]
    )
    expected = [(slot + 1, at(30 + 2.5 * slot, days=1), "stale") for slot in range(8)]
    assert (
        read_published_rows(spark, f"{data}/plan", "slot", "due_at", "reason")
        == expected
    )


def test_stream_processes_available_data_and_stops(spark, data):
    make_df(spark, LINES, "car_lines").write.parquet(f"{data}/inbox")
    main(["stream", "alerts", f"{data}/inbox", f"{data}/job", "--data-dir", data])
    job = ProfileAlerts(
        spark,
        f"{data}/job",
        make_df(spark, [], "cars"),
        make_df(spark, [], "buyer_profiles"),
    )
    assert collect_sorted_rows(job.result().select("profile_id", "name")) == [
        (7, "New")
    ]


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert "best_cars" in descriptions and all(
        description.endswith(".") for description in descriptions.values()
    )
