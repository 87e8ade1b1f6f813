"""Tests for record extraction, using synthetic pages and hand-computed expected values."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carsift.catalog import (
    FUEL_PAGE,
    RATING_PAGE,
    SPEC_PAGE,
    SiteCatalog,
    FieldRule,
    Level,
    PageKind,
)
from carsift.functions.cleaning import NumberRule, TextRule
from carsift.functions.markup import Selector
from carsift.operators.extraction import (
    ExtractionError,
    extract_matches,
    extract_page_table,
)
from carsift.operators.records import with_page_urls
from carsift.plans import resume, stages
from carsift.plans.extract import extract_records, run_extract
from carsift.plans.links import describe_levels, list_routes, lookup_pages
from carsift.plans.texts import parse_field_texts
from carsift.schema import JSON_KEYS, RECORD_COLUMNS
from carsift.sources.jsonl import read_jsonl
from carsift.sources.published import VersionedTable
from tests.samples import (
    INDEX_PATH,
    SITE,
    brands,
    car,
    choices,
    engine_path,
    engines,
    fuel_block_html,
    page_row,
    parameter_html,
    build_site_pages,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows, write_tables

CARS = [
    car(
        SITE + engine_path("1", "a"),
        name="Żuraw Łąka",
        year_to=2014,
        lpg_fuel_avg=9.1,
        lpg_reports_count=3,
    ),
    car(SITE + engine_path("2", "a"), trunk=None, fuel_avg=None, rating=None),
    car(SITE + engine_path("1", "b"), acc=8.5),
    car(SITE + engine_path("1", "c"), hp=120),
]

TEXT_CASES = [
    ("doors", "5", 5, "ok"),
    ("doors", "+05", 5, "ok"),
    ("doors", " ", None, "empty"),
    ("doors", "4/5", None, "malformed"),
    ("doors", "5.5", None, "malformed"),
    ("doors", "5\N{LINE SEPARATOR}", None, "malformed"),
    ("doors", "2147483647", 2147483647, "ok"),
    ("doors", "2147483648", None, "malformed"),
    ("length", "4250 mm", 4250, "ok"),
    ("length", "mm", None, "empty"),
    ("length", "4 250 mm", None, "malformed"),
    ("length", "4250\xa0mm", None, "malformed"),
    ("trunk", "385 L", None, "malformed"),
    ("cc", "1590 cm3", 1590, "ok"),
    ("hp", "122 KM (90 kW)", 122, "ok"),
    ("hp", "122KM", None, "malformed"),
    ("acc", "10,5 s", 10.5, "ok"),
    ("acc", "NaN", None, "malformed"),
    ("acc", "9" * 400, None, "malformed"),
    ("fuel_avg", "-", None, "empty"),
    ("fuel_avg", "6-7", 67, "ok"),
    ("fuel_avg", "6,5-7,0", None, "malformed"),
    ("rating", "4,", 4, "ok"),
    ("rating", "-", None, "malformed"),
    ("rating_count", "Mamy 12 ocen tego auta", 12, "ok"),
    ("rating_count", "Brak ocen tego auta", None, "malformed"),
]


def snapshot(data_dir, pages):
    return write_tables(data_dir, site_pages=pages) + "/site_pages.parquet"


def stop(*_):
    raise InterruptedError


def test_field_texts_are_cleaned_and_cast(spark):
    texts_df = make_df(
        spark,
        [("u", field, pos, text) for pos, (field, text, _, _) in enumerate(TEXT_CASES)],
        "field_texts",
    )
    parsed_df = (
        parse_field_texts(texts_df)
        .orderBy("pos")
        .select("attr", "text", "value", "status")
    )
    assert [tuple(row) for row in parsed_df.collect()] == TEXT_CASES


def test_parses_production_years(spark):
    year_ranges = ["od 2009 do 2013 roku", "od 2009 roku", "od 2009 do 2013", "2009"]
    parsed_df = parse_field_texts(
        make_df(
            spark,
            [("u", "years", pos, text) for pos, text in enumerate(year_ranges)],
            "field_texts",
        )
    )
    assert [
        row.value or row.status for row in parsed_df.orderBy("pos", "attr").collect()
    ] == [
        *(2009, 2013),
        *(2009, "empty"),
        *(2009, "empty"),
        *("malformed", "empty"),
    ]


def test_fuel_values_map_to_columns_by_position_only(spark):
    html = (
        fuel_block_html("LPG", "", "-")
        + fuel_block_html("Benzyna", 4, "9,2")
        + fuel_block_html("CNG", 1, "8,0")
    )
    fuel_df = extract_page_table(
        make_df(spark, [page_row("/spalanie/x/", html)], "site_pages"),
        FUEL_PAGE,
        strict=True,
    )
    assert collect_sorted_rows(fuel_df.drop("url")) == [(None, None, 9.2, 4)]


def test_labels_match_exactly_or_by_substring(spark):
    labels = {
        "LICZBA DRZWI (razem)": "5",
        "długość": "1 mm",
        "Szerokość z lusterkami": "2 mm",
        "Typ silnika": "a",
    }
    html = "".join(parameter_html(*pair) for pair in labels.items()) + parameter_html(
        "Typ silnika", "b", editable=False
    )
    pages = [
        page_row(
            engine_path(),
            html + parameter_html("MINIMALNA POJEMNOŚĆ BAGAŻNIKA", "385 l"),
        )
    ]
    record = (
        extract_page_table(make_df(spark, pages, "site_pages"), SPEC_PAGE)
        .drop("url")
        .first()
        .asDict()
    )
    assert {name: value for name, value in record.items() if value is not None} == {
        "name": "",
        "doors": 5,
        "trunk": 385,
        "fuel": "a b",
    }


def test_url_rewrites_are_global_chained_and_preserve_host(spark):
    site = "https://spalanie.example"
    request = with_page_urls(
        make_df(spark, [(1, site, "/dane-techniczne/spalanie-x/")], "crawl_requests")
    ).first()
    assert (request.fuel_url, request.rating_url) == (
        f"{site}/spalanie/spalanie-x/",
        f"{site}/oceny/oceny-x/",
    )


def test_traversal_keeps_duplicates_skips_absent_levels_and_stops_at_max_depth(spark):
    documents = {
        INDEX_PATH: brands("/b/", "/b/", "/empty/"),
        "/empty/": "",
        "/b/": choices("/flat/", "/deep/", "/gone/"),
        "/flat/": engines("/e1/"),
        "/deep/": choices("/g/") + engines("/ignored/"),
        "/g/": choices("/v/"),
        "/v/": choices("/deeper/") + engines("/e2/", None),
        "/deeper/": engines("/too-deep/"),
    }
    pages_df = make_df(
        spark, [page_row(*document) for document in documents.items()], "site_pages"
    )
    expected_routes = [
        ("/deep/", "/g/", "/v/", ""),
        ("/deep/", "/g/", "/v/", "/e2/"),
        ("/flat/", "/flat/", "/flat/", "/e1/"),
    ]
    assert collect_sorted_rows(
        list_routes(pages_df).drop("site", "brand_path")
    ) == sorted(expected_routes * 2)
    assert collect_sorted_rows(describe_levels(pages_df).filter("path = '/gone/'")) == [
        (SITE, "model", "/gone/", 2, "missing")
    ]
    with pytest.raises(ExtractionError, match="/gone/"):
        list_routes(pages_df, strict=True)


def test_strict_mode_raises_only_on_missing_or_malformed_data(spark):
    pages_df = make_df(
        spark,
        [
            page_row("/oceny/x/", "<h2>Brak ocen tego auta</h2>"),
            page_row("/empty/", ""),
        ],
        "site_pages",
    )
    assert (
        lookup_pages(
            make_df(spark, [(1, SITE, "/empty/")], "crawl_requests"),
            pages_df,
            strict=True,
        )
        .first()
        .found
    )
    with pytest.raises(ExtractionError, match="/gone/"):
        lookup_pages(
            make_df(spark, [(1, SITE, "/gone/")], "crawl_requests"),
            pages_df,
            strict=True,
        )
    with pytest.raises(ExtractionError, match="Brak ocen"):
        extract_page_table(pages_df, RATING_PAGE, strict=True)
    with pytest.raises(ExtractionError, match="4/5"):
        parse_field_texts(
            make_df(spark, [("u", "doors", 0, "4/5")], "field_texts"), strict=True
        )


def test_extract_round_trips_records_and_overwrites_output(spark, tmp_path):
    output_path = str(tmp_path / "output")
    faults_path = str(tmp_path / "faults")
    run_extract(
        spark,
        snapshot(tmp_path, build_site_pages(CARS[:1])),
        output_path,
        faults_path,
        strict=True,
    )
    jsonl_dir = run_extract(
        spark,
        snapshot(tmp_path, build_site_pages(CARS)),
        output_path,
        faults_path,
        strict=True,
    )
    assert_same_rows(read_jsonl(spark, output_path), make_df(spark, CARS, "cars"))
    assert (
        spark.read.json(output_path).count()
        == spark.read.json(f"{output_path}/*").count()
        == len(CARS)
    )
    jsonl_text = "".join(
        file.read_text(encoding="utf-8") for file in Path(jsonl_dir).glob("*.json")
    )
    assert "Żuraw Łąka" in jsonl_text
    assert [list(json.loads(text)) for text in jsonl_text.splitlines()] == [
        list(JSON_KEYS.values())
    ] * len(CARS)


def test_failed_strict_extract_reports_faults_and_preserves_previous_output(
    spark, tmp_path
):
    output_path = str(tmp_path / "output")
    faults_path = str(tmp_path / "faults")
    run_extract(
        spark, snapshot(tmp_path, build_site_pages(CARS[:1])), output_path, faults_path
    )
    missing_url = SITE + "/oceny/c/m/silnik-1/"
    incomplete_snapshot = snapshot(
        tmp_path, [row for row in build_site_pages(CARS) if row[0] != missing_url]
    )
    with pytest.raises(ExtractionError):
        run_extract(spark, incomplete_snapshot, output_path, faults_path, strict=True)
    assert collect_sorted_rows(VersionedTable(spark, faults_path).read()) == [
        (missing_url, "missing_detail", "", None)
    ]
    assert (
        read_jsonl(spark, output_path).count()
        == spark.read.json(output_path).count()
        == 1
    )


def test_resumed_extract_reprocesses_only_incomplete_batches(
    spark, tmp_path, monkeypatch
):
    pages_df = make_df(spark, build_site_pages(CARS), "site_pages")
    written_dirs = []
    write_jsonl = resume.write_jsonl

    def fail_on_second_write(records_df, output_dir):
        written_dirs.append(output_dir)
        if len(written_dirs) == 2:
            Path(output_dir).mkdir(parents=True)
            Path(output_dir, "part-0.json").write_text('{"url": "cut off on purp')
            stop()
        write_jsonl(records_df, output_dir)

    monkeypatch.setattr(resume, "write_jsonl", fail_on_second_write)
    with pytest.raises(InterruptedError):
        resume.ResumableExtract(spark, str(tmp_path), waves=3).run(pages_df)
    job = resume.ResumableExtract(spark, str(tmp_path))
    assert collect_sorted_rows(job.finished_units()) == [
        (SITE, f"{INDEX_PATH}a/", 0, 2)
    ]
    assert job.records().count() == 2

    assert job.run(pages_df) and job.run(pages_df)
    assert len(written_dirs) == 4
    assert_same_rows(
        job.records().select(*RECORD_COLUMNS), make_df(spark, CARS, "cars")
    )


def test_pipeline_resumes_after_interruption_between_stages(
    spark, tmp_path, monkeypatch
):
    snapshot_path = snapshot(tmp_path, build_site_pages(CARS))
    work_dir = str(tmp_path / "work")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "convert_to_parquet", stop)
        stages.extract_and_rank(spark, snapshot_path, work_dir)
    monkeypatch.setattr(stages, "run_extract", stop)
    assert_same_rows(
        stages.extract_and_rank(spark, snapshot_path, work_dir),
        stages.build_ranking_report(make_df(spark, CARS, "cars")),
    )


def test_changed_snapshot_never_returns_stale_results(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    job = resume.ResumableExtract(spark, str(tmp_path / "resume"), waves=1)
    snapshot_path = snapshot(tmp_path, build_site_pages(CARS))
    assert stages.extract_and_rank(
        spark, snapshot_path, work_dir
    ).count() == 3 and job.run(spark.read.parquet(snapshot_path))
    snapshot(tmp_path, build_site_pages([{**record, "seats": 2} for record in CARS]))
    assert stages.extract_and_rank(spark, snapshot_path, work_dir).count() == 0
    with pytest.raises(ExtractionError, match="another snapshot"):
        job.run(spark.read.parquet(snapshot_path))


def test_svg_icons_do_not_affect_extracted_records(spark, small_tables):
    pages_df = spark.read.parquet(f"{small_tables}/site_pages.parquet")
    with_icons_df = pages_df.withColumn(
        "html",
        F.regexp_replace("html", "(?i)<body[^>]*>", "$0<svg><title/><style/></svg>"),
    )
    assert_same_rows(
        extract_records(with_icons_df).records, extract_records(pages_df).records
    )


def test_special_characters_in_rules_are_treated_as_literals(spark):
    label = "it's ${a} \\d (50%)"
    rules = [FieldRule("odd `name`", Selector("dd", after="dt"), label_has=label)]
    pages_df = make_df(
        spark, [(1, "u", f"<dl><dt>{label.upper()}<dd>yes<dt>it's<dd>no</dl>")], "pages"
    )
    assert collect_sorted_rows(extract_matches(pages_df, rules)) == [
        (1, "u", "odd `name`", 0, "yes")
    ]


def test_extracts_records_with_custom_catalog(spark):
    field_rules = (
        FieldRule("title", Selector("h1")),
        FieldRule("mass", Selector("td", after="th"), label_is="Mass"),
    )
    value_rules = (
        TextRule("title", "title"),
        NumberRule("kilograms", "mass", delete="kg", decimal=True),
    )
    bike_catalog = SiteCatalog(
        "/",
        (Level("bike", "range"),),
        (PageKind("bike", "bikes", field_rules, value_rules),),
    )
    documents = {
        "/": '<div class="range"><a href="/bikes/1">x</a></div>',
        "/bikes/1": "<h1>Tourer</h1><table><tr><th>Mass<td>11.5 kg</table>",
    }
    extraction = extract_records(
        make_df(
            spark, [page_row(*document) for document in documents.items()], "site_pages"
        ),
        bike_catalog,
    )
    assert collect_sorted_rows(extraction.records) == [
        (SITE + "/bikes/1", "Tourer", 11.5)
    ]
    assert extraction.faults.isEmpty()
