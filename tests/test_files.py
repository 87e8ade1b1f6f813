"""Tests for JSON Lines I/O, Parquet conversion and published tables. Malformed lines are synthetic."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from carsift.plans.files import (
    audit_files,
    convert_to_parquet,
    infer_json_keys,
    json_scan,
    jsonl_sink,
)
from carsift.schema import JSON_KEYS, RECORD_TYPES
from carsift.sources.folders import (
    exists,
    materialize,
    new_scratch_path,
    scratch_scope,
    stored_step,
)
from carsift.sources.jsonl import classify_lines, publish_jsonl
from carsift.sources.published import AppendTable, VersionedTable
from carsift.sources.tables import read_records
from tests.samples import car, record_to_json, line
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

LINE_CLASSES = {
    "": "blank",
    " \t ": "blank",
    "\f": "broken",
    "{}": "good",
    ' {"url": null, "URL": 5, "year_from": "x", "extra": {"hp": []}} ': "good",
    '{"hp": -9223372036854775808, "acc": 1e3, "rating": 4, "fuel-avg": 123456789012345678901234567890}': "good",
    '{"hp": 9223372036854775808}': "mistyped",
    '{"hp": 100.0}': "mistyped",
    '{"hp": 1e2}': "mistyped",
    '{"hp": "100"}': "mistyped",
    '{"hp": true}': "mistyped",
    '{"acc": "NaN"}': "mistyped",
    '{"acc": 1e999}': "mistyped",
    '{"name": 5}': "mistyped",
    '{"name": {"a": 1}}': "mistyped",
    '{"h\\u0070": []}': "mistyped",
    '{"acc": NaN}': "broken",
    '{"hp": 01}': "broken",
    '{"hp": 1,}': "broken",
    "{'hp': 1}": "broken",
    '{"name": "a\tb"}': "broken",
    '{"hp": 1} x': "broken",
    '{"hp": 1}]': "broken",
    '{"hp": 1},2': "broken",
    '{"hp": 1}{"hp": 2}': "broken",
    '{"a": [1': "broken",
    '[{"hp": 1}]': "broken",
    '"{}"': "broken",
    "null": "broken",
}


def make_lines_df(spark, texts):
    return make_df(
        spark, [line(line_id, text) for line_id, text in enumerate(texts)], "car_lines"
    )


def test_lines_are_classified_strictly(spark):
    classified_df = classify_lines(make_lines_df(spark, LINE_CLASSES))
    assert (
        dict(classified_df.select("json_text", "line_class").collect()) == LINE_CLASSES
    )


def test_values_are_parsed_losslessly(spark):
    text = r'{"name": " Ż \"\\\n🚗", "fuel": "", "acc": 0.30000000000000004, "hp": 9007199254740993}'
    record = classify_lines(make_lines_df(spark, [text])).first()
    assert (record.name, record.fuel, record.acc, record.hp) == (
        ' Ż "\\\n🚗',
        "",
        0.1 + 0.2,
        2**53 + 1,
    )


def test_infers_json_key_types(spark):
    texts = [
        '{"hp": 1, "big": 1, "mixed": 1, "flag": true, "nested": {}, "list": [], "never": null, "": 1.0}',
        '{"hp": null, "big": 9223372036854775808, "mixed": [], "flag": false, "nested": {"a": 1}, "list": [1]}',
        '{"cut": 1',
    ]
    inferred_df = infer_json_keys(make_lines_df(spark, texts)).select(
        "json_key", "inferred_type", "expected_type", "nulls"
    )
    assert collect_sorted_rows(inferred_df) == [
        ("", "double", None, 0),
        ("big", "double", None, 0),
        ("flag", "boolean", None, 0),
        ("hp", "bigint", "bigint", 1),
        ("list", "array", None, 0),
        ("mixed", "string", None, 0),
        ("nested", "struct", None, 0),
        ("never", "string", None, 1),
    ]


def test_conversion_does_not_overwrite_existing_target(spark, tmp_path):
    source = tmp_path / "lines.json"
    target = str(tmp_path / "records")
    source.write_text('{"year-from": 2010, "gearbox": "manual"}\n')
    assert convert_to_parquet(
        spark, str(source), target, infer_schema=True
    ).columns == ["gearbox", "year_from"]
    with pytest.raises(AnalysisException, match="already exists"):
        convert_to_parquet(spark, str(source), target)
    assert collect_sorted_rows(spark.read.parquet(target)) == [("manual", 2010)]


def test_read_records_accepts_hyphenated_columns_and_inferred_types(spark, tmp_path):
    (tmp_path / "lines.json").write_text(record_to_json(car()))
    inferred_df = spark.read.json(str(tmp_path / "lines.json"))
    inferred_df.write.parquet(str(tmp_path / "whole"))
    inferred_df.drop("fuel-avg").write.parquet(str(tmp_path / "partial"))
    records_df = read_records(spark, str(tmp_path / "whole"))
    assert (
        dict(records_df.dtypes) == RECORD_TYPES and records_df.first().asDict() == car()
    )
    with pytest.raises(ValueError, match="fuel_avg"):
        read_records(spark, str(tmp_path / "partial"))


@pytest.mark.parametrize("hp", [80.5, "many"])
def test_read_records_raises_on_lossy_or_invalid_cast(spark, tmp_path, hp):
    cars_df = make_df(spark, [car()], "cars").withColumns(
        {"hp": F.lit(hp), "cc": F.lit(1600.0), "doors": F.lit("5")}
    )
    cars_df.write.parquet(str(tmp_path / "cars"))
    records_df = read_records(spark, str(tmp_path / "cars"))
    assert collect_sorted_rows(records_df.select("cc", "doors")) == [(1600, 5)]
    with pytest.raises(PySparkException, match=f"no bigint: {hp}"):
        records_df.collect()


def test_byte_order_mark_is_skipped_on_any_line(spark, tmp_path):
    (tmp_path / "lines.json").write_bytes(2 * '{"hp": 1}\n'.encode("utf-8-sig"))
    records_df = convert_to_parquet(
        spark, f"{tmp_path}/lines.json", f"{tmp_path}/records"
    )
    assert collect_sorted_rows(records_df.select("hp")) == [(1,), (1,)]


def test_publish_jsonl_preserves_existing_files_on_overwrite_and_failure(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("not ours")
    for row_count in (5, 3):
        publish_jsonl(spark.range(row_count), str(tmp_path))
    with pytest.raises(PySparkException):
        publish_jsonl(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id"),
            str(tmp_path),
        )
    assert (
        spark.read.json(str(tmp_path)).count() == 3
        and (tmp_path / "_notes.txt").exists()
    )
    assert (
        sum(
            len(file.read_text().split())
            for file in tmp_path.glob("_runs/*/superseded/part-*")
        )
        == 5
    )


def test_audit_quarantines_bad_lines(spark, tmp_path):
    audit_files(make_lines_df(spark, ["{}", '{"hp": "x"}', "{", ""]), str(tmp_path))
    quarantined_df = (
        VersionedTable(spark, str(tmp_path))
        .read()
        .select("line_id", "line_class", "json_text")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "mistyped", '{"hp": "x"}'),
        (2, "broken", "{"),
    ]


def test_jsonl_export_round_trips_records(spark, any_tables):
    records = [
        json.loads(row.json_text) for row in jsonl_sink(spark, any_tables).collect()
    ]
    decoded = make_arrow_table(
        [[record[key] for key in JSON_KEYS.values()] for record in records], "cars"
    )
    assert_same_rows(decoded, run_sql("FROM cars", any_tables))


def test_json_scan_preserves_all_non_blank_lines(spark, tables):
    expected_sql = """
        SELECT if(json_valid(json_text), json_text, NULL) ->> 'url', if(json_valid(json_text), NULL, json_text)
        FROM car_lines WHERE trim(json_text, ' ' || chr(9)) <> ''"""
    assert_same_rows(
        json_scan(spark, tables).select("url", "corrupt_record"),
        run_sql(expected_sql, tables),
    )


def test_json_scan_widens_types_and_preserves_corrupt_records(spark, tmp_path):
    texts = ['{"year-to": 1, "note": null}', '{"year-to": 2.5}', "", '{"year-to": 3']
    scanned_df = json_scan(
        spark,
        write_tables(
            tmp_path,
            car_lines=[line(*indexed_text) for indexed_text in enumerate(texts)],
        ),
    )
    assert scanned_df.dtypes == [
        ("corrupt_record", "string"),
        ("note", "string"),
        ("year_to", "double"),
    ]
    assert collect_sorted_rows(scanned_df) == [
        (None, None, 1.0),
        (None, None, 2.5),
        (texts[-1], None, None),
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id")
        )
    assert collect_sorted_rows(
        table.publish(table.read().selectExpr("id + 10 AS id"))
    ) == [(10,), (11,)]
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [
        (10,),
        (11,),
    ]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "nothing")).read()


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert not any(exists(spark, file) for file in scoped_files)
    assert materialize(outer_df).count() == 1


def test_stored_step_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @stored_step
    def duplicate_rows(df):
        materialized_df = materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.union(materialized_df)

    assert (
        duplicate_rows(spark.range(2)).count() == 4
        and intermediate_files
        and not any(exists(spark, file) for file in intermediate_files)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
