"""Write and audit the crawl's JSON Lines files, and convert them to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.schema import JSON_KEYS, RECORD_COLUMNS, RECORD_TYPES
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.jsonl import (
    IS_VALID_LINE,
    IS_REJECTED_LINE,
    classify_lines,
    publish_jsonl,
    read_jsonl_inferred,
    read_lines,
    with_json_object,
    write_lines,
)
from carsift.sources.published import writer_with_success_marker, publish
from carsift.sources.tables import load, read_records, table_path

QUARANTINE_COLUMNS = ("line_id", "file_name", "run_at", "line_class", "json_text")


def convert_to_parquet(
    spark: SparkSession, source_path: str, target_path: str, infer_schema: bool = False
) -> DataFrame:
    """Convert JSON Lines to an unpartitioned Parquet table and read it back.

    Blank lines are skipped. Lines with malformed JSON or type mismatches produce nulls, with the
    raw text in ``corrupt_record``. With ``infer_schema``, the inferred schema replaces the record
    schema. Fails without modifying ``target_path`` if it already exists.
    """
    if infer_schema:
        records = read_jsonl_inferred(spark, source_path)
    else:
        lines = classify_lines(read_lines(spark, source_path)).filter(
            "line_class <> 'blank'"
        )
        records = lines.selectExpr(
            *RECORD_COLUMNS,
            f"IF({IS_REJECTED_LINE}, json_text, NULL) AS corrupt_record",
        )
    writer_with_success_marker(records).parquet(target_path, mode="errorifexists")
    return spark.read.schema(records.schema).parquet(target_path)


def infer_json_keys(lines: DataFrame) -> DataFrame:
    """Return the inferred and expected type of each top-level key in the valid JSON lines."""
    expected_types = listed(
        f"{literal(JSON_KEYS[name])}, {literal(data_type)}"
        for name, data_type in RECORD_TYPES.items()
    )
    inferred_type = """CASE
        WHEN kinds = array('BIGINT') THEN 'bigint'
        WHEN kinds = array('BOOLEAN') THEN 'boolean'
        WHEN kinds = array('OBJECT') THEN 'struct'
        WHEN kinds = array('ARRAY') THEN 'array'
        WHEN size(kinds) > 0 AND forall(kinds, kind -> kind IN ('BIGINT', 'DECIMAL', 'DOUBLE')) THEN 'double'
        ELSE 'string' END"""
    return (
        with_json_object(lines, "map<string, variant>")
        .selectExpr("run_at", "explode(object) AS (json_key, value)")
        .selectExpr(
            "*",
            "coalesce(regexp_extract(schema_of_variant(value), '^[A-Z]+', 0), 'VOID') AS kind",
        )
        .groupBy("json_key")
        .agg(
            *exprs(
                "collect_set(nullif(kind, 'VOID')) AS kinds",  # The set is bounded: JSON has only seven value types.
                "count(*) AS lines",
                "count_if(kind = 'VOID') AS nulls",
                "min(run_at) AS first_run",
            )
        )
        .selectExpr(
            "json_key",
            f"{inferred_type} AS inferred_type",
            f"try_element_at(map({expected_types}), json_key) AS expected_type",
            "lines",
            "nulls",
            "first_run",
        )
    )


def audit_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each file's lines by class, and write ``broken`` and ``mistyped`` lines to ``quarantine_path``.

    ``cut_off`` flags truncated files, whose last non-blank line is malformed. ``garbled`` counts
    names containing the Unicode replacement character, which indicates an encoding error.
    """
    classified = materialize(
        classify_lines(lines).selectExpr(
            *QUARANTINE_COLUMNS[:-1],
            f"IF({IS_REJECTED_LINE}, json_text, NULL) AS json_text",
            "url",
            "contains(name, '\N{REPLACEMENT CHARACTER}') AS garbled",
        ),
        "checked",
    )
    publish(
        classified.filter(IS_REJECTED_LINE).select(*QUARANTINE_COLUMNS), quarantine_path
    )
    last_broken_id = "max(IF(line_class = 'broken', line_id, NULL))"
    last_non_blank_id = "max(IF(line_class <> 'blank', line_id, NULL))"
    return classified.groupBy("file_name").agg(
        *exprs(
            "count(*) AS lines",
            *(
                f"count_if(line_class = '{name}') AS {name}"
                for name in ("blank", "broken", "mistyped", "good")
            ),
            f"count_if({IS_VALID_LINE} AND url IS NULL) AS without_url",
            "count(DISTINCT url) AS urls",
            "count_if(garbled) AS garbled",
            f"({last_broken_id} = {last_non_blank_id}) IS TRUE AS cut_off",
        )
    )


def restore_crawl_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the JSON Lines files from the ``car_lines`` table and return their directory."""
    return write_lines(
        load(spark, data_dir, "car_lines", spread=True),
        new_scratch_path(spark, "lines"),
    )


def json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the crawl's files to the typed Parquet record table."""
    return convert_to_parquet(
        spark, restore_crawl_files(spark, data_dir), new_scratch_path(spark, "records")
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl's files with an inferred schema, including keys outside the record schema."""
    return read_jsonl_inferred(spark, restore_crawl_files(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record table and validate that it has the required columns."""
    return read_records(spark, table_path(data_dir, "cars"))


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record table as JSON Lines and return the raw output lines."""
    return read_lines(
        spark,
        publish_jsonl(
            load(spark, data_dir, "cars", spread=True),
            new_scratch_path(spark, "export"),
        ),
    )


def records_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record table and read it back, with the number of keys written on each line."""
    exported = classify_lines(jsonl_sink(spark, data_dir))
    return exported.select(
        *RECORD_COLUMNS, F.expr("size(json_object_keys(json_text)) AS keys_written")
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema inferred from the crawl's lines with the expected record schema."""
    return infer_json_keys(load(spark, data_dir, "car_lines", spread=True))


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input file for corrupt lines that ranking would silently skip."""
    return audit_files(
        load(spark, data_dir, "car_lines", spread=True),
        new_scratch_path(spark, "quarantine"),
    )
