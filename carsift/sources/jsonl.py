"""Read and write car records as JSON Lines, with hyphenated keys and explicit nulls.

Spark's JSON reader is lenient: it coerces numbers to strings, accepts ``"NaN"`` as a double and
ignores trailing content after the first object on a line. Crawl files are therefore read as text
and parsed as VARIANT, which preserves each value's JSON type.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import all_of, listed, literal, quoted
from carsift.schema import JSON_KEYS, RECORD_COLUMNS, RECORD_SCHEMA, RECORD_TYPES
from carsift.sources.folders import exists, list_names, move_files
from carsift.sources.published import writer_with_success_marker

IS_VALID_LINE = "line_class = 'good'"
IS_REJECTED_LINE = "line_class IN ('broken', 'mistyped')"

_FILE_SCHEMA = listed(
    f"{quoted(JSON_KEYS[name])} {data_type}" for name, data_type in RECORD_TYPES.items()
)
_VARIANT_RECORD_TYPE = (
    f"struct<{listed(f'{quoted(key)}: variant' for key in JSON_KEYS.values())}>"
)
_RUNS = "_runs"
_MARKER = "_SUCCESS"
_PARTS = "part-*.json"
_BYTE_ORDER_MARK = literal("\N{ZERO WIDTH NO-BREAK SPACE}")
_BLANK_LINE_PATTERN = literal(r"\A[ \t]*\z")


def write_jsonl(records: DataFrame, folder: str) -> None:
    """Write UTF-8 JSON Lines to a folder that must not already exist."""
    hyphenated_df = records.toDF(*(name.replace("_", "-") for name in records.columns))
    writer_with_success_marker(hyphenated_df).json(
        folder, encoding="UTF-8", ignoreNullFields=False
    )


def publish_jsonl(records: DataFrame, location: str) -> str:
    """Replace the JSON Lines files in ``location`` with ``records`` and return ``location``.

    New files are staged and moved into place once complete, so a failed write leaves the output
    unchanged. Previous files are archived under ``_runs``, which readers skip as a hidden path.
    """
    spark = records.sparkSession
    run_folder = (
        f"{location}/{_RUNS}/_{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    write_jsonl(records, f"{run_folder}/new")
    previous_files = list_names(spark, f"{location}/{_MARKER}") + list_names(
        spark, f"{location}/{_PARTS}"
    )
    move_files(spark, previous_files, location, f"{run_folder}/superseded")
    move_files(
        spark,
        [*list_names(spark, f"{run_folder}/new/{_PARTS}"), _MARKER],
        f"{run_folder}/new",
        location,
    )
    return location


def is_published(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains the success marker of a completed run."""
    return exists(spark, f"{location}/{_MARKER}")


def read_jsonl(spark: SparkSession, location: str) -> DataFrame:
    """Read files written by this library using the record schema, failing on any malformed line."""
    return read_jsonl_folders(spark, [_require_complete_output(spark, location)])


def read_jsonl_folders(
    spark: SparkSession, folders: list[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Read ``folders`` like ``read_jsonl``, with ``extra_keys`` as additional string columns."""
    schema = listed(
        [
            _FILE_SCHEMA,
            *(f"{quoted(name.replace('_', '-'))} string" for name in extra_keys),
        ]
    )
    return spark.read.json(folders, schema=schema, mode="FAILFAST").toDF(
        *RECORD_COLUMNS, *extra_keys
    )


def read_jsonl_inferred(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all lines."""
    inferred_df = spark.read.json(
        _require_complete_output(spark, location),
        columnNameOfCorruptRecord="corrupt_record",
    )
    return inferred_df.toDF(*(name.replace("-", "_") for name in inferred_df.columns))


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw lines of the files at ``location`` into a ``json_text`` column."""
    return spark.read.text(_require_complete_output(spark, location)).toDF("json_text")


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write the ``json_text`` column as text files in a new folder and return its path."""
    lines.select("json_text").write.text(folder)
    return folder


def with_json_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Parse each line into an ``object`` column of ``object_type``, a struct or map type.

    The value is null unless the line is exactly one JSON object. The parser ignores trailing
    content after the first value, so the line is wrapped in an array with its own hash as a
    sentinel, which must be parsed back as the second element.
    """
    # Spark strips a BOM only at the start of a file, but concatenated files can have one on any line.
    strip_bom_expr = f"IF(startswith(json_text, {_BYTE_ORDER_MARK}), trim(LEADING {_BYTE_ORDER_MARK} FROM json_text), json_text)"
    lines = lines.withColumn("json_text", F.expr(strip_bom_expr))
    sentinel_expr = "xxhash64(json_text)"
    parsed_df = _with_column_evaluated_once(
        lines,
        f"try_parse_json(concat('[', json_text, ',', {sentinel_expr}, ']'))",
        "sealed",
    )
    sentinel_matches = f"try_variant_get(sealed, '$[1]', 'bigint') = {sentinel_expr}"
    object_expr = f"try_variant_get(sealed, '$[0]', {literal(object_type)})"
    return _with_column_evaluated_once(
        parsed_df, f"IF({sentinel_matches}, {object_expr}, NULL)", "object"
    ).drop("sealed")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class`` and the record columns to a DataFrame with a ``json_text`` column.

    Each line is 'blank', 'broken' (not exactly one JSON object), 'mistyped' (a value does not
    match its column type) or 'good'. Record columns are populated only for 'good' lines. Missing
    keys become null and unknown keys are ignored.
    """
    field_exprs = {name: f"object.{quoted(key)}" for name, key in JSON_KEYS.items()}
    matches_schema = all_of(
        _matches_type_expr(field_exprs[name], data_type)
        for name, data_type in RECORD_TYPES.items()
    )
    line_class_expr = f"""CASE
        WHEN object IS NOT NULL THEN IF({matches_schema}, 'good', 'mistyped')
        WHEN json_text RLIKE {_BLANK_LINE_PATTERN} THEN 'blank'
        ELSE 'broken' END"""
    classified_df = _with_column_evaluated_once(
        with_json_object(lines, _VARIANT_RECORD_TYPE), line_class_expr, "line_class"
    )
    record_expr = f"inline(array(try_cast(IF({IS_VALID_LINE}, object, NULL) AS struct<{RECORD_SCHEMA}>)))"
    return classified_df.selectExpr(
        *map(quoted, lines.columns), "line_class", record_expr
    )


def _require_complete_output(spark: SparkSession, location: str) -> str:
    if exists(spark, f"{location}/{_RUNS}") and not is_published(spark, location):
        raise FileNotFoundError(
            f"The run that was writing {location} has not finished."
        )
    return location


def _matches_type_expr(value_expr: str, column_type: str) -> str:
    json_type = f"coalesce(left(schema_of_variant({value_expr}), 7), 'VOID')"
    if column_type == "double":
        is_finite = (
            f"coalesce(abs(try_cast({value_expr} AS DOUBLE)), 0) < DOUBLE('inf')"
        )
        return f"{json_type} IN ('VOID', 'BIGINT', 'DECIMAL', 'DOUBLE') AND {is_finite}"
    return f"{json_type} IN ('VOID', '{column_type.upper()}')"


def _with_column_evaluated_once(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add an expensive column via a generator so that downstream filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
