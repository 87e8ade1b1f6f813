"""DuckDB reference queries for ``files``, including line classification."""

from carsift.plans.shared_sql import RECORD_SELECT_LIST
from carsift.schema import JSON_KEYS, RECORD_TYPES

_COMPATIBLE_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_RAW_VALUE_EXPRS = {
    name: f"""json_extract_string(object, '$."{key}"')"""
    for name, key in JSON_KEYS.items()
}
_WELL_TYPED = " AND ".join(
    f"""({_RAW_VALUE_EXPRS[name]} IS NULL OR json_type(object, '$."{JSON_KEYS[name]}"') IN ({_COMPATIBLE_JSON_TYPES[data_type]})
        AND try_cast({_RAW_VALUE_EXPRS[name]} AS {data_type}) IS NOT NULL)"""
    for name, data_type in RECORD_TYPES.items()
)
_TYPED_COLUMNS = ", ".join(
    f"if(line_class = 'good', try_cast({_RAW_VALUE_EXPRS[name]} AS {data_type}), NULL) AS {name}"
    for name, data_type in RECORD_TYPES.items()
)
_EXPECTED_TYPES = ", ".join(
    f"('{JSON_KEYS[name]}', '{data_type}')" for name, data_type in RECORD_TYPES.items()
)

_OBJECTS = r"""
    SELECT *, if(json_valid(json_text) AND regexp_matches(json_text, '^\s*\{'), json_text, NULL) AS object
    FROM car_lines"""

CLASSIFIED_LINES = rf"""
    SELECT * EXCLUDE (object), {_TYPED_COLUMNS} FROM (
        SELECT *, CASE WHEN regexp_full_match(json_text, '[ \t]*') THEN 'blank' WHEN object IS NULL THEN 'broken'
            WHEN {_WELL_TYPED} THEN 'good' ELSE 'mistyped' END AS line_class
        FROM ({_OBJECTS}))"""

GOOD_LINES = f"""
    WITH lines AS MATERIALIZED ({CLASSIFIED_LINES})
    SELECT line_id, run_at, {RECORD_SELECT_LIST} FROM lines WHERE line_class = 'good'"""

JSON_TO_PARQUET = f"""
    SELECT {RECORD_SELECT_LIST}, if(line_class = 'good', NULL, json_text) AS corrupt_record
    FROM ({CLASSIFIED_LINES}) WHERE line_class <> 'blank'"""

PARQUET_SCAN = "SELECT * FROM cars"

RECORDS_TO_JSONL = "SELECT *, 22 AS keys_written FROM cars"

JSON_SCHEMA_INFERENCE = f"""
    WITH entries AS (
        SELECT run_at, json_key, nullif(json_type(object, '$."' || json_key || '"'), 'NULL') AS kind
        FROM ({_OBJECTS}), unnest(json_keys(object)) keys(json_key))
    SELECT json_key, CASE
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type,
        expected_type, count(*) AS lines, count(*) - count(kind) AS "nulls", min(run_at) AS first_run
    FROM entries LEFT JOIN (VALUES {_EXPECTED_TYPES}) expected(json_key, expected_type) USING (json_key)
    GROUP BY json_key, expected_type"""

JSON_FILE_AUDIT = f"""
    SELECT file_name, count(*) AS lines,
        count(*) FILTER (line_class = 'blank') AS blank, count(*) FILTER (line_class = 'broken') AS broken,
        count(*) FILTER (line_class = 'mistyped') AS mistyped, count(*) FILTER (line_class = 'good') AS good,
        count(*) FILTER (line_class = 'good' AND url IS NULL) AS without_url, count(DISTINCT url) AS urls,
        count(*) FILTER (contains(name, chr(65533))) AS garbled,
        coalesce(arg_max(line_class, line_id) FILTER (line_class <> 'blank') = 'broken', false) AS cut_off
    FROM ({CLASSIFIED_LINES}) GROUP BY file_name"""
