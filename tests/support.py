"""Helpers for building small tables and comparing results."""

import importlib
import importlib.util
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carsift.operators.joins import BROADCAST_ROWS_SETTING
from carsift.schema import TABLE_SCHEMAS

# Disable broadcast joins and partition coalescing so small tables exercise the large-table code paths.
LARGE_SCALE_SETTINGS = {
    BROADCAST_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(rows, schema):
    """Build an Arrow table with the DDL ``schema`` from tuples or dicts; dicts may omit columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            os.path.join(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def expected_sql(query):
    """Return the query's DuckDB reference SQL, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def compute_percent_ranks(cars_sql, data_dir):
    """Return size and performance percent ranks by URL, skipping ``cars_sql`` rows with a null in any ranked column."""
    columns = ("length", "height", "trunk", "hp", "weight", "acc")
    rank_exprs = ", ".join(f"percent_rank() OVER (ORDER BY {name})" for name in columns)
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return dict(
        collect_sorted_rows(
            run_sql(
                f"SELECT url, [{rank_exprs}] FROM ({cars_sql}) WHERE {not_null_filter}",
                data_dir,
            )
        )
    )


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples, sorted by value."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that two tables have the same rows in any order, counting duplicates and comparing floats with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-10) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(spark, query, data_dir):
    """Run a query and assert that its column names, types and rows match its reference SQL."""
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(expected_sql(query), data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual


def _sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 8) if isinstance(value, float) else value)
        )
        for value in row
    ]
