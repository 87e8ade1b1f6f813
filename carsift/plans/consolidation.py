"""Consolidate records from all sites into one master record per engine."""

from pyspark.sql import DataFrame, SparkSession

from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import extract_path
from carsift.operators.joins import join_lookup
from carsift.operators.records import deduplicate_engines
from carsift.schema import RECORD_COLUMNS, RECORD_TYPES, TECHNICAL_COLUMNS
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

VOTED_COLUMNS = ("name", *TECHNICAL_COLUMNS)
# Maps each owner-reported metric to the report count column used as its weight.
POOLED_COLUMNS = {
    "fuel_avg": "fuel_reports_count",
    "lpg_fuel_avg": "lpg_reports_count",
    "rating": "rating_count",
}


def merge_sites(engines: DataFrame) -> DataFrame:
    """Merge deduplicated engines into one record per ``path``, with the smallest URL and the number of ``sites``.

    The name and each technical column take the mode across sites, ignoring nulls and empty strings;
    ties go to the smallest value. Owner-reported metrics are averaged, weighted by report count.
    Sites usually agree, so the mode is computed only where a column's min and max differ.
    """
    string_columns = [name for name in VOTED_COLUMNS if RECORD_TYPES[name] == "string"]
    cars = materialize(
        engines.withColumn("path", extract_path()).replace("", None, string_columns),
        "engines",
    )
    conflict_exprs = listed(
        f"IF(min({name}) < max({name}), {literal(name)}, NULL)"
        for name in VOTED_COLUMNS
    )
    agg_exprs = [f"min({name}) AS {name}" for name in ("url", *VOTED_COLUMNS)]
    for mean, count in POOLED_COLUMNS.items():
        weight = f"IF({mean} IS NOT NULL AND {count} > 0, {count}, NULL)"
        agg_exprs += [
            f"sum({mean} * {weight}) / sum({weight}) AS {mean}",
            f"sum({weight}) AS {count}",
        ]
    agg_exprs += [
        "count(*) AS sites",
        f"array_compact(array({conflict_exprs})) AS disputed",
    ]
    merged = materialize(cars.groupBy("path").agg(*exprs(*agg_exprs)), "merged")

    stack_args = listed(
        (
            f"{literal(name)}, {name}, NULL"
            if name in string_columns
            else f"{literal(name)}, NULL, DOUBLE({name})"
        )
        for name in VOTED_COLUMNS
    )
    modes = (
        join_lookup(
            cars,
            merged.filter("size(disputed) > 0").select("path", "disputed"),
            ["path"],
        )
        .selectExpr(
            "path",
            "disputed",
            f"stack({len(VOTED_COLUMNS)}, {stack_args}) AS (attr, text, number)",
        )
        .filter(
            "array_contains(disputed, attr) AND (text IS NOT NULL OR number IS NOT NULL)"
        )
        .groupBy("path", "attr", "text", "number")
        .count()
        .groupBy("path", "attr")
        .agg(*exprs("min(struct(-count, text, number)) AS winner"))
        .groupBy("path")
        .agg(*exprs("map_from_entries(collect_list(struct(attr, winner))) AS winners"))
    )

    def resolved_value_sql(name: str) -> str:
        mode_expr = (
            f"winners[{literal(name)}].{'text' if name in string_columns else 'number'}"
        )
        return f"coalesce(CAST({mode_expr} AS {RECORD_TYPES[name]}), {name}) AS {name}"

    columns = (
        resolved_value_sql(name) if name in VOTED_COLUMNS else name
        for name in RECORD_COLUMNS
    )
    return merged.join(modes, "path", "left").selectExpr("path", *columns, "sites")


def consolidate(cars: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Publish the master table to ``output_path`` for ranking, and rows with no URL path to ``quarantine_path``."""
    publish(
        cars.filter(extract_path().isNull() | (extract_path() == "")), quarantine_path
    )
    return publish(
        merge_sites(deduplicate_engines(cars.filter(extract_path() != ""))), output_path
    )


def consolidated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each engine's records across sites so that rankings count each engine once."""
    scratch_dir = new_scratch_path(spark, "master")
    return consolidate(
        load(spark, data_dir, "cars"),
        f"{scratch_dir}/records",
        f"{scratch_dir}/quarantine",
    )
