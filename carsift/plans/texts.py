"""Clean and parse stored matches, so that rules can change without reprocessing the pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG, FUEL_PAGE, SiteCatalog
from carsift.functions.cleaning import (
    NumberRule,
    TextRule,
    ValueRule,
    collapse_whitespace,
)
from carsift.functions.sql import exprs, listed, literal, quoted
from carsift.operators.extraction import parse_values, raise_on_errors
from carsift.operators.records import filter_engine_pages, join_pages
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

VALUE_RULES = {rule.column: rule for kind in CAR_CATALOG.kinds for rule in kind.values}
NUMBER_RULES = tuple(
    rule for kind in CAR_CATALOG.kinds for rule in kind.numbers if rule.match == 0
)


def parse_field_texts(
    texts: DataFrame, rules: Sequence[NumberRule] = NUMBER_RULES, strict: bool = False
) -> DataFrame:
    """Apply each rule to every distinct match of its field, regardless of match position.

    Returns ``url``, ``attr``, ``pos``, the raw ``text``, the parsed ``value`` and a ``status`` of 'ok',
    'empty' or 'malformed'. If ``strict`` is set, malformed text raises an error.
    """

    def case_by_attr(build_expr: Callable[[NumberRule], str]) -> str:
        return (
            "CASE attr "
            + " ".join(f"WHEN {literal(r.column)} THEN {build_expr(r)}" for r in rules)
            + " END"
        )

    fields = {
        rule.field: [other.column for other in rules if other.field == rule.field]
        for rule in rules
    }
    attrs = listed(
        f"{literal(field)}, array({listed(map(literal, columns))})"
        for field, columns in fields.items()
    )
    cleaned = case_by_attr(lambda rule: rule.cleaned("tidy"))
    parsed = (
        texts.filter(F.col("field").isin(*fields))
        .distinct()
        .selectExpr(
            "url", "field", "pos", "text", f"{collapse_whitespace('text')} AS tidy"
        )
        .selectExpr("*", f"explode(map({attrs})[field]) AS attr")
        .selectExpr(
            "*", f"DOUBLE({case_by_attr(lambda rule: rule.value('tidy'))}) AS value"
        )
        .selectExpr(
            "url",
            "attr",
            "pos",
            "text",
            "value",
            f"CASE WHEN value IS NOT NULL THEN 'ok' WHEN {cleaned} = '' THEN 'empty' ELSE 'malformed' END AS status",
        )
    )
    if strict:
        parsed = materialize(parsed, "typed")
        raise_on_errors(
            parsed.filter("status = 'malformed'").select("url", "attr", "text")
        )
    return parsed


def count_malformed_shapes(parsed: DataFrame) -> DataFrame:
    """Count malformed values by attribute and shape (the text with each digit sequence replaced by 9)."""
    shape_expr = (
        "IF(status = 'malformed', regexp_replace(text, '[0-9]+', '9'), NULL) AS shape"
    )
    shape_counts = materialize(
        parsed.groupBy("attr", F.expr(shape_expr)).agg(
            *exprs(
                "count(*) AS occurrences",
                "count(DISTINCT IF(status = 'malformed', url, NULL)) AS pages",
                "min(text) AS example",
            )
        ),
        "shapes",
    )
    totals = shape_counts.groupBy("attr").agg(
        F.expr("sum(occurrences) AS total")
    )  # One row per rule.
    with_totals = shape_counts.filter("shape IS NOT NULL").join(
        F.broadcast(totals), "attr"
    )
    return with_totals.selectExpr(*shape_counts.columns, "occurrences / total AS share")


def pivot_matches(texts: DataFrame, rules: Sequence[ValueRule]) -> DataFrame:
    """Pivot stored matches to one row per URL, with an array per field of the texts that ``rules`` use.

    Arrays are ordered by ``pos``, not by row order. Matches from a page read twice are deduplicated.
    """
    agg_exprs = []
    for field in dict.fromkeys(rule.field for rule in rules):
        field_rules = [rule for rule in rules if rule.field == field]
        is_field = f"field = {literal(field)}"
        if any(isinstance(rule, TextRule) for rule in field_rules):
            agg_expr = f"sort_array(collect_set(struct(pos, text)) FILTER (WHERE {is_field})).text"
        else:
            positions = range(max(rule.match for rule in field_rules) + 1)
            agg_expr = f"array({listed(f'max(text) FILTER (WHERE {is_field} AND pos = {pos})' for pos in positions)})"
        agg_exprs.append(f"{agg_expr} AS {quoted(field)}")
    return (
        texts.withColumn("text", F.expr(collapse_whitespace("text")))
        .groupBy("url")
        .agg(*exprs(*agg_exprs))
    )


def rebuild_records(texts: DataFrame, catalog: SiteCatalog = CAR_CATALOG) -> DataFrame:
    """Build one full record per engine page from the stored matches."""
    pivoted = pivot_matches(
        texts, [rule for kind in catalog.kinds for rule in kind.values]
    )
    values = materialize(parse_values(pivoted, catalog.kinds), "values")
    return join_pages(
        filter_engine_pages(values.select("url"), catalog), values, catalog
    ).select(*catalog.columns)


def extract_typed_columns(texts: DataFrame, rules: Sequence[ValueRule]) -> DataFrame:
    """Return the typed columns defined by ``rules`` for each page that matches any of their fields."""
    filtered = texts.filter(F.col("field").isin([rule.field for rule in rules]))
    return pivot_matches(filtered, rules).selectExpr(
        "url", *(f"{r.from_matches()} AS {r.column}" for r in rules)
    )


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and parse every stored numeric match, distinguishing empty from malformed values."""
    return parse_field_texts(load(spark, data_dir, "field_texts")).drop("text")


def malformed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable values by shape to show which cleaning rules are worth adding."""
    return count_malformed_shapes(
        parse_field_texts(load(spark, data_dir, "field_texts"))
    )


def records_from_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the record table using only the stored matches."""
    return publish(
        rebuild_records(load(spark, data_dir, "field_texts")),
        new_scratch_path(spark, "records"),
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's unparsed first match per numeric field, which is the one used in records."""
    pivoted = pivot_matches(load(spark, data_dir, "field_texts"), NUMBER_RULES)
    return pivoted.selectExpr(
        "url", *(f"{field}[0] AS {field}" for field in pivoted.columns[1:])
    )


def second_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel page's unparsed second matches, which populate the LPG columns."""
    rules = [rule for rule in FUEL_PAGE.numbers if rule.match == 1]
    pivoted = pivot_matches(
        load(spark, data_dir, "field_texts").filter(FUEL_PAGE.covers()), rules
    )
    return pivoted.selectExpr(
        "url", *(f"{rule.matched_text()} AS {rule.column}" for rule in rules)
    )


def joined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build name and fuel by concatenating their matches and stripping the title boilerplate."""
    return _load_typed_columns(spark, data_dir, "name", "fuel")


def typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plain count fields as integers."""
    return _load_typed_columns(
        spark, data_dir, "doors", "seats", "fuel_reports_count", "lpg_reports_count"
    )


def unit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip units from the measurements and parse them as integers."""
    return _load_typed_columns(
        spark, data_dir, "length", "width", "height", "trunk", "cc", "vmax", "weight"
    )


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields that use a decimal comma as doubles."""
    return _load_typed_columns(
        spark, data_dir, "acc", "fuel_avg", "lpg_fuel_avg", "rating"
    )


def token_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbers found at a fixed token position in the text."""
    return _load_typed_columns(spark, data_dir, "hp", "rating_count")


def production_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the production start and end years. The end year is null for cars still in production."""
    return _load_typed_columns(spark, data_dir, "year_from", "year_to")


def _load_typed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return extract_typed_columns(
        load(spark, data_dir, "field_texts"),
        [VALUE_RULES[column] for column in columns],
    )
