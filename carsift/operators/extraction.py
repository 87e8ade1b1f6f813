"""Extract field matches from stored pages and parse them into typed values.

Each page is parsed once, in the task that reads it. The HTML is dropped in the same step, so
downstream shuffles move only the extracted data.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from carsift.catalog import FieldRule, PageKind
from carsift.functions import markup
from carsift.functions.markup import ElementFinder, Selector
from carsift.functions.sql import all_of, listed, literal, quoted
from carsift.session import use_small_batches
from carsift.sources.folders import materialize

cloudpickle.register_pickle_by_value(markup)

_ELEMENTS_TYPE = ArrayType(
    StructType()
    .add("order", "integer")
    .add("tag", "string")
    .add("label", "string")
    .add("text", "string")
)


class ExtractionError(RuntimeError):
    """Raised in strict mode when a page is missing or a value is malformed."""


def raise_on_errors(errors: DataFrame) -> None:
    """Raise ``ExtractionError`` with a few example rows if ``errors`` is not empty."""
    examples = errors.take(3)
    if examples:
        raise ExtractionError(
            "Strict run failed on " + "; ".join(str(row.asDict()) for row in examples)
        )


def filter_stored_pages(pages: DataFrame, kind: PageKind | None = None) -> DataFrame:
    """Return pages with non-null (possibly empty) ``html``, optionally filtered by ``kind``."""
    stored = pages.filter("html IS NOT NULL")
    return stored.filter(kind.covers()) if kind else stored


def find_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace ``html`` with one array column per selector, holding its elements in document order.

    Each element is a struct of ``order`` (comparable within a page), ``tag``, ``label`` and
    ``text``. ``text`` is null if the selected attribute is missing.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    schema = StructType(
        passthrough_fields + [StructField(name, _ELEMENTS_TYPE) for name in selectors]
    )
    output_cols = schema.names
    selector_list = list(selectors.values())

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_type = pa.list_(
            pa.struct(
                [
                    ("order", pa.int32()),
                    ("tag", pa.string()),
                    ("label", pa.string()),
                    ("text", pa.string()),
                ]
            )
        )
        with closing(ElementFinder(selector_list)) as finder:
            for batch in batches:
                offset = 0
                for parsed in finder.find_in_runs(
                    html.as_py() for html in batch.column("html")
                ):
                    columns = [
                        pa.array([page[index] for page in parsed], arrow_type)
                        for index in range(len(selector_list))
                    ]
                    yield pa.RecordBatch.from_arrays(
                        batch.slice(offset, len(parsed)).columns[:-1] + columns,
                        output_cols,
                    )
                    offset += len(parsed)

    use_small_batches(pages.sparkSession)
    prefiltered_html = f"IF({_html_prefilter(selector_list)}, html, NULL) AS html"
    return pages.selectExpr(
        *(quoted(field.name) for field in passthrough_fields), prefiltered_html
    ).mapInArrow(parse_batches, schema)


def matches_rule(rule: FieldRule, element: str) -> str:
    """Build a SQL predicate for whether ``element``, found by the rule's selector, matches the rule."""
    conditions = []
    if rule.label_is is not None:
        conditions.append(f"{element}.label = {literal(rule.label_is)}")
    for field_name, substring in (("label", rule.label_has), ("text", rule.text_has)):
        if substring is not None:
            conditions.append(
                f"{element}.{field_name} RLIKE {literal('(?iu)' + re.escape(substring))}"
            )
    return all_of(conditions)


def match_elements(pages: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Replace ``html`` with one array column per field, holding its matching elements in document order."""
    selectors = dict.fromkeys(rule.selector for rule in rules)
    columns = {
        selector: f"elements_{index}" for index, selector in enumerate(selectors)
    }
    elements = find_elements(
        pages, {column: selector for selector, column in columns.items()}
    )
    return elements.selectExpr(
        *_non_html_columns(pages),
        *(
            f"filter({columns[rule.selector]}, e -> {matches_rule(rule, 'e')}) AS {quoted(rule.name)}"
            for rule in rules
        ),
    )


def match_fields(pages: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Replace ``html`` with one array column per field, holding the text of its matches in document order."""

    def build_text_expr(rule: FieldRule) -> str:
        name = quoted(rule.name)
        if rule.selector.attribute:
            return f"transform({name}, e -> coalesce(e.text, '')) AS {name}"
        return f"{name}.text AS {name}"

    return match_elements(pages, rules).selectExpr(
        *_non_html_columns(pages), *map(build_text_expr, rules)
    )


def explode_fields(
    matched: DataFrame, fields: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Explode matched fields to long format: ``id_cols``, ``field``, 0-based ``pos`` and ``text``."""
    field_structs = listed(
        f"struct({literal(name)} AS field, {quoted(name)} AS texts)" for name in fields
    )
    by_field = matched.selectExpr(*id_cols, f"inline(array({field_structs}))")
    return by_field.selectExpr(*id_cols, "field", "posexplode(texts) AS (pos, text)")


def extract_matches(pages: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Return one row per page, field and match, keeping all page columns except ``html``."""
    return explode_fields(
        match_fields(pages, rules),
        [rule.name for rule in rules],
        _non_html_columns(pages),
    )


def parse_values(
    matched: DataFrame, kinds: Sequence[PageKind], id_cols: Sequence[str] = ("url",)
) -> DataFrame:
    """Parse matched fields into typed columns using the value rules of ``kinds``.

    Malformed numbers become null and are recorded as (attr, text) in the ``<kind>_malformed`` column.
    """
    numeric_rules = [rule for kind in kinds for rule in kind.numbers]
    typed = matched.selectExpr(
        *id_cols,
        *(
            f"{rule.from_matches()} AS {rule.column}"
            for kind in kinds
            for rule in kind.values
        ),
        *(f"{rule.matched_text()} AS {rule.column}_text" for rule in numeric_rules),
    )
    return typed.selectExpr(
        *id_cols,
        *(column for kind in kinds for column in kind.columns),
        *(f"{_malformed(kind)} AS {kind.name}_malformed" for kind in kinds),
    )


def extract_page_table(
    pages: DataFrame, kind: PageKind, strict: bool = False
) -> DataFrame:
    """Return one typed row per stored page of ``kind``. If ``strict``, raise on malformed numbers."""
    values = parse_values(
        match_fields(
            filter_stored_pages(pages, kind).select("url", "html"), kind.fields
        ),
        [kind],
    )
    if strict:
        values = materialize(values, kind.name)
        raise_on_errors(values.selectExpr("url", f"inline({kind.name}_malformed)"))
    return values.select("url", *kind.columns)


def _malformed(kind: PageKind) -> str:
    empty_array = "CAST(array() AS array<struct<attr: string, text: string>>)"
    error_exprs = [
        f"IF({rule.column} IS NULL AND {rule.cleaned(rule.column + '_text')} <> '', "
        f"array(struct({literal(rule.column)} AS attr, {rule.column}_text AS text)), {empty_array})"
        for rule in kind.numbers
    ]
    return f"concat({listed([empty_array, *error_exprs])})"


def _non_html_columns(pages: DataFrame) -> list[str]:
    return [quoted(name) for name in pages.columns if name != "html"]


def _html_prefilter(selectors: Sequence[Selector]) -> str:
    """Build a substring predicate to skip Python parsing for pages with none of the required CSS classes."""
    substrings = {"&#"}  # A class name may be encoded with HTML character references.
    for selector in selectors:
        parts = (
            selector.target,
            selector.inside,
            selector.parent,
            selector.after,
            selector.label,
        )
        classes = [part.partition(".")[2] for part in parts if part and "." in part]
        if not classes or not classes[0].isascii():
            return "true"
        substrings.add(classes[0])
    return " OR ".join(
        f"contains(html, {literal(substring)})"
        for substring in sorted(substrings, reverse=True)
    )
