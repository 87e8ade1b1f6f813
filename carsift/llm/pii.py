"""Pseudonymise PII with keyed surrogates that keep a corpus readable and consistent.

An entity maps to the same surrogate regardless of location or formatting, which preserves coreference.
Collisions are checked across the whole corpus, so distinct entities stay distinct. Documents
without PII are never shuffled, and repeated mentions of an entity are deduplicated.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs
from carsift.llm.corpus import Batches, iter_text_blocks
from carsift.llm.pii_detection import PiiDetector
from carsift.llm.pii_names import FEMALE, GIVEN_NAMES, MALE, GivenNames
from carsift.llm.pii_surrogates import SurrogateGenerator, format_surrogate
from carsift.operators.joins import join_lookup
from carsift.sources.folders import materialize, materialize_with_metrics, stored_step

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
_REPLACED_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"
_MENTIONS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
# A large corpus contains every value of these kinds, so their surrogates must be allowed to match real values.
_PERMUTED_KINDS = (FEMALE, MALE, "birth_date")


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII with surrogates, returning ``doc_id``, the new ``text`` and its ``replaced`` spans and their kinds.

    Covers names, dates of birth, street, e-mail and IP addresses, phone, card, bank account and social
    security numbers, passwords and access keys. A surrogate preserves the original's gender, script and
    format, and has valid check digits. It never collides with another entity's surrogate or with any entity
    detected in the corpus, except that ``given_names`` are permuted, as are birth dates within a year.
    The mapping cannot be reversed without the secret ``key``. A surrogate exceeds the length of its
    format only when that format has no unused values left.

    Null and empty texts pass through unchanged. Every input row produces an output row, including
    duplicates and rows with a null id.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "BINARY(text) AS data")
    detector = PiiDetector(given_names)
    without_pii = texts.mapInArrow(
        partial(_filter_without_mentions, detector), texts.schema
    )
    rewritten = _rewrite_affected(
        texts.filter("data IS NOT NULL"), detector, SurrogateGenerator(key, given_names)
    )
    combined = without_pii.withColumn("replaced", F.array().cast(_REPLACED_TYPE)).union(
        rewritten
    )
    return combined.selectExpr("doc_id", "STRING(data) AS text", "replaced")


@stored_step
def assign_surrogates(entities: DataFrame, maker: SurrogateGenerator) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``.

    On each attempt, a candidate that collides with neither an assigned surrogate nor a real value goes
    to the smallest entity value that proposed it. The remaining entities retry.
    """
    pending, num_pending = materialize_with_metrics(
        entities.select("kind", "value").distinct(), "entities", "count(*)"
    )
    real_values = pending.filter(~F.col("kind").isin(*_PERMUTED_KINDS)).selectExpr(
        "kind", "value AS surrogate"
    )
    assignments = [pending.selectExpr("kind", "value AS surrogate", "value").limit(0)]
    for attempt in count():
        if not num_pending:
            return reduce(DataFrame.union, assignments)
        schema = "kind string, surrogate string, value string"
        candidates = pending.mapInArrow(
            partial(_propose_surrogates, maker, attempt), schema
        ).filter("surrogate <> value")
        reserved = reduce(
            DataFrame.union, [df.drop("value") for df in assignments], real_values
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        accepted = by_surrogate.agg(
            *exprs("min(value) AS value", "every(value IS NOT NULL) AS free")
        ).filter("free")
        accepted, num_accepted = materialize_with_metrics(
            accepted.drop("free"), "granted", "count(*)"
        )
        assignments, num_pending = [*assignments, accepted], num_pending - num_accepted
        if num_pending:
            pending = materialize(
                pending.join(accepted, ["kind", "value"], "left_anti"), "waiting"
            )


@stored_step
def _rewrite_affected(
    texts: DataFrame, detector: PiiDetector, maker: SurrogateGenerator
) -> DataFrame:
    with_pii = texts.mapInArrow(
        partial(_filter_with_mentions, detector),
        f"doc_id bigint, data binary, mentions {_MENTIONS_TYPE}",
    )
    with_pii = materialize(
        with_pii.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    entities_expr = "array_distinct(arrays_zip(mentions.kind, mentions.value))"
    entities = with_pii.selectExpr("row", f"inline({entities_expr}) AS (kind, value)")
    surrogates = join_lookup(
        entities, assign_surrogates(entities, maker), ["kind", "value"]
    )
    row_surrogates = surrogates.groupBy("row").agg(
        F.expr("collect_list(array(kind, value, surrogate)) AS surrogates")
    )
    return with_pii.join(row_surrogates, "row").mapInArrow(
        _rewrite_batches, f"doc_id bigint, data binary, replaced {_REPLACED_TYPE}"
    )


def _detect_mentions(detector: PiiDetector, block: pa.RecordBatch) -> list[list]:
    return [
        detector.mentions((data or b"").decode(errors="replace"))
        for data in block["data"].to_pylist()
    ]


def _filter_without_mentions(
    detector: PiiDetector, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield block.filter(
            [not mentions for mentions in _detect_mentions(detector, block)]
        )


def _filter_with_mentions(
    detector: PiiDetector, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        mentions_per_row = _detect_mentions(detector, block)
        mentions = pa.array(
            mentions_per_row,
            pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())])),
        )
        yield block.append_column("mentions", mentions).filter(
            list(map(bool, mentions_per_row))
        )


def _propose_surrogates(
    maker: SurrogateGenerator, attempt: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = [
            maker.propose(entity["kind"], entity["value"], attempt)
            for entity in batch.to_pylist()
        ]
        yield batch.add_column(1, "surrogate", pa.array(candidates, pa.string()))


def _rewrite_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts, spans = zip(*map(_rewrite_row, block.to_pylist()))
        columns = [
            block["doc_id"],
            pa.array(texts, pa.binary()),
            pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
        ]
        yield pa.record_batch(columns, ["doc_id", "data", "replaced"])


def _rewrite_row(row: dict) -> tuple[bytes, list[tuple]]:
    text = row["data"].decode(errors="replace")
    surrogates = {
        (kind, value): surrogate for kind, value, surrogate in row["surrogates"]
    }
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, value in map(dict.values, row["mentions"]):
        replacement = format_surrogate(kind, surrogates[kind, value], text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]).encode(), spans
