"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carsift.llm.packing_plan import Lot, plan_sequences
from carsift.operators.ordering import add_row_number
from carsift.sources.folders import materialize, stored_step

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 256,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` in it, replacing columns of those names.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns pass through unchanged.
    A single plan is built for the whole table from its length histogram, which has at most
    ``capacity`` rows. See ``plan_sequences`` for ``groups`` and ``small_share``. Each piece is then
    placed by its rank in length order, so a heavily skewed length is still spread over many tasks.

    Ties are broken by ``doc_id`` and ``piece``, and duplicate rows are packed separately. Pieces with
    a null or non-positive length are dropped. Raises ``ValueError`` if a piece exceeds ``capacity``.
    """
    rows = (
        pieces.drop(*_PLACEMENT_COLUMNS)
        .filter("length > 0")
        .select(F.struct("*").alias("row"))
    )
    rows = materialize(
        rows.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    placements = _places(
        rows.select("number", "row.length", "row.doc_id", "row.piece"),
        capacity,
        groups,
        small_share,
    )
    return rows.join(placements, "number").select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, total ``length``, and ``pieces`` with their start offsets."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr(
            "sort_array(collect_list(struct(offset, doc_id, piece, ids))) AS members"
        ),
        F.sum("length").alias("length"),
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "length",
        "transform(members, member -> struct(member.offset, member.doc_id, member.piece)) AS pieces",
    )


@stored_step
def _places(
    pieces: DataFrame, capacity: int, groups: int, small_share: float
) -> DataFrame:
    counts = dict(
        pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than a sequence of {capacity} tokens."
        )
    placement_udf = _build_placement_lookup(
        plan_sequences(counts, capacity, groups, small_share)
    )
    ranked = add_row_number(
        pieces, ["length", "doc_id", "piece", "number"], name="rank"
    )
    return ranked.select("number", placement_udf("rank").alias("place")).select(
        "number", "place.*"
    )


def _build_placement_lookup(lots: list[Lot]) -> Callable[[str], Column]:
    """Build a UDF that maps a piece's 1-based rank by ascending length to its sequence id and offset."""
    slots, first_sequence_id = [], 0
    for lot in lots:
        offset = 0
        for length, copies in lot.contents:
            slots.append(
                (length, first_sequence_id, offset, copies, copies * lot.sequences)
            )
            offset += length * copies
        first_sequence_id += lot.sequences
    lengths, base_ids, offsets, copies, piece_counts = (
        np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    )
    first_ranks = np.cumsum(piece_counts) - piece_counts + 1

    def get_placement(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, ranks, side="right") - 1
        sequence_index, copy_index = np.divmod(
            ranks.to_numpy() - first_ranks[slot], copies[slot]
        )
        return pa.StructArray.from_arrays(
            [
                base_ids[slot] + sequence_index,
                offsets[slot] + copy_index * lengths[slot],
            ],
            _PLACEMENT_COLUMNS,
        )

    return F.arrow_udf(get_placement, "struct<sequence_id: bigint, offset: bigint>")
