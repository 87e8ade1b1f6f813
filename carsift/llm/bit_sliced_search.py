"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores each block of rows as bitmaps, one per attribute and bit of its quantised value. A
query sums the attribute slices, weighted by its own components, using AND, OR and XOR on 64 rows per
machine word. The resulting score slices are scanned from most to least significant to select the
top k rows. Only those rows' scores are decoded into integers.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.llm.corpus import Batches
from carsift.operators.ordering import get_top_k_per_group
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize_with_metrics

_INDEX_SCHEMA = (
    "ids array<bigint>, lowest bigint, bits int, attributes int, slices binary"
)
_WORD_BITS = 64
_WORDS_PER_STEP = 1 << 17


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``values``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = "forall(embedding, x -> nvl(abs(x) < DOUBLE('Infinity'), false))"
    return vectors.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "BIGINT(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * DOUBLE(x))) AS values",
    )


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Build a bit-sliced index of quantised ``vectors``, one row per block. It can be stored and searched later."""
    return vectors.select("vec_id", "values").mapInArrow(
        partial(_build_index_blocks, block_rows), _INDEX_SCHEMA
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, queries_per_block: int = 4096
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each quantised query, excluding the query's own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    id. Each block of about ``queries_per_block`` queries is joined with every index block, and only
    the top rows of each block pair enter the final ranking.

    Shorter vectors are zero-padded. Queries are deduplicated, but duplicate index rows remain
    separate candidates. A top score that overflows 64 bits raises an error.
    """
    queries, count = materialize_with_metrics(
        queries.select("vec_id", "values").distinct(), "queries", "count(*)"
    )
    num_partitions = get_shuffle_partitions(index.sparkSession)
    num_blocks = max(math.ceil(count / queries_per_block), 1)
    num_salts = math.ceil(4 * num_partitions / num_blocks)
    query_blocks = (
        queries.groupBy(
            F.expr(f"INT(pmod(xxhash64(vec_id, values), {num_blocks})) AS query_block")
        )
        .agg(F.expr("collect_list(struct(vec_id, values)) AS queries"))
        .selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS lane")
    )
    index_blocks = index.selectExpr(
        "*",
        f"INT(pmod(xxhash64(ids), {num_salts})) AS lane",
        f"explode(sequence(0, {num_blocks - 1})) AS query_block",
    )
    join_keys = ["query_block", "lane"]
    block_pairs = index_blocks.repartition(num_partitions, *join_keys).join(
        query_blocks.hint("merge"), join_keys
    )
    candidates = block_pairs.mapInArrow(
        partial(_search_blocks, k), "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = get_top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, padding with zero bits."""
    padded = np.pad(
        flags, [*[(0, 0)] * (flags.ndim - 1), (0, -flags.shape[-1] % _WORD_BITS)]
    )
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _build_index_blocks(block_rows: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield index blocks with rows sorted by id and values stored as offsets from the block minimum."""
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows).sort_by("vec_id")
            values = _to_matrix(block["values"]).T
            offsets = (values - values.min()).astype(np.uint64)
            bits = max(int(offsets.max()).bit_length(), 1)
            slices = np.stack(
                [
                    _pack_bitmaps(offsets & np.uint64(1 << bit) > 0)
                    for bit in range(bits)
                ]
            )
            columns = {
                "ids": pa.array([block["vec_id"].to_numpy()]),
                "lowest": pa.array([values.min()]),
                "bits": pa.array([bits], pa.int32()),
                "attributes": pa.array([len(values)], pa.int32()),
                "slices": pa.array([slices.tobytes()]),
            }
            yield pa.record_batch(columns)


def _search_blocks(k: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        ids = pair["ids"].values.to_numpy()
        bits = pair["bits"].as_py()
        num_attrs = pair["attributes"].as_py()
        slices = np.frombuffer(pair["slices"].as_py(), "<u8").reshape(
            bits, num_attrs, -1
        )
        # A negative weight selects the attribute's complement, and an unset weight bit selects the zero operand.
        operands = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )
        queries = pair["queries"].values
        step = max(_WORDS_PER_STEP // slices[0].size, 1)
        for start in range(0, len(queries), step):
            query_ids = queries[start : start + step].field("vec_id").to_numpy()
            weights = _to_matrix(
                queries[start : start + step].field("values"), num_attrs
            )[:, :num_attrs]
            sums = _weighted_sums(operands, weights)
            query_idx, row_idx = _top_k_rows(
                sums, _pack_bitmaps(ids != query_ids[:, None]), k
            )
            scores = _decode_scores(
                sums, query_idx, row_idx, weights, pair["lowest"].as_py(), bits
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[row_idx],
                    "score": scores,
                }
            )


def _add_bit_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ripple-carry add two slice stacks, least significant first. ``left`` must be at least as long as ``right``."""
    total = np.empty((len(left) + 1, *left.shape[1:]), left.dtype)
    carry = np.zeros_like(left[0])
    for bit, left_slice in enumerate(left):
        right_slice = right[bit] if bit < len(right) else np.uint64(0)
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry = (left_slice & right_slice) | (half_sum & carry)
    total[-1] = carry
    return total if carry.any() else total[:-1]


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums by shift-and-add over the weight bits. Return bitmaps indexed by slice and query."""
    num_attrs = weights.shape[1]
    magnitudes = np.abs(weights).astype(np.uint64)
    operand_idx = np.arange(num_attrs) + num_attrs * (weights < 0)
    zero_idx = 2 * num_attrs
    total = zero = operands[:1, np.full(len(weights), zero_idx)]
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        selected_idx = np.sort(
            np.where(magnitudes & np.uint64(1 << bit), operand_idx, zero_idx), axis=1
        )
        terms = operands.take(
            selected_idx.T[: max((selected_idx < zero_idx).sum(axis=1).max(), 1)],
            axis=1,
        )
        while terms.shape[1] > 1:
            if terms.shape[1] % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = _add_bit_slices(*np.split(terms, 2, axis=1))
        total = _add_bit_slices(
            *sorted([np.concatenate([zero, total]), terms[:, 0]], key=len, reverse=True)
        )
    return total


def _top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest sums among ``candidates``."""
    top = np.zeros_like(candidates)
    for bitmap in sums[::-1]:
        tentative = top | (candidates & bitmap)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        top = np.where(exceeds_k, top, tentative)
        candidates = candidates & np.where(exceeds_k, bitmap, ~bitmap)
    # The remaining candidates tie at the cutoff. Rows are sorted by id, so the first ones have the smallest ids.
    top = _unpack_bitmaps(top)
    candidates = _unpack_bitmaps(candidates)
    return np.nonzero(
        top
        | (
            candidates
            & (
                candidates.cumsum(axis=1, dtype=np.int32)
                <= k - top.sum(axis=1, keepdims=True)
            )
        )
    )


def _decode_scores(
    sums: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    weights: np.ndarray,
    block_min: int,
    bits: int,
) -> np.ndarray:
    """Decode the selected sums into integers, correcting for the block minimum and complement offsets."""
    digits = sums[:, query_idx, row_idx // _WORD_BITS] >> (row_idx % _WORD_BITS).astype(
        np.uint64
    ) & np.uint64(1)
    upper_bound = (
        np.abs(weights.astype(float)).sum(axis=1).max() * (abs(block_min) + 2.0**bits)
        + 2.0**bits
    )
    dtype = np.int64 if upper_bound < 2.0**61 else object
    weights = weights.astype(dtype)
    powers = np.array([1 << bit for bit in range(len(sums))], dtype)
    offsets = block_min * weights.sum(axis=1) + (2**bits - 1) * np.minimum(
        weights, 0
    ).sum(axis=1)
    return (powers @ digits.astype(dtype) + offsets[query_idx]).astype(np.int64)
