"""Passage-level deduplication by counting the Rabin-Karp hashes of all sliding word windows.

Every window gets two independent 64-bit hashes. Among 10**13 windows, the probability that any two
different ones collide on both is below 10**-10. Counts are pre-aggregated per block before the
shuffle, so a passage that a third of the corpus shares costs one record per block. Texts whose
windows are all retained are never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.llm.arrays import (
    HASH_MULTIPLIERS,
    SPANS_TYPE,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    run_starts,
    spans_to_arrow,
    spans_from_counts,
    spans_from_arrow,
    remove_spans,
)
from carsift.llm.corpus import (
    Batches,
    iter_text_blocks,
    to_text_bytes,
    count_text_bytes,
    with_findings,
)
from carsift.llm.exchange import (
    PARCELS,
    Exchange,
    Records,
    reduce_chunks,
    plan_exchange,
    read_shards,
)
from carsift.sources.folders import materialize, stored_step

# Field indices of a window record. _PLACE encodes 2 * start, plus 1 for the last window of a text.
_HASH, _SECOND_HASH, _DOC, _PLACE, _COUNT = range(5)
_BYTES_PER_WORD = 5


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_first: bool = True, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by start position. If ``keep_first`` is false, the first occurrence is
    removed as well. The hashes are split into ``passes`` equal partitions and counted sequentially:
    more passes use less disk but scan the texts more often, and do not change the result.

    Returns, per document, ``doc_id``, the remaining ``text`` with its original whitespace,
    ``n_words`` of the input, and the maximal ``removed`` spans as half-open word positions.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id
    are dropped. Duplicate rows count as one document, and each receives that document's result.
    """
    if window < 1 or passes < 1:
        raise ValueError("The window and the number of passes must be positive.")
    texts = to_text_bytes(docs)
    annotated = with_findings(
        texts, _surviving_windows(texts, window, keep_first, passes)
    )
    deduplicated = annotated.mapInArrow(
        partial(_remove_repeated_words, window),
        f"doc_id bigint, text binary, n_words bigint, removed {SPANS_TYPE}",
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


@stored_step
def _surviving_windows(
    texts: DataFrame, window: int, keep_first: bool, passes: int
) -> DataFrame:
    """Return the runs of retained window starts (``surviving``) for each document not known to be intact.

    Emitting retained windows instead of duplicates takes at most one record per hash, however frequent it is.
    """
    spark = texts.sparkSession
    estimated_words = count_text_bytes(texts) // _BYTES_PER_WORD
    by_hash = plan_exchange(spark, estimated_words // passes)
    by_document = plan_exchange(spark, estimated_words)
    retained_per_pass = []
    for part in range(passes):
        hashes = texts.mapInArrow(
            partial(_send_windows, window, part, passes, by_hash), PARCELS
        )
        retained = by_hash.deliver(hashes).mapInArrow(
            partial(_send_retained_windows, keep_first, by_document), PARCELS
        )
        retained_per_pass.append(materialize(retained, "survivors"))
    retained_by_doc = by_document.deliver(reduce(DataFrame.union, retained_per_pass))
    runs = retained_by_doc.mapInArrow(
        _runs_per_document, f"doc_id bigint, surviving {SPANS_TYPE}, intact boolean"
    )
    candidates = (
        texts.select("doc_id")
        .distinct()
        .join(runs, "doc_id", "left")
        .where("intact IS NOT TRUE")
    )
    return candidates.selectExpr("doc_id", "nvl(surviving, array()) AS surviving")


def _send_windows(
    window: int, part: int, parts: int, by_hash: Exchange, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        digests = [
            b"".join(map(xxhash.xxh3_128_digest, data.split()))
            for data in block["data"].to_pylist()
        ]
        word_hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
        word_counts = np.array([len(digest) // 16 for digest in digests])
        window_counts = np.maximum(word_counts - window + 1, 0)
        starts = concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
        hashes = [
            rolling_hashes(half, window, base)[starts].view(np.int64)
            for half, base in zip(word_hashes, HASH_MULTIPLIERS)
        ]
        encoded_positions = 2 * concat_ranges(0, window_counts)
        encoded_positions[np.cumsum(window_counts[window_counts > 0]) - 1] += 1
        fields = [
            *hashes,
            np.repeat(block["doc_id"].to_numpy(), window_counts),
            encoded_positions,
            np.ones_like(encoded_positions),
        ]
        part_indices = np.flatnonzero((hashes[_SECOND_HASH] >> 32) % parts == part)
        yield by_hash.send(
            _count_by_hash(np.stack([field[part_indices] for field in fields]))
        )


def _count_by_hash(windows: Records) -> Records:
    """Return the earliest record for each hash, with its count set to the total for that hash."""
    duplicate_indices = np.flatnonzero(pd.Index(windows[_HASH]).duplicated(keep=False))
    duplicate_indices = duplicate_indices[
        np.lexsort(windows[:_COUNT, duplicate_indices][::-1])
    ]
    group_starts = run_starts(
        windows[_HASH, duplicate_indices], windows[_SECOND_HASH, duplicate_indices]
    )
    windows[_COUNT, duplicate_indices[group_starts]] = np.add.reduceat(
        windows[_COUNT, duplicate_indices], group_starts
    )
    is_earliest = np.ones(windows.shape[1], dtype=bool)
    is_earliest[np.delete(duplicate_indices, group_starts)] = False
    return windows.compress(is_earliest, axis=1)


def _send_retained_windows(
    keep_first: bool, by_document: Exchange, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for _, chunks in read_shards(batches):
        windows = reduce_chunks(chunks, _count_by_hash)
        yield by_document.send(
            windows[_DOC:_COUNT].compress(keep_first | (windows[_COUNT] == 1), axis=1)
        )


def _runs_per_document(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, chunks in read_shards(batches):
        window_doc_ids, encoded_positions = np.hstack(list(chunks))
        doc_indices, doc_ids = pd.factorize(window_doc_ids)
        window_keys = (doc_indices << 32) + (encoded_positions >> 1)
        starts, ends = merge_spans(window_keys, window_keys + 1)
        runs = spans_from_counts(
            np.bincount(starts >> 32), starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
        )
        # A text is intact if its last window is retained and its start equals the number of other retained windows.
        is_intact = np.zeros(len(doc_ids), dtype=bool)
        is_intact[
            doc_indices[
                encoded_positions == 2 * np.bincount(doc_indices)[doc_indices] - 1
            ]
        ] = True
        yield pa.record_batch(
            [doc_ids, runs, is_intact], ["doc_id", "surviving", "intact"]
        )


def _remove_repeated_words(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        deduplicated_texts = []
        word_counts = []
        removed_spans = []
        retained_runs = spans_from_arrow(block["surviving"])
        candidate_flags = block["surviving"].is_valid().to_pylist()
        for data, (retained_starts, retained_ends), is_candidate in zip(
            block["data"].to_pylist(), retained_runs, candidate_flags
        ):
            offsets = _word_offsets(data)
            n_windows = max(len(offsets) - window, 0)
            starts = np.append(0, retained_ends)
            ends = np.append(retained_starts, n_windows).clip(max=n_windows)
            is_repeated = (starts < ends) & is_candidate
            starts, ends = merge_spans(
                starts[is_repeated], ends[is_repeated] + window - 1
            )
            deduplicated_texts.append(
                remove_spans(data, offsets[starts], offsets[ends])
            )
            word_counts.append(len(offsets) - 1)
            removed_spans.append((starts, ends))
        columns = [
            block["doc_id"],
            pa.array(deduplicated_texts, pa.binary()),
            pa.array(word_counts),
            spans_to_arrow(removed_spans),
        ]
        yield pa.record_batch(columns, ["doc_id", "text", "n_words", "removed"])


def _word_offsets(data: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    byte_values = np.frombuffer(b" " + data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        byte_values - np.uint8(0x09) <= 0x0D - 0x09
    )
    return np.append(np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(data))
