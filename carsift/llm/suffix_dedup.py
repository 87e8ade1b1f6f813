"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted only by their first ``threshold`` bytes (their window), so the groups that are
still equal at that depth are exactly the repeated windows.

The sort is partitioned by anchor, the window's minimizer: the minimum hash of its short substrings.
Equal windows have equal anchors, and so do long runs of adjacent windows, which are therefore
shuffled as one segment of text. A suffix whose anchor occurs once in the corpus is known to be
unique without sorting. Hashes only determine a suffix's partition, never whether it is a duplicate.
Texts with no shared anchor are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs
from carsift.llm.arrays import (
    HASH_MULTIPLIERS,
    SPANS_TYPE,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    run_lengths,
    run_starts,
    spans_to_arrow,
    spans_from_arrow,
    remove_spans,
)
from carsift.llm.corpus import Batches, iter_text_blocks, to_text_bytes, with_findings
from carsift.llm.workers import map_texts
from carsift.operators.joins import KeyBloomFilter, join_lookup, salted_join
from carsift.sources.folders import materialize, materialize_with_metrics, stored_step

_DIGIT_BYTES = 8
_CACHED_BYTES = 1 << 16
_SUFFIXES_PER_SORT = 1 << 18


def remove_repeated_strings(
    docs: DataFrame, threshold: int = 400, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of ``threshold`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; matches
    never cross documents. Suffixes are bucketed by anchor for sorting. A bucket with more than
    ``bucket_bytes`` of distinct text is split using longer anchors, which does not change the result.

    Returns, per document, ``doc_id``, ``n_bytes`` of the UTF-8 input, the maximal half-open ``removed``
    byte spans, and the ``kept`` bytes, which are binary because a span may split a character.

    Null text is treated as empty, and text shorter than the threshold is unchanged. Rows with a null
    id are dropped. Duplicate rows count as separate occurrences, and each receives a result.
    """
    if threshold < 1:
        raise ValueError("The threshold must be positive.")
    texts = to_text_bytes(docs)
    sources = texts.selectExpr("doc_id AS owner", "data", "1L AS copies")
    repeats = _repeated_windows(
        sources, threshold, max(threshold // 6, 1), bucket_bytes
    )
    annotated = with_findings(texts, repeats.withColumnRenamed("owner", "doc_id"))
    return map_texts(
        annotated,
        partial(_remove_repeated_bytes, threshold),
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary",
    )


@stored_step
def _repeated_windows(
    sources: DataFrame, depth: int, anchor_width: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs of ``repeated`` window starts per ``owner``, counting its ``data`` as ``copies`` occurrences."""
    segments = _shared_segments(sources, depth, anchor_width)
    distinct_segments = segments.groupBy("anchor", "digest", "data").agg(
        F.sum("copies").alias("copies")
    )
    bucket_sizes = (
        segments.select("anchor", "digest", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
    )
    oversized_anchors = bucket_sizes.filter(
        F.lit(anchor_width < depth) & (F.col("size") > bucket_bytes)
    ).select("anchor")
    oversized_anchors, n_oversized = materialize_with_metrics(
        oversized_anchors.hint("rebalance"), "oversized", "count(*)"
    )
    if n_oversized:
        # Once the anchor covers the whole window, a bucket's segments are identical and deduplicate to one row.
        distinct_segments = materialize(distinct_segments, "distinct")
        skewed_segments = join_lookup(
            distinct_segments, oversized_anchors, ["anchor"]
        ).selectExpr("digest AS owner", "data", "copies")
        skewed_repeats = _repeated_windows(
            skewed_segments, depth, depth - (depth - anchor_width) // 4, bucket_bytes
        )
        repeats = _find_repeats_by_bucket(
            join_lookup(distinct_segments, oversized_anchors, ["anchor"], "left_anti"),
            depth,
        ).union(skewed_repeats)
    else:
        repeats = _find_repeats_by_bucket(distinct_segments, depth)
    repeats_with_offsets = salted_join(
        segments.select("digest", "owner", "offset"), repeats, ["digest"]
    )
    runs = repeats_with_offsets.selectExpr("owner", "offset", "inline(repeated)")
    return runs.groupBy("owner").agg(
        F.expr(
            "collect_set(struct(offset + start AS start, offset + end AS end)) AS repeated"
        )
    )


@stored_step
def _shared_segments(sources: DataFrame, depth: int, anchor_width: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only positions are shuffled to find them."""
    schema = f"owner {dict(sources.dtypes)['owner']}, anchor bigint, offset int, size int, copies bigint, uses bigint"
    positions = materialize(
        map_texts(sources, partial(_locate_segments, depth, anchor_width), schema),
        "located",
    )
    shared_anchors = (
        positions.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .select("anchor")
    )
    shared_positions = salted_join(
        positions, shared_anchors, ["anchor"], "left_semi"
    ).groupBy("owner")
    shared_positions = materialize(
        shared_positions.agg(
            *exprs("collect_set(struct(anchor, offset, size)) AS wanted")
        ),
        "wanted",
    )
    segments_expr = "transform(wanted, w -> struct(w.anchor, w.offset, w.size, substr(data, w.offset + 1, w.size)))"
    matched_sources = (
        KeyBloomFilter(shared_positions.select("owner"))
        .possible(sources, "owner")
        .join(shared_positions, "owner")
    )
    segments = matched_sources.selectExpr(
        "owner", "copies", f"inline({segments_expr}) AS (anchor, offset, size, data)"
    )
    return segments.withColumn("digest", F.expr("unhex(sha2(data, 256))"))


def _locate_segments(
    depth: int, anchor_width: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs with the same anchor. ``uses`` exceeds 1 if a run may contain duplicates."""
    hashes_per_window = depth - anchor_width + 1
    max_run_length = 8 * depth
    for block in iter_text_blocks(batches, _CACHED_BYTES):
        texts = block["data"].to_pylist()
        sizes = np.array([len(data) for data in texts])
        anchors, last_is_min = _compute_minimizers(
            np.frombuffer(b"".join(texts), np.uint8), anchor_width, hashes_per_window
        )
        if not len(anchors):
            continue
        text_offsets = np.cumsum(sizes) - sizes
        start_limits = text_offsets + np.maximum(sizes - depth + 1, 0)
        starts = np.union1d(
            run_starts(anchors), np.concatenate([text_offsets, start_limits])
        )
        starts = starts[starts < len(anchors)]
        segments_per_run = -(-run_lengths(starts, len(anchors)) // max_run_length)
        starts = (
            np.repeat(starts, segments_per_run)
            + concat_ranges(0, segments_per_run) * max_run_length
        )
        # If two windows in a run are equal, the later one's last anchor extends past the end of the earlier one.
        last_is_min[starts] = False
        has_repeated_anchor = np.logical_or.reduceat(last_is_min, starts)
        window_counts = run_lengths(starts, len(anchors))
        row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        copies = block["copies"].to_numpy()[row_indices]
        columns = {
            "owner": block["owner"].take(row_indices),
            "anchor": anchors[starts],
            "offset": (starts - text_offsets[row_indices]).astype(np.int32),
            "size": (window_counts + depth - 1).astype(np.int32),
            "copies": copies,
            "uses": copies + has_repeated_anchor,
        }
        yield pa.record_batch(columns).filter(starts < start_limits[row_indices])


def _compute_minimizers(
    byte_values: np.ndarray, width: int, hashes_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over its ``width``-byte substrings, and whether the last one has that hash."""
    n_windows = max(len(byte_values) - width - hashes_per_window + 2, 0)
    anchors = np.empty(n_windows, np.int64)
    last_is_min = np.empty(n_windows, bool)
    for start in range(0, n_windows, _CACHED_BYTES):
        chunk = slice(start, start + _CACHED_BYTES)
        values = byte_values[start : chunk.stop + width + hashes_per_window - 2].astype(
            np.uint64
        ) * np.uint64(HASH_MULTIPLIERS[1])
        min_hashes = hashes = rolling_hashes(values, width, HASH_MULTIPLIERS[0]).view(
            np.int64
        )
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[chunk], last_is_min[chunk] = (
            min_hashes,
            min_hashes == hashes[hashes_per_window - 1 :],
        )
    return anchors, last_is_min


def _find_repeats_by_bucket(segments: DataFrame, depth: int) -> DataFrame:
    buckets = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_texts(
        buckets, partial(_find_repeats, depth), f"digest binary, repeated {SPANS_TYPE}"
    )


def _find_repeats(depth: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for segments in _iter_complete_buckets(batches):
        anchors, digests, texts, copies = zip(*segments)
        sizes = np.array([len(data) for data in texts])
        text_offsets = np.cumsum(sizes + 1) - sizes - 1
        window_counts = sizes - depth + 1
        suffixes = concat_ranges(text_offsets, window_counts)
        duplicate_suffixes = find_duplicate_suffixes(
            b"\0".join(texts), suffixes, np.repeat(anchors, window_counts), depth
        )
        repeated_starts = np.concatenate(
            [
                duplicate_suffixes,
                suffixes[np.repeat(np.array(copies) > 1, window_counts)],
            ]
        )
        starts, ends = merge_spans(repeated_starts, repeated_starts + 1)
        row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
        if len(row_indices):
            group_starts = run_starts(row_indices)
            spans = zip(
                np.split(starts - text_offsets[row_indices], group_starts[1:]),
                np.split(ends - text_offsets[row_indices], group_starts[1:]),
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(digests).take(row_indices[group_starts]),
                    "repeated": spans_to_arrow(list(spans)),
                }
            )


def _iter_complete_buckets(batches: Batches) -> Iterator[list[tuple]]:
    rows = (
        row
        for block in iter_text_blocks(batches)
        for row in zip(*(column.to_pylist() for column in block.columns))
    )
    buffer, buffered_bytes = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            buffer.append(row)
            buffered_bytes += len(row[2])
        if buffered_bytes >= _SUFFIXES_PER_SORT:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def find_duplicate_suffixes(
    text: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` of ``text`` whose first ``depth`` bytes match another suffix in the same bucket.

    This is a most-significant-digit (MSD) radix sort with eight-byte digits. Each pass sorts and
    splits the groups whose members differ in the next digit. A suffix in a singleton group is
    unique and is excluded from later passes.
    """
    digit_at = np.ndarray(
        len(text), ">u8", text + bytes(_DIGIT_BYTES), strides=1
    ).astype(np.uint64)
    group_starts = run_starts(buckets)
    groups = np.repeat(group_starts, run_lengths(group_starts, len(suffixes)))
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[suffixes + offset] >> np.uint64(
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        needs_split = np.zeros(len(suffixes), dtype=bool)
        needs_split[groups[digits != digits[groups]]] = True
        unsorted_indices = np.flatnonzero(needs_split[groups])
        by_digit = unsorted_indices[np.argsort(digits[unsorted_indices])]
        order = by_digit[
            np.sort((groups[by_digit] << 32) + np.arange(len(unsorted_indices)))
            & 0xFFFFFFFF
        ]
        suffixes = suffixes.copy()
        suffixes[unsorted_indices], digits[unsorted_indices] = (
            suffixes[order],
            digits[order],
        )
        group_sizes = run_lengths(run_starts(groups, digits), len(suffixes))
        suffixes = suffixes[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        groups = np.repeat(np.cumsum(group_sizes) - group_sizes, group_sizes)
    return suffixes


def _remove_repeated_bytes(depth: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        texts = block["data"].to_pylist()
        removed_spans = [
            merge_spans(starts, np.minimum(ends + depth - 1, len(data)))
            for data, (starts, ends) in zip(texts, spans_from_arrow(block["repeated"]))
        ]
        columns = {
            "doc_id": block["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": spans_to_arrow(removed_spans),
            "kept": pa.array(
                [
                    remove_spans(data, *spans)
                    for data, spans in zip(texts, removed_spans)
                ],
                pa.binary(),
            ),
        }
        yield pa.record_batch(columns)
