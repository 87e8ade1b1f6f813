"""Near-duplicate detection with 64-bit SimHash fingerprints and an inverted index of their bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index has one posting list per position and byte value. Scanning the lists counts
the matching bytes of each pair, and only pairs that reach that minimum are verified.

Counting is partitioned across tasks by posting list. Individual lists would be long on a large corpus,
so the lists for a band of positions (the ``route`` column) are intersected first. Bands are chosen so
that every pair that can reach the minimum matches on at least one band.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.llm.arrays import concat_ranges, run_lengths, run_starts
from carsift.llm.corpus import Batches, drop_null_ids, iter_text_blocks, to_text_bytes
from carsift.llm.workers import map_texts
from carsift.operators.graph import connected_components
from carsift.operators.joins import broadcast_if_small, join_lookup
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize, materialize_with_metrics, stored_step

_FINGERPRINT_BYTES = 8
_BUCKET_COLUMNS = ("route", "cell")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint_texts(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """Return each document's ``doc_id`` and its 64-bit SimHash as the bigint ``fingerprint``.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates. Text is
    split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle`` words
    forms a single shingle. Null or blank texts have fingerprint 0. Rows with a null id are dropped.
    """
    return map_texts(
        to_text_bytes(docs),
        partial(_fingerprint_batches, shingle, seed),
        "doc_id bigint, fingerprint bigint",
    )


@stored_step
def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, cell_size: int = 1024
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    ``max_distance``. The search is exact. A task compares about ``cell_size`` fingerprints at a time.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null id are
    dropped, and duplicate rows each produce an output row.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Fingerprints share a byte only if they differ in fewer than 8 bits."
        )
    fingerprints = materialize(fingerprint_texts(docs, shingle), "fingerprints")
    distinct = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .hint("rebalance")
    )
    distinct, num_distinct = materialize_with_metrics(distinct, "distinct", "count(*)")
    postings = _build_postings(
        distinct,
        max(math.ceil(num_distinct / cell_size), 1),
        _FINGERPRINT_BYTES - max_distance,
    )
    labelled = _with_component(
        distinct, _find_components(postings, max_distance, cell_size)
    )
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "names",
    )
    component_lookup = materialize(
        join_lookup(labelled, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        ),
        "named",
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows are also deduplicated by ``doc_id``, and rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS stays"), F.count("*").alias("rows")
    )
    affected_ids = materialize(
        id_stats.filter("NOT stays OR rows > 1").select("doc_id", "stays"), "unusual"
    )
    deduplicated = drop_null_ids(docs).join(
        broadcast_if_small(affected_ids), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.filter("stays")
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicated.union(
            docs.join(
                broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _fingerprint_batches(
    shingle: int, seed: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, row_bytes=1024):
        hashes = [
            _shingle_hashes(data, shingle, seed) for data in block["data"].to_pylist()
        ]
        shingle_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
        bin_offsets = np.repeat(np.arange(len(block)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte_values, minlength=len(block) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte_values in _positional_bytes(np.concatenate(hashes))
        ]
        fingerprints = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        ).view("<i8")[:, 0]
        yield pa.record_batch({"doc_id": block["doc_id"], "fingerprint": fingerprints})


def _shingle_hashes(data: bytes, shingle: int, seed: int) -> np.ndarray:
    words = data.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)


def _positional_bytes(values: np.ndarray) -> np.ndarray:
    """Split 64-bit values into bytes, with one row per byte position, least significant first."""
    return values.astype("<u8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T


def covering_bands(min_matches: int, band_width: int) -> list[tuple[int, ...]]:
    """Greedily select bands of ``band_width`` positions so that any ``min_matches`` positions contain a band."""
    uncovered, bands = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_matches)
    ], []
    while uncovered:
        candidates = combinations(range(_FINGERPRINT_BYTES), band_width)
        bands.append(
            max(
                candidates,
                key=lambda band: sum(
                    positions.issuperset(band) for positions in uncovered
                ),
            )
        )
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(bands[-1])
        ]
    return bands


def _build_postings(
    fingerprints: DataFrame, num_buckets: int, min_matches: int
) -> DataFrame:
    """Return one row per fingerprint and band, with the band's byte mask (``route``) and hash bucket (``cell``)."""
    band_width = min(max(math.ceil(math.log(num_buckets, 256)), 1), min_matches - 1)
    masks = [
        sum(0xFF << 8 * position for position in band)
        for band in covering_bands(min_matches, band_width)
    ]
    masks_col = F.lit(np.array(masks, dtype=np.uint64).view(np.int64))
    postings = fingerprints.select("fingerprint", F.explode(masks_col).alias("route"))
    return postings.withColumn(
        "cell", F.expr(f"pmod(xxhash64(fingerprint & route), {num_buckets})")
    )


def _find_components(
    postings: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Find the connected components of near-duplicate fingerprints.

    Buckets skewed by many near duplicates are salted into sub-buckets. Edges within the sub-buckets
    already merge most of those fingerprints into one component, where further edges would be redundant.
    Only fingerprints outside that largest component are then compared against the other sub-buckets.
    """
    skewed_sizes = (
        postings.groupBy(*_BUCKET_COLUMNS).count().filter(f"count > {4 * cell_size}")
    )
    skewed_buckets = materialize(
        skewed_sizes.selectExpr(
            *_BUCKET_COLUMNS, f"ceil(count / {cell_size}) AS parts"
        ),
        "crowded",
    )
    with_part_counts = join_lookup(postings, skewed_buckets, _BUCKET_COLUMNS, "left")
    salt_expr = "xxhash64(fingerprint, route)"
    within_parts = with_part_counts.withColumns(
        dict.fromkeys(("part", "met"), F.expr(f"pmod({salt_expr}, nvl(parts, 1))"))
    )
    components = connected_components(_spanning_edges(within_parts, max_distance))
    if skewed_buckets.isEmpty():
        return components

    skewed_postings = materialize(
        _with_component(with_part_counts.filter("parts IS NOT NULL"), components),
        "members",
    )
    component_sizes = skewed_postings.groupBy(*_BUCKET_COLUMNS, "component").count()
    largest_components = component_sizes.groupBy(*_BUCKET_COLUMNS).agg(
        F.expr("max(struct(count, component)).component AS main"),
        F.expr(f"ceil(max(count) / {cell_size}) AS main_parts"),
        F.expr(f"ceil((sum(count) - max(count)) / {cell_size}) AS other_parts"),
    )
    across_parts = join_lookup(
        skewed_postings,
        materialize(largest_components.filter("other_parts > 0"), "mains"),
        _BUCKET_COLUMNS,
    ).selectExpr(
        "*",
        f"IF(component = main, other_parts + pmod({salt_expr}, main_parts), pmod({salt_expr}, other_parts)) AS part",
        "explode(sequence(0, other_parts + IF(component = main, 0, main_parts) - 1)) AS met",
    )
    return connected_components(
        _spanning_edges(across_parts, max_distance).union(components)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        df, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def _spanning_edges(salted_postings: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of the near-duplicate graph for each pair of sub-buckets (``part``, ``met``)."""
    tile_keys = [*_BUCKET_COLUMNS, "low", "high"]
    tiles = salted_postings.selectExpr(
        "fingerprint",
        *_BUCKET_COLUMNS,
        "least(part, met) AS low",
        "greatest(part, met) AS high",
    )

    def build_forest(postings: pa.Table) -> pa.Table:
        fingerprints = np.sort(postings["fingerprint"].to_numpy())
        roots = _component_roots(
            len(fingerprints),
            *_find_close_pairs(
                fingerprints, postings["route"][0].as_py(), max_distance
            ),
        )
        is_child = roots != np.arange(len(fingerprints))
        return pa.table(
            {"source": fingerprints[is_child], "target": fingerprints[roots[is_child]]}
        )

    repartitioned = tiles.repartition(
        get_shuffle_partitions(salted_postings.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        build_forest, "source bigint, target bigint"
    )


def _find_close_pairs(
    fingerprints: np.ndarray, band_mask: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints that match on the band and are within Hamming distance ``max_distance``."""
    size = len(fingerprints)
    in_band = _positional_bytes(np.array([band_mask]))[:, 0] > 0
    posting_list_ids = np.unique(fingerprints & band_mask, return_inverse=True)[1]
    match_counts = np.zeros((size, size), dtype=np.uint8)
    for byte_values in _positional_bytes(fingerprints)[~in_band]:
        order = np.argsort(posting_list_ids * 256 + byte_values, kind="stable")
        starts = run_starts(posting_list_ids[order], byte_values[order])
        lengths = run_lengths(starts, size)
        pair_counts = np.repeat(starts + lengths, lengths) - np.arange(size) - 1
        for chunk in np.array_split(
            np.arange(size), pair_counts.sum() // (1 << 20) + 1
        ):
            match_counts[
                np.repeat(order[chunk], pair_counts[chunk]),
                order[concat_ranges(chunk + 1, pair_counts[chunk])],
            ] += 1
    candidates = np.flatnonzero(
        match_counts >= _FINGERPRINT_BYTES - max_distance - int(in_band.sum())
    ).astype(np.int32)
    left, right = np.divmod(candidates, np.int32(size))
    is_close = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_close], right[is_close]


def _component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
