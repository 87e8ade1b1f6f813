"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from carsift.llm.simhash import (
    covering_bands,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_shuffled_ids,
    random_text,
    encode_utf8,
)


def fingerprint(text):
    words = encode_utf8(text).lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows, max_distance):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id, _ in rows
    )


@pytest.mark.parametrize("distance, cell_size", [(4, 1024), (4, 1), (7, 16)])
def test_matches_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)
    edit_chain = [random_text(rng, 400)]
    original = random_text(rng, 300)
    for _ in range(120):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = (
        edit_chain
        + [apply_random_edits(rng, original, 2) for _ in range(90)]
        + [random_text(rng, 9) for _ in range(130)]
    )
    rows = assign_shuffled_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            original.upper(),
            "É b",
            "é B",
            random_text(rng, 20_000),
        ]
    )
    result = near_duplicate_groups(
        documents(spark, rows + rows[:2]), 4, distance, cell_size
    ).collect()
    expected = brute_force(rows + rows[:2], distance)
    assert (
        sorted((doc_id, bits % 2**64, group) for doc_id, bits, group in result)
        == expected
    )
    assert (
        len({bits for _, bits, _ in expected})
        > len({group for _, _, group in expected}) + 50
    )


@pytest.mark.parametrize(
    "matches, width", [(4, 1), (4, 2), (4, 3), (5, 3), (1, 0), (8, 2)]
)
def test_every_set_of_matching_bytes_contains_a_band(matches, width):
    bands = covering_bands(matches, width)
    assert all(
        any(set(band) <= set(positions) for band in bands)
        for positions in combinations(range(8), matches)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A\nB"),
            (3, None),
            (4, " "),
            (5, "c"),
            (None, "d"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3, 5]
