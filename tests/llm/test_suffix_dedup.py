"""Test byte-level substring deduplication against a brute-force count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carsift.llm.suffix_dedup import remove_repeated_strings, find_duplicate_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_true_runs,
    documents,
    apply_random_edits,
    assign_shuffled_ids,
    random_text,
    encode_utf8,
)


def brute_force(rows, threshold):
    texts = [(doc_id, encode_utf8(text)) for doc_id, text in rows if doc_id is not None]
    counts = Counter(
        data[pos : pos + threshold]
        for _, data in texts
        for pos in range(len(data) - threshold + 1)
    )
    for doc_id, data in texts:
        removal_mask = np.zeros(len(data), dtype=bool)
        for pos in range(len(data) - threshold + 1):
            removal_mask[pos : pos + threshold] |= (
                counts[data[pos : pos + threshold]] > 1
            )
        yield doc_id, len(data), find_true_runs(removal_mask), np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()


def assert_matches_brute_force(spark, rows, threshold, **options):
    result = remove_repeated_strings(
        documents(spark, rows), threshold, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual) == sorted(brute_force(rows, threshold))


@settings(deadline=None)
@given(st.text("ab\x00", min_size=21, max_size=300), st.integers(1, 20))
def test_radix_sort_returns_duplicate_windows_in_order(text, depth):
    starts = np.arange(len(text) - depth + 1)
    counts = Counter(text[pos : pos + depth] for pos in starts)
    duplicate_starts = find_duplicate_suffixes(
        text.encode(), starts, np.zeros_like(starts), depth
    ).tolist()
    assert sorted(duplicate_starts) == [
        pos for pos in starts if counts[text[pos : pos + depth]] > 1
    ]
    assert [text[pos : pos + depth] for pos in duplicate_starts] == sorted(
        text[pos : pos + depth] for pos in duplicate_starts
    )


@pytest.mark.parametrize("threshold", [400, 13, 1])
def test_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    passage = random_text(rng, 300)
    snippet = random_text(rng, 90)
    duplicate_text = random_text(rng, 100)
    texts = [apply_random_edits(rng, passage, num_edits) for num_edits in range(6)]
    texts += [
        f"<{passage[:399]}>",
        f"[{passage[500:900]}]",
        f"{snippet} and {snippet}",
        "é" * 201,
        "ab" * 5000,
    ]
    texts += [
        "z" * 400,
        random_text(rng, 20_000) + snippet,
        duplicate_text[:250],
        duplicate_text[250:],
    ]
    assert_matches_brute_force(
        spark,
        [
            *assign_shuffled_ids(texts + EDGE_CASE_TEXTS),
            (99, duplicate_text),
            (99, duplicate_text),
            (None, snippet),
        ],
        threshold,
    )


@pytest.mark.usefixtures("large_scale")
def test_frequent_phrase_is_split_into_small_buckets(spark):
    rng = random.Random(5)
    phrase = random_text(rng, 7)
    texts = [
        f"{random_text(rng, 6, 3)} {phrase} {random_text(rng, 6, 3)}"
        for _ in range(200)
    ] + [phrase * 3] * 100
    assert_matches_brute_force(spark, assign_shuffled_ids(texts), 48, bucket_bytes=300)
