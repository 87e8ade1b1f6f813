"""Test line deduplication by edit-distance join against a brute-force all-pairs comparison."""

import random
from functools import cache
from unittest.mock import Mock

import pytest

from carsift.llm import line_dedup
from carsift.llm.edit_distance import banded_distance, bigram_parities
from carsift.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_shuffled_ids,
    random_text,
)
from tests.support import make_df, collect_sorted_rows


@cache
def distance(a, b, limit):
    """Return the Levenshtein distance, capped at ``limit + 1``."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not limit:
        return min(len(a + b), limit + 1)
    return 1 + min(
        distance(x, y, limit - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force(rows, max_edits, min_length):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        kept_lines = []
        n_lines = 0
        n_repeated = 0
        n_similar = 0
        for line in (text or "").split("\n"):
            if not line.strip(" \t\r\v\f"):
                kept_lines.append(line)
                continue
            n_lines += 1
            if line in seen_lines:
                n_repeated += 1
            elif any(
                min(len(line), len(prev)) >= min_length
                and distance(line, prev, max_edits) <= max_edits
                for prev in seen_lines
            ):
                n_similar += 1
            else:
                kept_lines.append(line)
            seen_lines.add(line)
        yield doc_id, text and "\n".join(kept_lines), n_lines, n_repeated, n_similar


def assert_matches_brute_force(spark, rows, max_edits, min_length, **options):
    result_df = remove_duplicate_lines(
        documents(spark, rows), max_edits, min_length, **options
    )
    expected = list(brute_force(rows, max_edits, min_length))
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "text", "n_lines", "n_repeated", "n_similar")
        )
        == expected
    )
    assert not max_edits or sum(row[-1] for row in expected) > 20


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_banded_distance_matches_levenshtein_and_sketch_bound_holds(spark, limit):
    rng = random.Random(limit)
    texts = [
        "".join(rng.choices("ab 😀", k=rng.choice([0, 1, 2, 5, 12, 90])))
        for _ in range(600)
    ]
    pairs_df = make_df(
        spark,
        [(text, apply_random_edits(rng, text, rng.randrange(8))) for text in texts],
        "x string, y string",
    )
    hamming_expr = f"bit_count({bigram_parities('x')} ^ {bigram_parities('y')})"
    for x, y, edit_dist, hamming_dist in pairs_df.selectExpr(
        "*", banded_distance("x", "y", limit), hamming_expr
    ).collect():
        assert edit_dist == distance(x, y, limit) and (
            edit_dist > limit or hamming_dist <= 4 * edit_dist
        )


@pytest.mark.parametrize("edits, min_length", [(2, 20), (3, 1), (0, 1)])
def test_matches_brute_force(spark, edits, min_length):
    rng = random.Random(edits)
    originals = [
        random_text(rng, num_words).replace("\n", " ")
        for num_words in (1, 1, 3, 4, 4, 5, 8, 8, 30)
    ] + ["a" * 25, ""]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
            for _ in range(5)
        )
        for _ in range(60)
    ]
    long_line = random_text(rng, 10_000).replace("\n", " ")
    assert_matches_brute_force(
        spark,
        assign_shuffled_ids(
            [*texts, *EDGE_CASE_TEXTS, long_line, f"<{long_line}>", "again\n" * 20_000]
        ),
        edits,
        min_length,
    )


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "templated", [True, False], ids=["finer keys help", "only parts help"]
)
def test_splits_skewed_buckets_without_losing_matches(spark, monkeypatch, templated):
    rng = random.Random(7)
    finer_keys_spy = Mock(wraps=line_dedup._finer_keys)
    monkeypatch.setattr(line_dedup, "_finer_keys", finer_keys_spy)
    original = random_text(rng, 12).replace("\n", " ")
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 4))
        for _ in range(30 if templated else 200)
    ]
    if templated:
        texts += [
            f"Page {rng.randrange(10**6)} of the archive, as it was saved for all to read."
            for _ in range(300)
        ]
    assert_matches_brute_force(spark, assign_shuffled_ids(texts), 2, 20, bucket_size=4)
    assert (finer_keys_spy.call_count > 1) == templated


def test_drops_emptied_documents_and_treats_duplicate_rows_as_one_document(spark):
    docs = documents(
        spark,
        [
            (1, "a\n\nb"),
            (1, "a\n\nb"),
            (2, "b\n \na"),
            (3, "b\nc"),
            (4, None),
            (None, "d"),
        ],
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns and {
        row.n_lines for row in deduped_df.collect()
    } == {"other"}
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "a\n\nb"),
        (1, "a\n\nb"),
        (3, "c"),
        (4, None),
    ]
