"""Test the containment search against a brute-force all-pairs comparison."""

import random
import re

import pytest

from carsift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_shuffled_ids,
    random_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force(rows, items, threshold):
    tokenized_items = [
        (item_id, re.findall(r"[^\W_]+", (text or "").lower()))
        for item_id, text in items
    ]
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = {width: shingles(words, width) for width in range(6)}
        for item_id, item_words in tokenized_items:
            item_shingles = shingles(item_words, min(len(item_words), 5))
            num_shared = len(item_shingles & doc_shingles[min(len(item_words), 5)])
            if item_shingles and num_shared / len(item_shingles) >= threshold:
                yield doc_id, item_id, num_shared / len(item_shingles), num_shared, len(
                    item_shingles
                )


@pytest.mark.parametrize("threshold, scale", [(0.8, "spark"), (0.5, "large_scale")])
def test_matches_brute_force(spark, request, threshold, scale):
    request.getfixturevalue(scale)
    rng = random.Random(3)
    prefix = "Which of the following is true of"
    texts = [
        random_text(rng, num_words)
        for num_words in (2, 4, 5, 6, 9, 14, 14, 30, 60, 300)
    ]
    texts += [f"{prefix} {random_text(rng, num_words)}?" for num_words in range(1, 15)]
    leaks = [
        apply_random_edits(rng, text, num_edits)
        for text in texts
        for num_edits in (0, 1, 2, 4)
    ]
    leaks += [text[: len(text) * 6 // 7] for text in texts] + [
        text.upper().replace(" ", ",\n") for text in texts
    ]
    docs = [
        f"{prefix} {random_text(rng, rng.randrange(50))} {leak} {random_text(rng, 20)}"
        for leak in leaks
    ]
    rows = assign_shuffled_ids(
        [*docs, *EDGE_CASE_TEXTS, texts[5], f"{random_text(rng, 30_000)} {texts[4]}"]
    )
    items = assign_shuffled_ids([*texts, texts[3], None, "", "?!"])
    result_df = find_contamination(
        documents(spark, [*rows, *rows[:5], (None, texts[0])]),
        documents(spark, [*items, *items[:5], (None, texts[0])], BENCHMARK_SCHEMA),
        threshold=threshold,
    )
    expected = sorted(brute_force(rows, items, threshold))
    assert sorted(map(tuple, result_df.collect())) == expected and any(
        row[2] < 1 for row in expected
    )


@pytest.mark.parametrize(
    "items, kept", [([(1, "One, two, three, four, five!")], [2, 3]), ([], [1, 2, 3])]
)
def test_drops_only_contaminated_documents(spark, items, kept):
    docs = documents(
        spark, [(1, "so one two three four five"), (2, "one two three four"), (3, None)]
    )
    clean_df = drop_contaminated(docs, documents(spark, items, BENCHMARK_SCHEMA))
    assert (
        clean_df.columns == docs.columns
        and sorted(row.doc_id for row in clean_df.collect()) == kept
    )
