"""Test word n-gram deduplication against a brute-force implementation."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from carsift.llm import substring_dedup
from carsift.llm.corpus import with_findings
from carsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_true_runs,
    documents,
    assign_shuffled_ids,
    random_text,
    encode_utf8,
)


def brute_force(rows, window, keep_first):
    words_by_doc = {doc_id: encode_utf8(text).split() for doc_id, text in rows}
    ngrams = {
        (doc_id, pos): tuple(words[pos : pos + window])
        for doc_id, words in words_by_doc.items()
        for pos in range(len(words) - window + 1)
    }
    counts = Counter(ngrams.values())
    first_seen = {words: pos for pos, words in sorted(ngrams.items(), reverse=True)}
    removal_masks = {
        doc_id: [False] * len(words) for doc_id, words in words_by_doc.items()
    }
    for (doc_id, pos), words in ngrams.items():
        if counts[words] > 1 and not (
            keep_first and first_seen[words] == (doc_id, pos)
        ):
            removal_masks[doc_id][pos : pos + window] = [True] * window
    return {
        doc_id: (
            len(words),
            find_true_runs(removal_masks[doc_id]),
            [
                word
                for word, removed in zip(words, removal_masks[doc_id])
                if not removed
            ],
        )
        for doc_id, words in words_by_doc.items()
    }


@pytest.mark.usefixtures("tiny_shards", "large_scale")
@pytest.mark.parametrize(
    "window, keep_first, passes", [(20, True, 2), (3, False, 3), (1, True, 1)]
)
def test_matches_brute_force(spark, window, keep_first, passes):
    rng = random.Random(window)
    passage = random_text(rng, 60)
    texts = [
        f"{random_text(rng, rng.randrange(40))} {passage[rng.randrange(200):]} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        passage,
        passage.replace(" ", "\t "),
        passage.upper(),
        "la " * 500,
        random_text(rng, 20_000, vocabulary=2),
    ]
    rows = assign_shuffled_ids(texts + EDGE_CASE_TEXTS)
    result = remove_repeated_passages(
        documents(spark, rows), window, keep_first, passes
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            list(map(tuple, row.removed)),
            row.text.encode().split(),
        )
        for row in result
    }
    assert actual == brute_force(rows, window, keep_first)


def test_preserves_whitespace_and_treats_duplicate_rows_as_one_document(spark):
    rows = [(1, " a  b\nc "), (1, " a  b\nc "), (2, "x\ta b c\ny"), (None, "a b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [
        (1, " a  b\nc "),
        (1, " a  b\nc "),
        (2, "x\ty"),
    ]


def test_joins_only_candidate_documents(spark):
    texts = ["a b c d", "a b x y", "p q c d", "r b c s", "a b c d", "u v w", "m n", "z"]
    rows = list(enumerate(texts))
    with patch.object(
        substring_dedup, "with_findings", wraps=with_findings
    ) as join_spy:
        result = (
            remove_repeated_passages(documents(spark, rows), window=2)
            .orderBy("doc_id")
            .collect()
        )
    assert [row.text for row in result] == [
        "a b c d",
        "x y",
        "p q ",
        "r s",
        "",
        "u v w",
        "m n",
        "z",
    ]
    assert sorted(row.doc_id for row in join_spy.call_args.args[1].collect()) == [
        1,
        2,
        3,
        4,
        7,
    ]
