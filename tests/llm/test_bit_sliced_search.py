"""Test bit-sliced search against a brute-force ranking by inner product."""

import math
import random

import pytest

from carsift.llm.bit_sliced_search import build_index, quantise, search
from tests.llm.corpora import documents, assign_shuffled_ids

SCHEMA = "vec_id bigint, embedding array<double>"
EDGE_CASE_VECTORS = [
    None,
    [1, None],
    [math.nan],
    [math.inf, 0],
    [],
    [0.0] * 9,
    [-0.0001],
    [0.5] * 12,
    [2e6, -1e6],
]


def brute_force(rows, k):
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(valid_rows).items():
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in valid_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "size, k, block_rows, block_queries",
    [(200, 10, 4096, 4096), (200, 3, 50, 40), (1, 50, 2, 1)],
)
def test_matches_brute_force(spark, size, k, block_rows, block_queries):
    rng = random.Random(size)
    vectors = [[rng.gauss(0, 0.3) for _ in range(9)] for _ in range(size)]
    vectors += [
        [rng.choice([0, 1, -1]) for _ in range(3)] for _ in range(size // 4)
    ] + vectors[:1] * (size // 3)
    rows = assign_shuffled_ids(vectors + EDGE_CASE_VECTORS)
    rows += [rows[0], (None, [1.0])]
    quantised_df = quantise(documents(spark, rows, SCHEMA))
    result_df = search(
        build_index(quantised_df, block_rows), quantised_df, k, block_queries
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(brute_force(rows, k))
