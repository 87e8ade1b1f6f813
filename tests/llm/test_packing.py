"""Test that tokenization matches the reference tokenizer and that packing is lossless and space-efficient."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carsift.llm import tokenization
from carsift.llm.packing import assemble_sequences, pack_pieces
from carsift.llm.packing_plan import best_fit_decreasing, plan_sequences
from carsift.llm.queries import sequence_packing
from carsift.llm.tokenization import (
    ID_TYPE,
    TextEncoder,
    default_tokenizer_path,
    tokenize_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_shuffled_ids,
    random_text,
    read_sample_rows,
)

FRAGMENTS = [*"ab1.é😀語", *" \n\t\r\x1c\x85\xa0 　", " ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(Tokenizer.from_str(tokenizer_json)), Tokenizer.from_str(
        tokenizer_json
    )


def token_ids(texts):
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], ID_TYPE) for encoding in encodings]


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 20)
    encoder, reference = encoders
    for text in (
        random_text(random.Random(seed), 300, vocabulary=90) for seed in range(4)
    ):
        [ids] = encoder.encode([text.encode()])
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_each_piece_exactly_once(counts, num_groups):
    patterns = plan_sequences(counts, 100, num_groups, 0.2)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.sequences > 0
            and 0 < sum(length * copies for length, copies in pattern.contents) <= 100
        )
        for length, copies in pattern.contents:
            assigned_counts[length] += copies * pattern.sequences
    assert assigned_counts == counts


def test_plan_beats_best_fit_decreasing_on_worst_case_input():
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing([], counts, 1000))
        == 11_000
    )
    assert (
        sum(pattern.sequences for pattern in plan_sequences(counts, 1000, 100, 0.2))
        == 9000
    )


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(1)
    rows = assign_shuffled_ids(
        [
            *EDGE_CASE_TEXTS,
            "a" + " a" * 62,
            "a" + " a" * 63,
            random_text(rng, 20_000),
            *["same text"] * 40,
        ]
    )
    packed_df = pack_pieces(
        tokenize_pieces(
            documents(spark, [*rows, (None, "x")]), default_tokenizer_path(), 64
        ),
        64,
    )
    assert_gapless(packed_df.collect(), 64)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, ID_TYPE),
            [piece.offset for piece in sequence.pieces[1:]],
        )
        for piece, ids in zip(sequence.pieces, parts):
            pieces_by_doc[piece.doc_id][piece.piece] = ids.tolist()
    assert len(pieces_by_doc) == len(rows)
    for (doc_id, _), ids in zip(rows, token_ids([text or "" for _, text in rows])):
        ordered_pieces = [
            pieces_by_doc[doc_id][i] for i in range(math.ceil(len(ids) / 64))
        ]
        assert sum(ordered_pieces, []) == ids.tolist() and all(
            len(piece) == 64 for piece in ordered_pieces[1:]
        )


def test_handles_edge_case_pieces(spark):
    schema = "doc_id bigint, piece int, length bigint, offset string"
    pieces_df = documents(
        spark,
        [(1, 0, 5, "x"), (1, 0, 5, "x"), (None, None, 9, None), (2, 0, None, "x")],
        schema,
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert (
        len(packed_rows) == 3
        and assert_gapless(packed_rows, 10) == 2
        and {row.rank for row in packed_rows} == {"other"}
    )
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(pieces_df, 8)


def test_sample_packing_is_within_one_percent_of_lower_bound(spark, tables):
    docs = read_sample_rows(tables)
    rows = sequence_packing(spark, tables).collect()
    ids = dict(
        zip([doc["doc_id"] for doc in docs], token_ids([doc["text"] for doc in docs]))
    )
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    num_tokens = sum(map(len, ids.values()))
    assert (
        sum(row.length for row in rows) == num_tokens
        and assert_gapless(rows, 2048) <= 1.01 * num_tokens / 2048
    )
