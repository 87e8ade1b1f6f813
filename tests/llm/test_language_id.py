"""Test hyperdimensional language profiles and their accuracy on held-out documents."""

import hashlib
import zlib

import numpy as np

from carsift.llm.language_id import (
    ProfileEncoder,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from carsift.llm.queries import language_id
from tests.llm.corpora import documents, read_sample_rows

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog and then the other dogs", "en"),
    (2, "съешь же ещё этих мягких французских булок да выпей же чаю", "ru"),
    (3, None, "de"),
    (4, "12345", "fr"),
    (5, "unlabelled words", None),
]


def test_profile_is_sum_of_trigram_hypervectors():
    def encode_letter(letter):
        return 1 - 2 * np.unpackbits(
            bytearray(hashlib.shake_128(f"0:{letter}".encode()).digest(8))
        ).astype(int)

    letters = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x4F00, 6000)))
    profiles = ProfileEncoder(dimensions=64).profiles(
        [b"Ab, 12 c!", letters.encode(), b"?"], np.arange(3)
    )
    for profile, text in zip(profiles, [" ab c ", f" {letters} ", " "]):
        trigrams = [
            np.roll(encode_letter(a), 2)
            * np.roll(encode_letter(b), 1)
            * encode_letter(c)
            for a, b, c in zip(text, text[1:], text[2:])
        ]
        assert (profile == sum(trigrams)).all()


def test_classifies_held_out_documents_accurately(spark, tables):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(tables)}
    rows = language_id(spark, tables).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_filter_drops_unseen_language_and_gibberish_but_keeps_short_texts(
    spark, tables
):
    rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in read_sample_rows(tables)
    ]
    training_rows = [row for row in rows if row[2] != "fr"]
    model = train_language_model(documents(spark, training_rows, SCHEMA))
    rng = np.random.default_rng(0)

    def get_retention_rate(texts):
        return filter_known_languages(
            documents(spark, list(enumerate(texts))), model
        ).count() / len(texts)

    assert get_retention_rate([text for _, text, lang in rows if lang == "fr"]) < 0.1
    # Synthetic gibberish generated from random letters.
    assert (
        get_retention_rate(
            [
                "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz    "), 2500))
                for _ in range(20)
            ]
        )
        == 0
    )
    assert get_retention_rate([text for _, text, _ in training_rows]) > 0.995
    assert (
        get_retention_rate([" ".join(text.split()[:8]) for _, text, _ in training_rows])
        > 0.98
    )


def test_handles_edge_case_texts(spark):
    model = train_language_model(
        documents(spark, TRAINING_ROWS + TRAINING_ROWS, SCHEMA)
    )
    expected = {
        None: "und",
        "": "und",
        "1 + 1 ́": "und",
        "THE DOG": "en",
        "же" + " ." * 10**6 + " the dogs": "en",
    }
    docs = documents(
        spark, [(None, text) for text in [*expected, "этих булок", "日本語"]] * 2
    )
    predictions = {row.text: row for row in identify_languages(docs, model).collect()}
    assert (
        model.languages == ("en", "ru") and predictions["этих булок"].lang_pred == "ru"
    )
    assert {text: predictions[text].lang_pred for text in expected} == expected
    assert (
        predictions[None].score == 0
        and predictions["日本語"].lang_pred in model.languages
    )
    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 6


def test_handles_ties_and_empty_model(spark):
    tied_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert {
        row.lang_pred
        for row in identify_languages(tied_df, train_language_model(tied_df)).collect()
    } == {"a"}
    predictions_df = identify_languages(tied_df, train_language_model(tied_df.limit(0)))
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("und", 0)
    }
    assert (
        filter_known_languages(
            documents(spark, TRAINING_ROWS, SCHEMA),
            train_language_model(tied_df.limit(0)),
        ).count()
        == 3
    )
