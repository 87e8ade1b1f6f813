"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text's profile is the sum (bundling)
of its n-gram vectors. A language's prototype is the profile of all its training texts, and each
document is assigned to the prototype with the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carsift.llm.corpus import Batches, iter_text_blocks
from carsift.llm.workers import map_texts, release_memory, use_small_batches

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, typical: boolean>"
_MAX_PROTOTYPE_BYTES = 256 << 20
_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_NGRAMS_PER_MATMUL = 1024
# A text is typical of a language if its n-grams are on average at least half as frequent there as the training n-grams.
_MIN_TYPICALITY_RATIO = 0.5
# With this few n-grams, all may be rare by chance. The tolerance shrinks like the standard error of the mean.
_SHORT_TEXT_NGRAMS = 9


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as profiles, ignoring case and collapsing each run of non-letters to one space."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def profiles(self, texts: list[bytes], group_ids: np.ndarray) -> np.ndarray:
        """Return one profile per zero-based group id, summed over its texts. Texts without letters are ignored."""
        return self.counted_profiles(texts, group_ids)[0]

    def counted_profiles(
        self, texts: list[bytes], group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``profiles`` and the number of n-grams in each."""
        alphabet, symbols, text_ids = self._spell(texts)
        num_windows = max(len(symbols) - self.gram + 1, 0)
        valid_starts = np.flatnonzero(
            text_ids[:num_windows] == text_ids[self.gram - 1 :]
        )
        shape = (len(alphabet),) * self.gram
        keys = np.ravel_multi_index(
            [symbols[pos : pos + num_windows] for pos in range(self.gram)], shape
        )
        codes, ngrams = pd.factorize(keys[valid_starts])
        profiles = np.zeros((group_ids.max() + 1, self.dimensions))
        ngram_groups = group_ids[text_ids[valid_starts]]
        rotated = self._rotated_letters(alphabet)
        for start in range(0, len(ngrams), _NGRAMS_PER_MATMUL):
            letter_ids = np.unravel_index(
                ngrams[start : start + _NGRAMS_PER_MATMUL], shape
            )
            # A set bit represents -1, so XOR is equivalent to multiplication.
            ngram_vectors = np.bitwise_xor.reduce(
                [vectors[letters] for vectors, letters in zip(rotated, letter_ids)]
            )
            bits = np.unpackbits(ngram_vectors, axis=1, count=self.dimensions).astype(
                np.float32
            )
            in_batch = (codes >= start) & (codes < start + len(bits))
            flat_indices = ngram_groups[in_batch] * len(bits) + (
                codes[in_batch] - start
            )
            counts = np.bincount(
                flat_indices, minlength=len(profiles) * len(bits)
            ).reshape(len(profiles), -1)
            profiles += counts.sum(axis=1, keepdims=True) - 2 * (
                counts.astype(np.float32) @ bits
            )
        return profiles, np.bincount(ngram_groups, minlength=len(profiles))

    def _spell(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the alphabet (space first), the texts encoded as alphabet indices, and each symbol's text index."""
        padded = [
            f" {unicodedata.normalize('NFC', data.decode(errors='replace')).lower()} "
            for data in texts
        ]
        padded = [text if any(map(str.isalpha, text)) else " " for text in padded]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        distinct_points = np.flatnonzero(np.bincount(code_points))
        letters = [
            point
            for point in distinct_points
            if unicodedata.category(chr(point))[0] in "LM"
        ]
        lookup = np.zeros(code_points.max() + 1, dtype=np.int32)
        lookup[letters] = np.arange(1, len(letters) + 1)
        symbols = lookup[code_points]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, padded))
        )
        keep_mask = np.append(
            True,
            (symbols[1:] > 0) | (symbols[:-1] > 0) | (text_ids[1:] != text_ids[:-1]),
        )
        return [" ", *map(chr, letters)], symbols[keep_mask], text_ids[keep_mask]

    def _rotated_letters(self, alphabet: list[str]) -> list[np.ndarray]:
        """Return the bit-packed letter vectors, rotated for each n-gram position."""
        num_bytes = -(-self.dimensions // 8)
        digests = b"".join(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(num_bytes)
            for letter in alphabet
        )
        bits = np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(-1, num_bytes),
            axis=1,
            count=self.dimensions,
        )
        return [
            np.packbits(np.roll(bits, self.gram - 1 - pos, axis=1), axis=1)
            for pos in range(self.gram)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` in sorted order, and their ``prototypes`` as unit-length rows.

    ``gram_weights`` holds, per language, the mean dot product of its training n-gram vectors with its prototype.
    """

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    gram_weights: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between profiles that share no n-gram."""
        return 3 / self.encoder.dimensions**0.5


def train_language_model(
    labelled: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Train one prototype per ``lang`` from the full ``text`` of its rows.

    Rows with a null language, a null text or no letters are ignored. Duplicate rows count each time.
    Only one vector per language is collected to the driver. Raises ``ValueError`` if ``lang`` has so
    many distinct values that these vectors would exceed 256 MB.
    """
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "STRING(lang)", "BINARY(text) AS data"
    )
    language_profiles = (
        map_texts(
            texts,
            partial(_sum_language_profiles, encoder),
            "lang string, profile array<double>",
        )
        .selectExpr("lang", "posexplode(profile) AS (place, value)")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS profile"))
        .where("exists(profile, value -> value <> 0)")
    )
    max_languages = _MAX_PROTOTYPE_BYTES // (8 * encoder.dimensions)
    collected = language_profiles.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(collected) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} values; it cannot name languages."
        )
    totals = (
        collected["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, encoder.dimensions + 1)
    )
    profiles = totals[:, :-1]
    ngram_counts = totals[:, -1]
    gram_weights = np.linalg.norm(profiles, axis=1) / ngram_counts
    return LanguageModel(
        encoder,
        tuple(collected["lang"].to_pylist()),
        _normalize_rows(profiles),
        gram_weights,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), replacing columns of those names.

    Only ``text`` is read, so every row gets a prediction regardless of its id. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Keep rows that score above chance for a learned language and are typical of it.

    A text is typical if its n-grams are at least about half as frequent in the language as those of the
    training texts. The threshold is lower for short texts. A few foreign words can therefore pass, as can
    a closely related language. If set, ``min_score`` replaces both checks with a cosine similarity threshold.

    If the model has no languages, only texts that are null or have no letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model)
    return docs.where(
        prediction["typical"] if min_score is None else prediction["score"] > min_score
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)
    names = pa.array([*model.languages, UNDETERMINED])
    gram_weights = np.append(model.gram_weights, 0)
    predict_block = partial(
        _predict_block,
        model.encoder,
        prototypes,
        names,
        gram_weights,
        model.chance_score,
    )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data in batches:
            blocks = iter_text_blocks(
                [pa.record_batch({"data": data})], _BLOCK_BYTES, _ROW_BYTES
            )
            yield pa.concat_arrays([predict_block(block) for block in blocks])
        release_memory()

    use_small_batches(docs.sparkSession)
    return F.arrow_udf(predict, _PREDICTION_TYPE)(F.expr("BINARY(coalesce(text, ''))"))


def _predict_block(
    encoder: ProfileEncoder,
    prototypes: Broadcast,
    names: pa.Array,
    weights: np.ndarray,
    chance: float,
    block: pa.RecordBatch,
) -> pa.Array:
    raw_profiles, ngram_counts = encoder.counted_profiles(
        block["data"].to_pylist(), np.arange(len(block))
    )
    profiles = _normalize_rows(raw_profiles)
    # The last column is "und": it ranks first for an empty profile and below every prototype otherwise.
    cosines = np.column_stack(
        [profiles @ prototypes.value.T, np.where(profiles.any(axis=1), -np.inf, np.inf)]
    )
    scores = cosines[:, :-1].max(axis=1, initial=0).clip(max=1).round(12)
    best = cosines.round(12).argmax(axis=1)
    thresholds = (
        _MIN_TYPICALITY_RATIO
        * weights[best]
        * (ngram_counts - np.sqrt(_SHORT_TEXT_NGRAMS * ngram_counts))
    )
    is_typical = (scores > chance) & (
        scores * np.linalg.norm(raw_profiles, axis=1) >= thresholds
    )
    return pa.StructArray.from_arrays(
        [names.take(best), scores, is_typical], ["lang_pred", "score", "typical"]
    )


def _sum_language_profiles(
    encoder: ProfileEncoder, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield one partial profile per block and language, with its n-gram count appended."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES, _ROW_BYTES):
        languages = block["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy().astype(np.int64)
        profiles = np.column_stack(
            encoder.counted_profiles(block["data"].to_pylist(), language_ids)
        )
        yield pa.record_batch(
            {"lang": languages.dictionary, "profile": pa.array(list(profiles))}
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
