"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carsift.llm.corpus import Batches, iter_text_blocks, to_text_bytes
from carsift.llm.workers import map_texts

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_WORDS_PER_STRING = 64
# Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
_WIDE_BLANK_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_VISIBLE = np.array(
    [lead > 0x20 and lead not in _WIDE_BLANK_LEADS for lead in range(256)]
)


def default_tokenizer_path() -> str:
    """Return the byte-level BPE file's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter. Returns one row per chunk: ``doc_id``, the chunk
    index ``piece``, its ``start`` and ``length`` in tokens, and its ``ids`` as little-endian
    32-bit integers. The ``tokenizers`` file only needs to exist on the driver.

    Null text is treated as empty and produces only ``end_id``. Rows without an id are dropped,
    and duplicate rows produce duplicate chunks.
    """
    # Broadcast so each worker loads the tokenizer once. Per-task instances would leak their caches in the worker.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(os.fspath(tokenizer_file))
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        to_text_bytes(docs),
        partial(_tokenize_batches, tokenizer, capacity, end_id),
        schema,
    )


class TextEncoder:
    """Encoder with a per-word cache that returns the same ids as ``tokenizer`` without truncation or padding.

    A byte-level tokenizer never merges whitespace with the preceding non-whitespace character, so each
    word can be encoded separately with its leading whitespace. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._by_words = self._splits_before_white_space()
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each UTF-8 text."""
        if not self._by_words:
            return [ids.tobytes() for ids in self._ask(texts)]
        texts = [data.decode(errors="replace").encode() for data in texts]
        utf8_bytes = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        separators = np.flatnonzero(_is_space_or_newline(utf8_bytes))
        is_boundary = np.zeros(len(utf8_bytes) + 1, dtype=bool)
        is_boundary[separators[_follows_non_whitespace(utf8_bytes, separators)]] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        packed_ids, id_offsets = _to_numpy_buffers(
            self._ids_of(_to_arrow_slices(utf8_bytes, word_offsets))
        )
        return _to_arrow_slices(
            packed_ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. The cache keeps the first words seen, as they tend to be the most frequent."""
        cached_words = self._words[:_REMEMBERED_WORDS]
        cached_ids = self._ids[:_REMEMBERED_WORDS]
        dict_encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[len(cached_words) :]
        utf8_bytes, offsets = _to_numpy_buffers(new_words)
        is_inner = _is_space_or_newline(
            utf8_bytes[offsets[:-1]]
        ) & _follows_non_whitespace(utf8_bytes, offsets[1:])
        outer_ids = pa.array(
            [
                ids.tobytes()
                for ids in self._ask(new_words.filter(~is_inner).to_pylist())
            ],
            pa.large_binary(),
        )
        new_ids = pa.concat_arrays(
            [outer_ids, self._inner_ids(new_words.filter(is_inner))]
        )
        indices = (
            np.where(
                is_inner, len(outer_ids) + np.cumsum(is_inner), np.cumsum(~is_inner)
            )
            - 1
        )
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [cached_ids, new_ids.take(indices)]
        )
        return self._ids.take(dict_encoded.indices[len(cached_words) :])

    def _inner_ids(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated strings, then split the ids by word using token byte lengths.

        Each word must start with a space or newline and end with a non-whitespace character.
        """
        utf8_bytes, offsets = _to_numpy_buffers(words)
        strings = _to_arrow_slices(
            utf8_bytes, np.append(offsets[::_WORDS_PER_STRING], offsets[-1])
        )
        ids = np.concatenate(self._ask(strings.to_pylist()))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets - offsets[0], side="right"
        )
        return _to_arrow_slices(ids, token_offsets * ID_TYPE.itemsize)

    def _ask(self, texts: list[bytes]) -> list[np.ndarray]:
        strings = [data.decode(errors="replace") for data in texts]
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            np.array(encoding.ids, ID_TYPE)
            for batch in batched(strings, 32)
            for encoding in encode(batch)
        ]

    def _splits_before_white_space(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        return (
            self._tokenizer.normalizer is None
            and settings.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and all(
                all("!" <= char <= "~" for char in token.content)
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )


def _is_space_or_newline(utf8_bytes: np.ndarray) -> np.ndarray:
    return (utf8_bytes == 0x20) | (utf8_bytes == 0x0A)


def _follows_non_whitespace(utf8_bytes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return whether the UTF-8 character before each byte offset is guaranteed not to be whitespace."""
    lead_offsets = places - 1
    for _ in range(3):
        lead_offsets -= utf8_bytes[lead_offsets] & 0xC0 == 0x80
    return _VISIBLE[utf8_bytes[lead_offsets]]


def _to_arrow_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive offsets as a zero-copy Arrow array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _to_numpy_buffers(slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = slices.buffers()
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[slices.offset :][: len(slices) + 1],
    )


def _tokenize_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = None
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    types = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
    for block in iter_text_blocks(batches):
        encoder = encoder or TextEncoder(tokenizer.value)
        chunks = []
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), encoder.encode(block["data"].to_pylist())
        ):
            ids += end_bytes
            boundaries = [0, *reversed(range(len(ids) // id_size, 0, -capacity))]
            for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
                chunks.append(
                    (
                        doc_id,
                        chunk_index,
                        start,
                        stop - start,
                        ids[start * id_size : stop * id_size],
                    )
                )
        yield pa.record_batch(list(zip(*chunks)), pa.schema(types))
