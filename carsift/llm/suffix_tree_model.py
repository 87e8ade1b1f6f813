"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is a sequence of preceding tokens. It is a candidate if it meets a fixed minimum count,
and is retained if its next-token distribution diverges from that of its suffix. Each distribution
is smoothed with its suffix's, down to the add-one-half unigram distribution at the root. A token is
scored in the longest retained context that precedes it.

Only the tree of hot contexts, whose size is bounded, is broadcast. Every other context belongs to a
branch: a hot context extended by one older token, plus all further extensions. The branches and the hot
contexts' next-token counts grow with the corpus, so they are stored in sharded tables. A branch stores
the score of every token observed in it, so most tokens are scored after one shuffle, to their branch or
to the counts. Only a token unseen in its branch backs off to the counts. The shuffles run in passes,
partitioned by the last word of the context, so only one pass's shuffle data is on disk at a time.
Tokens are identified by 63-bit hashes, as are the token sequences within a shard.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.llm.arrays import HASH_MULTIPLIERS, run_starts, hash_keys
from carsift.llm.corpus import Batches, iter_text_blocks, to_text_bytes
from carsift.llm.exchange import (
    FIRST_FIELD,
    PARCELS,
    Exchange,
    Records,
    reduce_chunks,
    plan_exchange,
    coalesce_blocks,
    build_payload_batch,
    read_shards,
)
from carsift.sources.folders import (
    materialize,
    materialized_briefly,
    short_lived_shuffles,
)

_ROOT = 0
# End-of-text token. In a context, it marks the start of the text.
_BOUNDARY = -1
# Record kinds stored in a shard: hot context counts (symbol, node, count), branch contexts
# (key, suffix, node, total, successors), and their next tokens (context, symbol, count if rare, score).
_COUNTS, _CONTEXTS, _FOLLOWERS = range(3)
_STORED_FIELDS = {_COUNTS: 3, _CONTEXTS: 5, _FOLLOWERS: 4}
# Token records start with (symbol, node) if routed to the counts, or (symbol, node, *older) if routed to a branch.
_TOKENS, _BRANCH_TOKENS = range(3, 5)
# Record kinds summed by their first field: document sums, node divergences, and frequent pair scores.
_SUMS, _GAINS, _COMMON = _ADDED_KINDS = range(5, 8)
# Sums use fixed-point arithmetic so that results do not depend on partitioning.
_SCORE_UNITS = 1 << 32
_DIVERGENCE_UNITS = 1 << 12
_FILTER_BITS = 250_000_000
_PASSES = 3
_EVERY_PASS = -1
_CACHED_BYTES = 1 << 19
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], dtype=np.uint64)
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

OutgoingRecords = Iterator[tuple[int, Records]]


@dataclass(frozen=True)
class ContextTree:
    """Tree of hot contexts and their ``totals``, with nodes numbered in level order from the root.

    The first entry of ``levels`` holds the hashes of the frequent tokens. Each later level holds
    pairs of a parent node and the first-level node of the preceding token. A token's
    symbol is its first-level node if it has one, otherwise its hash, which is negative.
    """

    levels: tuple[np.ndarray, ...] = ()
    totals: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))

    @cached_property
    def first_nodes(self) -> np.ndarray:
        """The first node of each level, followed by the total number of nodes."""
        return np.cumsum([1, *map(len, self.levels)])

    @cached_property
    def parents(self) -> np.ndarray:
        """Each node's suffix: its context without the oldest token."""
        return np.concatenate(
            [
                np.full(self.first_nodes[1], _ROOT),
                *(keys >> 32 for keys in self.levels[1:]),
            ]
        )

    @cached_property
    def depths(self) -> np.ndarray:
        """The number of tokens in each node's context."""
        return np.searchsorted(
            self.first_nodes, np.arange(len(self.totals)), side="right"
        )

    @cached_property
    def boundary(self) -> int:
        """The end-of-text symbol."""
        return int(self.symbols(np.array([_BOUNDARY]))[0])

    def nearest(self, eligible: np.ndarray) -> np.ndarray:
        """Return each node's longest eligible suffix, including itself, falling back to the root."""
        nodes = np.arange(len(self.totals))
        for _ in self.levels:
            nodes = np.where(eligible[nodes], nodes, self.parents[nodes])
        return nodes

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol."""
        rows = self._indexes[0].get_indexer(_mix_keys(tokens))
        return np.where(rows < 0, tokens, rows + 1)

    def locate(self, history: np.ndarray) -> np.ndarray:
        """Find the longest hot context for each column of preceding symbols, ordered most recent first."""
        nodes = np.maximum(history[0], _ROOT)
        idx = np.flatnonzero(nodes != _ROOT)
        for level in range(1, len(self.levels)):
            rows = self._indexes[level].get_indexer(
                _pair_keys(nodes[idx], history[level][idx])
            )
            matched = np.flatnonzero(rows >= 0)
            idx = idx[matched]
            nodes[idx] = rows[matched] + self.first_nodes[level]
        return nodes

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(_mix_keys(keys)) for keys in self.levels]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for ``tree``. ``weights`` holds the pseudocount of each node's suffix distribution."""

    tree: ContextTree
    vocabulary: int
    weights: np.ndarray

    def base(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return unigram probabilities for the given symbol ``counts``, holding out ``left_out`` occurrences."""
        weight = self.weights[_ROOT]
        prior = 1 / (self.vocabulary + 1)
        return _smoothed_probabilities(
            counts, self.tree.totals[_ROOT], weight, prior, left_out
        )

    def probabilities(
        self,
        get_counts: Callable,
        symbols: np.ndarray,
        nodes: np.ndarray,
        base: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return each symbol's probability in its context. ``base`` must be computed with the same ``left_out``."""
        probs = base.copy()
        idx = np.flatnonzero(nodes != _ROOT)
        if len(idx):
            symbols, nodes = symbols[idx], nodes[idx]
            prior = self.probabilities(
                get_counts, symbols, self.tree.parents[nodes], base[idx], left_out
            )
            counts = get_counts(symbols, nodes)
            probs[idx] = _smoothed_probabilities(
                counts, self.tree.totals[nodes], self.weights[nodes], prior, left_out
            )
        return probs


class ShardCounts:
    """Lookup of next-symbol counts for hot contexts, backed by ``tree`` and one shard's ``records``."""

    def __init__(self, tree: ContextTree, records: Records):
        self._totals = tree.totals
        self._counts = np.append(records[2], 0)
        self._index = pd.Index(_pair_keys(records[1], records[0]))

    def stored(self, symbols: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the counts stored in the shard, which exclude frequent symbols at the root."""
        return self._counts[self._index.get_indexer(_pair_keys(nodes, symbols))]

    def overall(self, symbols: np.ndarray) -> np.ndarray:
        """Return the unigram count of each symbol."""
        counts = self._totals[np.maximum(symbols, 0)]
        rare_idx = np.flatnonzero(symbols < 0)
        counts[rare_idx] = self.stored(symbols[rare_idx], _ROOT)
        return counts


@dataclass(frozen=True)
class BranchFilter:
    """Single-hash Bloom filter of branch keys to cut shuffle volume. No false negatives; matches all when saturated."""

    size: int
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_tokens: int) -> "BranchFilter":
        """Build a filter from the ``key`` column of ``keys``, sized for a corpus of ``n_tokens`` tokens."""
        size = min(n_tokens, _FILTER_BITS) | 1
        positions = keys.selectExpr(f"pmod(key, {size}) AS place")
        bits = positions.selectExpr(
            "place DIV 64 AS slot", "shiftleft(1L, INT(place % 64)) AS bit"
        )
        slot_masks = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
        words = np.zeros(size // 64 + 1, dtype=np.int64)
        words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(size, words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each key."""
        # numpy divides by a constant much faster than it computes the modulo.
        bits = keys - keys // self.size * self.size
        return (self.words[bits >> 6] >> (bits & 63) & 1).astype(bool)


@dataclass(frozen=True)
class Branches:
    """The retained contexts that are not hot. ``contexts`` is their count.

    ``tables`` holds one table per pass, with a record for each context and each symbol observed after it.
    """

    tables: tuple[DataFrame, ...]
    keys: BranchFilter
    contexts: int
    max_depth: int
    diversity: float


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. ``counts`` (one table per pass) and ``branches`` are valid until the Spark application ends.

    ``states`` maps each hot context to its longest retained suffix. ``common`` holds the
    scores of frequent (context, symbol) pairs, which would cause data skew if they were shuffled.
    """

    smoothing: Smoothing
    states: np.ndarray
    common: Records
    counts: tuple[DataFrame, ...]
    exchange: Exchange
    branches: Branches

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training texts."""
        return int(self.smoothing.tree.totals[_ROOT])

    @property
    def retained_contexts(self) -> int:
        """The number of contexts used for scoring, excluding the empty context."""
        return len(np.unique(self.states)) - 1 + self.branches.contexts


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    hot_share: float = 1e-6,
    min_divergence: float = 0.01,
    diversity: float = 4.0,
) -> SuffixTreeModel:
    """Train a model on all tokens in ``docs``.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times,
    regardless of corpus size. It is retained, with its suffixes, if its Kullback-Leibler divergence from its
    suffix is at least ``min_divergence`` nats. The estimate is leave-one-out to avoid overfitting sparse
    counts. The suffix gets a pseudocount of ``diversity`` per distinct next token (Witten-Bell).

    A candidate is hot if it precedes at least a ``hot_share`` fraction of all tokens, so a level has at most
    ``1 / hot_share`` hot contexts. This only determines where a context is stored; scores match up to rounding.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    Null texts are treated as empty. Rows with a null id are dropped, and duplicate rows are counted each time.
    """
    if max_depth < 1:
        raise ValueError("Contexts must have at least one token.")
    spark = docs.sparkSession
    texts = to_text_bytes(docs)
    with short_lived_shuffles(spark), ExitStack() as stack:
        n_tokens = int(_totals(texts, _count_tokens, 1)[1].sum())
        hot_threshold = max(min_count, math.ceil(hot_share * n_tokens))
        tree, levels = ContextTree(totals=np.array([n_tokens])), []
        for depth in range(max_depth):
            context_counts = _aggregate_counts(
                texts, partial(_count_longer_contexts, tree), n_tokens // 4, min_count
            )
            levels.append(
                stack.enter_context(
                    materialized_briefly(context_counts, "candidate-contexts")
                )
            )
            keys, totals = _collect_totals(
                levels[-1].where(F.col("total") >= hot_threshold)
            )
            # Assign small node ids to frequent contexts so that they compress well.
            order = np.argsort(-totals, kind="stable")
            tree = ContextTree(
                (*tree.levels, keys[order]), np.append(tree.totals, totals[order])
            )
            if not depth:
                # Encode the texts as symbols once so that later stages do not tokenize and hash them again.
                encoded = texts.mapInArrow(
                    partial(_encode, tree, with_ids=False), PARCELS
                )
                texts = stack.enter_context(materialized_briefly(encoded, "symbols"))
            if not len(keys):
                break
        candidate_filter = BranchFilter.of(reduce(DataFrame.union, levels), n_tokens)

        n_nodes = len(tree.totals)
        last_words = tree.nearest(np.arange(n_nodes) < tree.first_nodes[1])
        key_funcs = dict.fromkeys(
            (_COUNTS, _TOKENS), partial(_count_partition_key, last_words)
        ) | {_BRANCH_TOKENS: _branch_partition_key}
        exchange = plan_exchange(
            spark,
            n_tokens // 4,
            tuple(key_funcs.get(kind, FIRST_FIELD) for kind in range(_COMMON + 1)),
        )
        shuffled = exchange.deliver(
            texts.mapInArrow(partial(_send_counts, tree, exchange), PARCELS)
        )
        store = partial(
            _store_counts, tree, np.append(_EVERY_PASS, _assign_passes(last_words[1:]))
        )
        stored = materialize(
            shuffled.mapInArrow(store, f"{PARCELS}, part bigint"), "next-token-counts"
        )
        counts = tuple(
            stored.where(stored.part.isin(_EVERY_PASS, part)).drop("part")
            for part in range(_PASSES)
        )

        n_successors = np.bincount(
            *_totals(stored.drop("part"), _count_successors, n_nodes), minlength=n_nodes
        )
        vocab_size = int(n_successors[_ROOT]) + len(tree.levels[0])
        smoothing = Smoothing(
            tree,
            vocab_size,
            np.append((vocab_size + 1) / 2, diversity * n_successors[1:]),
        )

        send = _broadcast_partial(
            spark, _send_branch_tokens, tree, max_depth, candidate_filter, exchange
        )
        look_up = _broadcast_partial(
            spark, _look_up_counts, smoothing, max_depth, hot_threshold
        )
        prune = _broadcast_partial(
            spark, _prune_branches, smoothing, min_count, min_divergence, diversity
        )
        tables = []
        for part in range(_PASSES):
            shuffled = exchange.deliver(
                texts.mapInArrow(partial(send, part), PARCELS), resident=counts[part]
            )
            shuffled = exchange.deliver(_map_to_payloads(shuffled, look_up, exchange))
            tables.append(
                materialize(shuffled.mapInArrow(prune, PARCELS), "context-branches")
            )
        branch_df = reduce(DataFrame.union, tables)
        contexts, gains, common = (
            branch_df.where(F.col("kind") == kind)
            for kind in (_CONTEXTS, _GAINS, _COMMON)
        )
        branch_nodes, branch_sizes = _totals(contexts, _count_branch_contexts, n_nodes)
        retained_filter = BranchFilter.of(
            contexts.mapInArrow(_stored_branch_keys, "key bigint"), n_tokens
        )
        branches = Branches(
            tuple(tables),
            retained_filter,
            int(branch_sizes.sum()),
            max_depth,
            diversity,
        )

        gains, common = (
            _collect_totals(_reduce_totals(sums, "key", "total"))
            for sums in (gains, common)
        )
        retained = (
            np.bincount(*gains, minlength=n_nodes)
            >= min_divergence * _DIVERGENCE_UNITS * tree.totals
        )
        retained[branch_nodes] = True
        for _ in tree.levels:
            retained[tree.parents[retained]] = True
    return SuffixTreeModel(
        smoothing, tree.nearest(retained), common, counts, exchange, branches
    )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training), and two log10 text probabilities per ``doc_id``.

    ``score`` uses the full model and ``base_score`` only its unigram root. A null text is treated as empty and
    has only the end-of-text token. Rows with a null id are dropped; rows with the same id are summed.
    """
    spark = docs.sparkSession
    texts = to_text_bytes(docs)
    branches = model.branches
    exchange = model.exchange
    doc_exchange = plan_exchange(spark, texts.count(), exchange.keys)
    score_or_forward = _broadcast_partial(
        spark,
        _score_or_forward,
        model.smoothing,
        model.states,
        model.common,
        branches.max_depth,
        branches.keys,
    )
    score_forwarded = _broadcast_partial(
        spark, _score_forwarded_tokens, model.smoothing, branches.diversity
    )
    pass_scores = []
    encoded = texts.mapInArrow(
        partial(_encode, model.smoothing.tree, with_ids=True), PARCELS
    )
    with short_lived_shuffles(spark), materialized_briefly(
        encoded, "symbols"
    ) as symbols:
        for part, (counts, branch_df) in enumerate(zip(model.counts, branches.tables)):
            lookup_df = counts.union(
                branch_df.where(F.col("kind").isin(_CONTEXTS, _FOLLOWERS))
            )
            forwarded = exchange.deliver(
                _map_to_payloads(symbols, partial(score_or_forward, part), exchange),
                lookup_df,
            )
            backed_off = exchange.deliver(
                _map_to_payloads(forwarded, score_forwarded, exchange), resident=counts
            )
            scored = doc_exchange.deliver(
                _map_to_payloads(backed_off, score_forwarded, doc_exchange)
            )
            pass_scores.append(
                materialize(
                    _reduce_totals(scored, "doc_id", *_SUM_COLUMNS), "partial-scores"
                )
            )
    sums = (
        reduce(DataFrame.union, pass_scores)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return sums.withColumns(
        {name: sums[name] / _SCORE_UNITS for name in ("base_score", "score")}
    )


def _find_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a buffer of the space-prefixed texts, padded with eight spaces, and its word start and end offsets."""
    data = b" ".join([b"", *texts, b" " * 7])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return data, boundaries[::2] + 1, boundaries[1::2] + 1


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each full word to a negative integer. Vectorized, eight bytes at a time, for words of up to 24 bytes."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    seeds = lengths.view(np.uint64) * np.uint64(HASH_MULTIPLIERS[1])
    hashes = hash_keys(
        seeds ^ (windows[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
    )
    idx = np.flatnonzero(lengths > 8)
    hashes[idx] = hash_keys(hashes[idx] ^ windows[ends[idx] - 8])
    idx = idx[lengths[idx] > 16]
    hashes[idx] = hash_keys(hashes[idx] ^ windows[starts[idx] + 8])
    idx = idx[lengths[idx] > 24]
    long_words = (
        data[start:end] for start, end in zip(starts[idx].tolist(), ends[idx].tolist())
    )
    hashes[idx] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def _tokenize(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the token hashes, document ids, and per-document token counts for each block."""
    for block in iter_text_blocks(batches, _CACHED_BYTES):
        texts = [data.lower() for data in block["data"].to_pylist()]
        data, starts, ends = _find_words(texts)
        doc_ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
        tokens = np.insert(_hash_words(data, starts, ends), doc_ends, _BOUNDARY)
        doc_lengths = np.diff(doc_ends, prepend=0) + 1
        yield tokens, block["doc_id"].to_numpy(), doc_lengths


def _encode(
    tree: ContextTree, batches: Batches, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Encode each block of whole texts as a payload of symbols. Each has its own shard id, so it is read separately."""
    for block_id, (tokens, ids, doc_lengths) in enumerate(_tokenize(batches)):
        doc_ids = [np.repeat(ids, doc_lengths)] if with_ids else []
        yield build_payload_batch(
            [block_id], _TOKENS, [np.stack([tree.symbols(tokens), *doc_ids])]
        )


def _assign_passes(symbols: np.ndarray) -> np.ndarray:
    """Return the pass that processes the contexts ending in each symbol."""
    return (_mix_keys(symbols) >> 48 & 0xFFFF) * _PASSES >> 16


def _positions_in_pass(part: int, symbols: np.ndarray) -> np.ndarray:
    """Return a pass's token positions. The preceding symbol determines the pass, so a branch never spans passes."""
    return np.flatnonzero(np.roll(_assign_passes(symbols) == part, 1))


def _histories(
    tree: ContextTree,
    depth: int,
    symbols: np.ndarray,
    idx: np.ndarray | slice = np.s_[:],
) -> np.ndarray:
    """Return a column of ``depth`` preceding symbols per position, most recent first, zero-padded at the text start."""
    padded = np.append(np.full(depth, tree.boundary), symbols)
    history = np.stack([padded[depth - lag : -lag][idx] for lag in range(1, depth + 1)])
    for later, earlier in pairwise(history):
        earlier[(later == tree.boundary) | (later == 0)] = 0
    return history


def _count_tokens(batches: Batches) -> Iterator[Records]:
    blocks = iter_text_blocks(batches, _CACHED_BYTES)
    yield np.array(
        [
            [_ROOT],
            [
                sum(
                    len(_find_words(block["data"].to_pylist())[1]) + len(block)
                    for block in blocks
                )
            ],
        ]
    )


def _count_longer_contexts(tree: ContextTree, batches: Batches) -> Iterator[Records]:
    """Count the contexts that extend the tree's deepest level by one token."""
    depth = len(tree.levels)

    def extend_contexts(history: np.ndarray) -> np.ndarray:
        nodes = tree.locate(history)
        idx = np.flatnonzero(
            (nodes >= tree.first_nodes[depth - 1]) & (history[depth] != 0)
        )
        return _pack_pair(nodes[idx], history[depth][idx])

    if depth:
        blocks = (
            extend_contexts(_histories(tree, depth + 1, symbols))
            for [symbols] in _iter_records(batches)
        )
    else:
        blocks = (tokens for tokens, _, _ in _tokenize(batches))
    for _, keys in coalesce_blocks((_CONTEXTS, keys[None]) for keys in blocks):
        yield np.stack(np.unique(keys, return_counts=True))


def _count_partition_key(last_words: np.ndarray, records: Records) -> np.ndarray:
    """Co-locate a symbol's counts for a context and its suffixes, salting frequent symbols with the last word."""
    return np.where(
        records[0] > 0, _pack_pair(last_words[records[1]], records[0]), records[0]
    )


def _branch_partition_key(records: Records) -> np.ndarray:
    return _pack_pair(records[2], records[1])


def _send_counts(
    tree: ContextTree, exchange: Exchange, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def iter_blocks() -> OutgoingRecords:
        for [symbols] in _iter_records(batches):
            yield _COUNTS, np.stack(
                [symbols, tree.locate(_histories(tree, len(tree.levels), symbols))]
            )

    for kind, (symbols, nodes) in coalesce_blocks(iter_blocks()):
        rare_idx = np.flatnonzero(symbols < 0)
        rare_idx = rare_idx[_argsort_symbols(symbols[rare_idx])]
        keys, counts = np.unique(
            _pack_pair(symbols, nodes).compress((symbols > 0) & (nodes != _ROOT)),
            return_counts=True,
        )
        records = [symbols[rare_idx], nodes[rare_idx], np.ones_like(rare_idx)], [
            keys >> 32,
            keys & 0xFFFFFFFF,
            counts,
        ]
        yield exchange.send(np.hstack(records), kind)


def _store_counts(
    tree: ContextTree, passes: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Roll up counts from each token's longest context to all of its suffixes, and partition them by pass."""
    for (shard, _), chunks in read_shards(batches):
        rollups = [reduce_chunks(chunks, _merge_counts)]
        for _ in tree.levels:
            symbols, nodes, counts = rollups[-1].compress(
                rollups[-1][1] != _ROOT, axis=1
            )
            rollups.append(
                _merge_counts(np.stack([symbols, tree.parents[nodes], counts]))
            )
        records, parts = _merge_counts(np.hstack(rollups)), [
            _EVERY_PASS,
            *range(_PASSES),
        ]
        record_passes = passes[records[1]]
        partitions = (records.compress(record_passes == part, axis=1) for part in parts)
        yield build_payload_batch(
            [shard] * len(parts), _COUNTS, partitions
        ).append_column("part", pa.array(parts))


def _merge_counts(records: Records) -> Records:
    """Sum counts by (symbol, node), dropping frequent symbols at the root because the tree holds their counts."""
    symbols, nodes, counts = records
    idx = np.flatnonzero((symbols < 0) | (nodes != _ROOT))
    keys = (np.where(symbols > 0, symbols << 32, symbols) + nodes)[idx]
    order = np.argsort(keys)
    idx, starts = idx[order], run_starts(keys[order])
    return np.vstack(
        [records[:2].take(idx[starts], axis=1), _run_sums(counts[idx], starts)]
    )


def _iter_records(batches: Batches) -> Iterator[Records]:
    return (records for _, chunks in read_shards(batches) for records in chunks)


def _iter_shard_requests(
    batches: Batches,
) -> Iterator[tuple[dict[int, Records], int, Iterator[Records]]]:
    """Yield (stored, kind, chunks) per shard and kind, with the shard's stored records of that and earlier kinds."""
    for _, shard_groups in groupby(read_shards(batches), lambda group: group[0][0]):
        stored = {
            kind: np.empty((n_fields, 0), dtype=np.int64)
            for kind, n_fields in _STORED_FIELDS.items()
        }
        for (_, kind), chunks in shard_groups:
            if kind in stored:
                stored[kind] = np.hstack(list(chunks))
            yield stored, kind, chunks


def _count_successors(batches: Batches) -> Iterator[Records]:
    return (
        np.stack(np.unique(records[1], return_counts=True))
        for records in _iter_records(batches)
    )


def _find_branch_tokens(
    tree: ContextTree,
    wanted: BranchFilter,
    nodes: np.ndarray,
    history: np.ndarray,
    eligible: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of ``eligible`` tokens that match the filter, and their zero-padded histories beyond the node."""
    depths, n_tokens = tree.depths[nodes], len(nodes)
    starts = depths * n_tokens + np.arange(n_tokens)
    older = history.take(starts, mode="clip")
    idx = np.flatnonzero(
        (depths < len(history))
        & (older != 0)
        & eligible
        & wanted.passes(_pack_pair(nodes, older))
    )
    offsets = starts[idx] + np.arange(len(history))[:, None] * n_tokens
    return idx, history.take(offsets, mode="clip") * (offsets < history.size)


def _send_branch_tokens(
    tree: ContextTree,
    max_depth: int,
    wanted: BranchFilter,
    exchange: Exchange,
    part: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    def iter_blocks() -> OutgoingRecords:
        for [block] in _iter_records(batches):
            positions = _positions_in_pass(part, block)
            symbols = block[positions]
            history = _histories(tree, max_depth, block, positions)
            nodes = tree.locate(history)
            idx, older = _find_branch_tokens(tree, wanted, nodes, history)
            # A context is a candidate only if all of its n-grams are, so the remaining history need not be shuffled.
            for later, earlier in pairwise(older):
                rows = np.flatnonzero((earlier != 0) & ((later >= 0) | (earlier < 0)))
                earlier[rows] *= (later[rows] != 0) & wanted.passes(
                    _pack_pair(later[rows].clip(min=0), earlier[rows])
                )
            yield _TOKENS, np.vstack([symbols[idx], nodes[idx], older])

    for kind, records in coalesce_blocks(iter_blocks()):
        yield exchange.send(records.take(_argsort_symbols(records[0]), axis=1), kind)


def _look_up_counts(
    smoothing: Smoothing, max_depth: int, hot: int, batches: Batches
) -> OutgoingRecords:
    """Evaluate the hot contexts, and forward tokens to their branches with their stored count at each depth."""
    tree, counts = smoothing.tree, None
    for stored, kind, chunks in _iter_shard_requests(batches):
        # A shard with no count records must still reset the lookup, so do that when its tokens are read.
        if kind == _COUNTS or not stored[_COUNTS].size:
            counts = ShardCounts(tree, stored[_COUNTS])
            yield from _evaluate_hot_contexts(smoothing, hot, counts, stored[_COUNTS])
        for records in chunks:
            symbols = records[0]
            nodes = records[1]
            idx = np.arange(records.shape[1])
            depth_counts = np.zeros((max_depth, len(idx)), dtype=np.int64)
            rare_idx = np.flatnonzero(symbols < 0)
            depth_counts[0, rare_idx] = counts.stored(symbols[rare_idx], _ROOT)
            while len(non_root := np.flatnonzero(nodes != _ROOT)):
                idx, nodes = idx[non_root], nodes[non_root]
                depth_counts[tree.depths[nodes], idx] = counts.stored(
                    symbols[idx], nodes
                )
                nodes = tree.parents[nodes]
            yield _BRANCH_TOKENS, np.vstack([records, depth_counts])


def _evaluate_hot_contexts(
    smoothing: Smoothing, hot: int, counts: ShardCounts, records: Records
) -> OutgoingRecords:
    """Yield a shard's contribution to each node's divergence, and the scores of its frequent pairs."""
    symbols, nodes, pair_counts = records.compress(records[1] != _ROOT, axis=1)
    tree = smoothing.tree
    unigram_counts = counts.overall(symbols)
    prior = smoothing.probabilities(
        counts.stored,
        symbols,
        tree.parents[nodes],
        smoothing.base(unigram_counts, 1),
        1,
    )
    probs = _smoothed_probabilities(
        pair_counts, tree.totals[nodes], smoothing.weights[nodes], prior, 1
    )
    yield _GAINS, np.stack([nodes, _fixed_point_gain(pair_counts, probs, prior)])
    idx = np.flatnonzero(pair_counts >= hot)
    probs = smoothing.probabilities(
        counts.stored, symbols[idx], nodes[idx], smoothing.base(unigram_counts[idx])
    )
    yield _COMMON, np.stack(
        [_pair_keys(nodes[idx], symbols[idx]), _fixed_point_log10(probs)]
    )


def _prune_branches(
    smoothing: Smoothing,
    min_count: int,
    min_divergence: float,
    diversity: float,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Yield the retained contexts and their next-token records. A branch is not hot, so it fits in one shard."""
    for (shard, kind), chunks in read_shards(batches):
        if kind in _ADDED_KINDS:
            yield build_payload_batch(
                [shard], kind, [reduce_chunks(chunks, _sum_by_key)]
            )
            continue
        contexts, divergences, followers = _grow_branches(
            smoothing, min_count, diversity, np.hstack(list(chunks))
        )
        suffixes = contexts[1]
        retained = divergences >= min_divergence * _DIVERGENCE_UNITS * contexts[3]
        idx = np.flatnonzero(retained)
        while len(idx := suffixes[idx].compress(suffixes[idx] >= 0)):
            retained[idx] = True
        new_ids = np.append(np.cumsum(retained), 0) - 1
        idx = np.flatnonzero(retained[followers[0]])
        contexts = contexts.compress(retained, axis=1)
        followers = followers.take(idx[_argsort_keys(followers[0, idx])], 1)
        contexts[1], followers[0] = new_ids[contexts[1]], new_ids[followers[0]]
        yield build_payload_batch([shard], _CONTEXTS, [contexts])
        yield build_payload_batch([shard], _FOLLOWERS, [followers])


def _grow_branches(
    smoothing: Smoothing, min_count: int, diversity: float, records: Records
) -> tuple[Records, np.ndarray, Records]:
    """Return the candidate contexts for a shard's tokens, their divergences, and their next-token records.

    Contexts are numbered sequentially, level by level. The suffix field is -1 if the suffix is a hot context.
    """
    tree, (symbols, nodes), (history, hot_counts) = (
        smoothing.tree,
        records[:2],
        np.split(records[2:], 2),
    )

    def compute_hot_probs(rows: np.ndarray) -> list[np.ndarray]:
        unigram_counts = np.where(
            symbols > 0, tree.totals[np.maximum(symbols, 0)], hot_counts[0]
        )[rows]
        get_probs = partial(
            smoothing.probabilities,
            lambda idx, node_ids: hot_counts[tree.depths[node_ids], idx],
            rows,
            nodes[rows],
        )
        return [
            get_probs(smoothing.base(unigram_counts, left_out), left_out)
            for left_out in (0, 1)
        ]

    rows, keys, levels, id_offset = np.arange(len(nodes)), nodes, [], 0
    # Previous level's state: each token's context id and pair id, and the pairs' full and leave-one-out probabilities.
    suffixes, suffix_pairs, probs = np.full_like(nodes, -1), np.zeros_like(nodes), ()
    for level, older in enumerate(history):
        idx = np.flatnonzero(older[rows] != 0)
        rows = rows[idx]
        keys = _extend_context_keys(level, keys[idx], older[rows])
        contexts, unique_keys = pd.factorize(_mix_keys(keys), size_hint=len(keys) // 4)
        is_frequent = np.bincount(contexts, minlength=len(unique_keys)) >= min_count
        idx = np.flatnonzero(is_frequent[contexts])
        rows, keys, contexts = (
            rows[idx],
            keys[idx],
            (np.cumsum(is_frequent) - 1)[contexts[idx]],
        )

        pairs, _ = pd.factorize(_pair_keys(contexts, symbols[rows]))
        context_idx = _group_representatives(contexts)
        pair_idx = _group_representatives(pairs)
        pair_contexts, pair_rows, counts = (
            contexts[pair_idx],
            rows[pair_idx],
            np.bincount(pairs),
        )
        totals = np.bincount(contexts)
        n_successors = np.bincount(pair_contexts)
        smooth = partial(
            _smoothed_probabilities,
            counts,
            totals[pair_contexts],
            diversity * n_successors[pair_contexts],
        )
        priors = (
            [prev_probs[suffix_pairs[pair_rows]] for prev_probs in probs]
            if level
            else compute_hot_probs(pair_rows)
        )
        probs = [smooth(prior, left_out) for left_out, prior in enumerate(priors)]

        idx = rows[context_idx]
        context_records = np.stack(
            [keys[context_idx], suffixes[idx], nodes[idx], totals, n_successors]
        )
        followers = np.stack(
            [
                pair_contexts + id_offset,
                symbols[pair_rows],
                hot_counts[0][pair_rows],
                _fixed_point_log10(probs[0]),
            ]
        )
        levels.append(
            (
                context_records,
                np.bincount(
                    pair_contexts, _fixed_point_gain(counts, probs[1], priors[1])
                ),
                followers,
            )
        )
        suffixes[rows], suffix_pairs[rows] = contexts + id_offset, pairs
        id_offset += len(totals)
    return tuple(map(np.hstack, zip(*levels)))


def _count_branch_contexts(batches: Batches) -> Iterator[Records]:
    return (
        np.stack(np.unique(records[2], return_counts=True))
        for records in _iter_records(batches)
    )


def _stored_branch_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"key": records[0]}) for records in _iter_records(batches))


def _score_or_forward(
    smoothing: Smoothing,
    states: np.ndarray,
    common: Records,
    max_depth: int,
    wanted: BranchFilter,
    part: int,
    batches: Batches,
) -> OutgoingRecords:
    """Score a pass's tokens locally from the tree and ``common`` where possible, and forward the rest.

    Frequent symbols get their base score here; rare symbols get it in the shard that finalizes their score.
    """
    tree = smoothing.tree
    common_index = pd.Index(common[0])
    common_scores = np.append(common[1], 0)
    root_scores = np.append(
        0, _fixed_point_log10(smoothing.base(tree.totals[1 : tree.first_nodes[1]]))
    )
    for block, ids in _iter_records(batches):
        positions = _positions_in_pass(part, block)
        symbols = block[positions]
        history = _histories(tree, max_depth, block, positions)
        doc_ids = ids[positions]
        longest_match = tree.locate(history)
        nodes = states[longest_match]
        # A pruned node has no retained branches, so any filter match for it is a false positive.
        branch_idx, older = _find_branch_tokens(
            tree, wanted, longest_match, history, nodes == longest_match
        )
        _truncate_histories(wanted, nodes[branch_idx], older)
        yield _BRANCH_TOKENS, np.vstack(
            [symbols[branch_idx], nodes[branch_idx], older, doc_ids[branch_idx]]
        )

        in_hot_tree = np.ones(len(nodes), dtype=bool)
        base_scores = root_scores[np.maximum(symbols, 0)]
        in_hot_tree[branch_idx] = False
        is_scored = in_hot_tree & (symbols > 0)
        scores = base_scores * is_scored
        idx = np.flatnonzero(is_scored & (nodes != _ROOT))
        rows = common_index.get_indexer(_pair_keys(nodes[idx], symbols[idx]))
        scores[idx], is_scored[idx] = common_scores[rows], rows >= 0
        idx = np.flatnonzero(in_hot_tree & ~is_scored)
        yield _TOKENS, np.stack([symbols[idx], nodes[idx], doc_ids[idx]])
        yield _SUMS, _sum_by_sorted_key(
            doc_ids, np.ones_like(doc_ids), symbols > 0, base_scores, scores
        )


def _truncate_histories(
    wanted: BranchFilter, nodes: np.ndarray, older: np.ndarray
) -> None:
    """Zero out ``older`` in place from the first context that fails the filter, to reduce shuffle volume."""
    keys = _pack_pair(nodes, older[0])
    may_match = np.ones(len(nodes), dtype=bool)
    for level in range(1, len(older)):
        idx = np.flatnonzero(may_match & (older[level] != 0))
        keys[idx] = extended_keys = _extend_context_keys(
            level, keys[idx], older[level][idx]
        )
        may_match[idx] = wanted.passes(extended_keys)
        older[level] *= may_match


def _score_forwarded_tokens(
    smoothing: Smoothing, diversity: float, batches: Batches
) -> OutgoingRecords:
    """Score the tokens forwarded to each shard using its stored records."""
    for stored, kind, chunks in _iter_shard_requests(batches):
        if kind == _TOKENS:
            counts = ShardCounts(smoothing.tree, stored[_COUNTS])
            for symbols, nodes, doc_ids in chunks:
                unigram_counts = counts.overall(symbols)
                probs = smoothing.probabilities(
                    counts.stored, symbols, nodes, smoothing.base(unigram_counts)
                )
                yield _SUMS, _document_sums(
                    smoothing,
                    doc_ids,
                    _fixed_point_log10(probs),
                    symbols < 0,
                    unigram_counts,
                )
        elif kind == _BRANCH_TOKENS:
            yield from _score_on_branches(
                smoothing, diversity, stored[_CONTEXTS], stored[_FOLLOWERS], chunks
            )
        else:
            yield from ((kind, sums) for sums in chunks)


def _score_on_branches(
    smoothing: Smoothing,
    diversity: float,
    contexts: Records,
    followers: Records,
    chunks: Iterator[Records],
) -> OutgoingRecords:
    """Score each token in the longest branch context it was observed in. Unseen tokens back off to the counts.

    An unseen symbol gets its suffix probability times the context's backoff weight, so log scores are additive.
    """
    context_index = pd.Index(_mix_keys(contexts[0]))
    follower_index = pd.Index(_pair_keys(*followers[:2]))
    suffixes = contexts[1]
    backoffs = _smoothed_probabilities(0, contexts[3], diversity * contexts[4], 1, 0)
    for symbols, nodes, *history, doc_ids in chunks:
        longest_match = np.full_like(nodes, -1)
        rows = np.arange(len(nodes))
        keys = nodes
        for level, older in enumerate(history):
            idx = np.flatnonzero(older[rows] != 0)
            rows = rows[idx]
            keys = _extend_context_keys(level, keys[idx], older[rows])
            matches = context_index.get_indexer(_mix_keys(keys))
            idx = np.flatnonzero(matches >= 0)
            rows, keys = rows[idx], keys[idx]
            longest_match[rows] = matches[idx]

        follower_rows, weights, rows = (
            np.full_like(nodes, -1),
            np.ones(len(nodes)),
            np.flatnonzero(longest_match >= 0),
        )
        while len(rows):
            follower_rows[rows] = matches = follower_index.get_indexer(
                _pair_keys(longest_match[rows], symbols[rows])
            )
            rows = rows.compress(matches < 0)
            weights[rows] *= backoffs[longest_match[rows]]
            longest_match[rows] = suffixes[longest_match[rows]]
            rows = rows.compress(longest_match[rows] >= 0)

        rare_counts, scores = (
            np.append(values, 0)[follower_rows] for values in followers[2:]
        )
        yield _SUMS, _document_sums(
            smoothing,
            doc_ids,
            scores + _fixed_point_log10(weights),
            rare_counts > 0,
            rare_counts,
        )
        idx = np.flatnonzero(follower_rows < 0)
        yield _TOKENS, np.stack([symbols[idx], nodes[idx], doc_ids[idx]])


def _document_sums(
    smoothing: Smoothing,
    doc_ids: np.ndarray,
    scores: np.ndarray,
    is_rare: np.ndarray,
    counts: np.ndarray,
) -> Records:
    """Aggregate token ``scores`` by document, computing the base scores of rare tokens from their ``counts``."""
    base_scores = np.zeros_like(doc_ids)
    idx = np.flatnonzero(is_rare)
    base_scores[idx] = _fixed_point_log10(smoothing.base(counts[idx]))
    return np.insert(
        _sum_by_sorted_key(doc_ids, is_rare & (counts > 0), base_scores, scores),
        1,
        0,
        axis=0,
    )


def _smoothed_probabilities(
    counts: np.ndarray,
    totals: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    left_out: int,
) -> np.ndarray:
    return (counts - left_out + weights * prior) / (totals - left_out + weights)


def _fixed_point_gain(
    counts: np.ndarray, probs: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return np.rint(counts * np.log(probs / prior) * _DIVERGENCE_UNITS).astype(np.int64)


def _fixed_point_log10(probs: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probs) * _SCORE_UNITS).astype(np.int64)


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high << 32) + low


def _mix_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a collision-free multiplicative hash that distributes keys evenly enough for a hash table."""
    return (keys.view(np.uint64) * np.uint64(HASH_MULTIPLIERS[0])).view(np.int64)


def _pair_keys(contexts: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    return _mix_keys(_pack_pair(contexts, symbols))


def _extend_context_keys(level: int, keys: np.ndarray, older: np.ndarray) -> np.ndarray:
    """Derive branch context keys from their suffixes' keys, which are node ids at level 0."""
    return hash_keys(keys).view(np.int64) + older if level else _pack_pair(keys, older)


def _group_representatives(group_ids: np.ndarray) -> np.ndarray:
    """Return the position of one row in each group. Group ids are zero-based."""
    positions = np.zeros(group_ids.max(initial=-1) + 1, dtype=np.int64)
    positions[group_ids] = np.arange(len(group_ids))
    return positions


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, using a faster packed (key, index) sort when both fit in an int64."""
    index_bits = len(keys).bit_length()
    if (
        max(int(keys.max(initial=0)), -int(keys.min(initial=0))).bit_length()
        + index_bits
        > 63
    ):
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return a sort order that compresses well: hashes by their upper 32 bits, then the frequent symbols."""
    return _argsort_keys(np.where(symbols < 0, symbols >> 32, symbols))


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the runs that begin at ``starts``. For short runs this is faster than ``np.add.reduceat``."""
    return np.diff(np.cumsum(values)[np.roll(starts, -1) - 1], prepend=0)


def _sum_by_sorted_key(keys: np.ndarray, *fields: np.ndarray) -> Records:
    """Sum ``fields`` over each run of equal keys, returning one record per run."""
    starts = run_starts(keys)
    return np.stack([keys[starts], *(_run_sums(values, starts) for values in fields)])


def _sum_by_key(records: Records) -> Records:
    """Group records by their first field and sum the other fields. The result is sorted by key."""
    return _sum_by_sorted_key(*records.take(_argsort_keys(records[0]), axis=1))


@dataclass(frozen=True)
class _PickledTask:
    """Unpickles as its ``task``, code included. A plain broadcast would need this package on the executors."""

    task: Callable

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.task),)


def _broadcast_partial(
    spark: SparkSession, task: Callable, *arguments: object
) -> Callable:
    """Like ``partial``, but broadcast so that large arguments are shipped and stored once across all jobs."""
    broadcast = spark.sparkContext.broadcast(_PickledTask(partial(task, *arguments)))
    return lambda *args: broadcast.value(*args)


def _map_to_payloads(
    df: DataFrame, task: Callable[[Batches], OutgoingRecords], exchange: Exchange
) -> DataFrame:
    """Apply ``task`` to ``df`` and serialize its output records of all kinds as shuffle payloads."""

    def build_payloads(batches: Batches) -> Iterator[pa.RecordBatch]:
        for kind, records in coalesce_blocks(task(batches)):
            yield exchange.send(
                _sum_by_key(records) if kind in _ADDED_KINDS else records, kind
            )

    return df.mapInArrow(build_payloads, PARCELS)


def _reduce_totals(
    shuffled: DataFrame, *columns: str, least: float = -math.inf
) -> DataFrame:
    """Sum shuffled records by their first field, returning the rows whose last column is >= ``least``."""

    def sum_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, chunks in read_shards(batches):
            sums = reduce_chunks(chunks, _sum_by_key)
            yield pa.record_batch(
                list(sums.compress(sums[-1] >= least, axis=1)), list(columns)
            )

    return shuffled.mapInArrow(
        sum_shards, ", ".join(f"{name} bigint" for name in columns)
    )


def _aggregate_counts(
    df: DataFrame, count: Callable, keys: int, least: float = -math.inf
) -> DataFrame:
    """Sum the (key, value) records that ``count`` emits for ``df`` by key, keeping totals >= ``least``."""
    exchange = plan_exchange(df.sparkSession, keys)
    payloads = df.mapInArrow(
        lambda batches: map(exchange.send, count(batches)), PARCELS
    )
    return _reduce_totals(exchange.deliver(payloads), "key", "total", least=least)


def _totals(df: DataFrame, count: Callable, keys: int) -> Records:
    return _collect_totals(_aggregate_counts(df, count, keys))


def _collect_totals(totals: DataFrame) -> Records:
    """Collect (``key``, ``total``) rows to the driver. For every caller, the hot tree's size bounds the row count."""
    return np.stack(
        [column.to_numpy() for column in totals.toArrow().sort_by("key").columns]
    )
