"""Test the array helpers and the shuffle of packed records."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carsift.llm.arrays import HASH_MULTIPLIERS, merge_spans, rolling_hashes
from carsift.llm.corpus import iter_text_blocks
from carsift.llm.exchange import (
    FIRST_FIELD,
    PARCELS,
    Exchange,
    plan_exchange,
    build_payload_batch,
    read_shards,
)
from tests.llm.corpora import find_true_runs

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS), max_size=20))
def test_payload_round_trips_records(rows):
    records = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    unpacked = [
        (address, np.hstack(list(chunks)))
        for address, chunks in read_shards([build_payload_batch([7], 1, [records])])
    ]
    assert [(address, chunk.tolist()) for address, chunk in unpacked] == [
        ((7, 1), records.tolist())
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 25))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    base = HASH_MULTIPLIERS[0]
    windows = [values[pos : pos + width] for pos in range(len(values) - width + 1)]
    expected = [
        sum(value * base**power for power, value in enumerate(reversed(w))) % 2**64
        for w in windows
    ]
    assert (
        rolling_hashes(np.array(values, dtype=np.uint64), width, base).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_merge_spans_returns_interval_union(spans):
    merged = merge_spans(*np.array(spans, dtype=np.int64).reshape(-1, 2).T)
    assert list(zip(*merged)) == find_true_runs(
        [any(start <= pos < end for start, end in spans) for pos in range(30)]
    )


def test_text_blocks_preserve_rows_and_isolate_long_texts():
    texts = [b"a" * 10, None, b"b" * 500, b"", b"c" * 30, b"d" * 90]
    blocks = [
        block["data"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"data": texts})], 100, 1)
    ]
    assert sum(blocks, []) == texts and [b"b" * 500] in blocks


def test_multi_hop_shuffle_routes_each_key_to_one_shard(spark):
    exchange = Exchange(shards=52, tasks=4, keys=(FIRST_FIELD,), fan_out=4)

    def pack_records(batches):
        return (
            exchange.send(np.stack([batch["id"].to_numpy() % 300, batch["id"]]))
            for batch in batches
        )

    def unpack_records(batches):
        for (shard, _), chunks in read_shards(batches):
            keys, values = np.hstack(list(chunks))
            yield pa.record_batch(
                {"shard": np.full_like(keys, shard), "key": keys, "value": values}
            )

    shuffled_df = exchange.deliver(spark.range(3000).mapInArrow(pack_records, PARCELS))
    rows = shuffled_df.mapInArrow(
        unpack_records, "shard bigint, key bigint, value bigint"
    ).collect()
    assert sorted(row.value for row in rows) == list(range(3000))
    assert (
        len({(row.shard, row.key) for row in rows}) == 300
        and len({row.shard for row in rows}) > 45
    )


def test_sparse_hashes_do_not_widen_small_integer_encoding():
    rng = np.random.default_rng(0)
    records = rng.integers(0, 200, (1, 10_000))
    records[0, rng.choice(10_000, 1000, replace=False)] = rng.integers(
        -(2**63), 0, 1000
    )
    batch = build_payload_batch([0], 0, [records])
    assert [next(chunks).tolist() for _, chunks in read_shards([batch])] == [
        records.tolist()
    ]
    assert len(batch["parcel"][0].as_py()) < 10_000 + 8 * 1000 + 100


@settings(deadline=None)
@given(
    st.lists(
        LONGS | st.integers(-2, 300) | st.integers(2**32 - 3, 2**32 + 1), max_size=40
    )
)
def test_payload_round_trips_sorted_and_unsorted_values_of_any_width(values):
    records = np.array(
        [values, sorted(values), sorted(values, reverse=True)], dtype=np.int64
    )
    assert [
        next(chunks).tolist()
        for _, chunks in read_shards([build_payload_batch([0], 0, [records])])
    ] == [records.tolist()]


def test_payload_count_scales_with_records_not_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    records = np.arange(10_000)[None]
    assert (
        len(plan_exchange(session, 10_000).send(records))
        == spark.sparkContext.defaultParallelism
    )
    assert plan_exchange(session, 10**9).tasks == 200


def test_hashes_in_sparse_column_are_stored_once():
    rng = np.random.default_rng(0)
    records = np.zeros((1, 10_000), dtype=np.int64)
    records[0, ::20] = rng.integers(-(2**63), 0, 500)
    batch = build_payload_batch([0], 0, [records])
    assert [next(chunks).tolist() for _, chunks in read_shards([batch])] == [
        records.tolist()
    ]
    mask_batch = build_payload_batch([0], 0, [np.abs(np.sign(records))])
    assert (
        len(batch["parcel"][0].as_py()) - len(mask_batch["parcel"][0].as_py())
        < 8 * 500 + 100
    )
