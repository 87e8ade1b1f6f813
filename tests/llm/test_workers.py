"""Tests for the sizes of the text batches and blocks passed to tasks."""

import pyarrow as pa
import pytest

from carsift.llm.corpus import BLOCK_BYTES, iter_text_blocks
from carsift.llm.workers import BATCH_BYTES_SETTING, map_texts

TEXT_BYTES = 10_000


@pytest.mark.parametrize("own_limit", [None, 100_000])
def test_map_texts_processes_all_rows_in_bounded_batches(spark, own_limit):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_SETTING)
    if own_limit:
        spark.conf.set(BATCH_BYTES_SETTING, own_limit)
    texts_df = spark.range(0, 1000, 1, 1).selectExpr(
        f"BINARY(repeat('x', {TEXT_BYTES})) AS data"
    )
    batch_sizes = [
        batch.rows for batch in map_texts(texts_df, count_rows, "rows bigint").collect()
    ]
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert sum(batch_sizes) == 1000 and (max(batch_sizes) - 1) * TEXT_BYTES <= (
        own_limit or BLOCK_BYTES
    )


@pytest.mark.parametrize(
    "lengths, expected",
    [([], []), ([10] * 11, [11]), ([10] * 22, [11, 11]), ([1, 1, 500, 1], [2, 1, 1])],
)
def test_blocks_are_balanced_and_oversized_text_gets_own_block(lengths, expected):
    batch = pa.record_batch(
        {"data": pa.array([b"x" * length for length in lengths], pa.binary())}
    )
    assert [
        len(block) for block in iter_text_blocks([batch], size=100, row_bytes=0)
    ] == expected
