"""Helpers for loading corpus tables and preparing their texts for Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.llm.arrays import run_starts
from carsift.operators.joins import KeyBloomFilter
from carsift.session import BATCH_BYTES
from carsift.sources.tables import repartition_if_small, table_path

BLOCK_BYTES = BATCH_BYTES

Batches = Iterable[pa.RecordBatch]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``benchmark`` from a directory of input tables."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)


def held_out(num_folds: int) -> Column:
    """Return a predicate for the holdout fold, which must be excluded from training. Folds are assigned by id hash."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 1


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``, since results could not reference them."""
    return docs.filter("doc_id IS NOT NULL")


def to_text_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the UTF-8 encoded text as ``data``. Null ids are dropped; null texts become empty."""
    return drop_null_ids(docs).selectExpr(
        "BIGINT(doc_id) AS doc_id", "BINARY(coalesce(text, '')) AS data"
    )


def with_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the materialized ``findings`` on ``doc_id``, using a Bloom filter to shuffle only possible matches."""
    bloom_filter = KeyBloomFilter(findings.select("doc_id"))
    joined = bloom_filter.possible(texts, "doc_id").join(findings, "doc_id", "left")
    return joined.unionByName(
        bloom_filter.impossible(texts, "doc_id"), allowMissingColumns=True
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``data`` column in bytes."""
    return texts.agg(F.sum(F.length("data"))).first()[0] or 0


def iter_text_blocks(
    batches: Batches, size: int = BLOCK_BYTES, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into blocks of whole rows with about ``size`` bytes of ``data``, to bound memory usage.

    Each row adds ``row_bytes`` of overhead. A row larger than ``size`` gets its own block.
    """
    for batch in batches:
        lengths = (
            pc.binary_length(batch["data"]).fill_null(0).to_numpy().astype(np.int64)
            + row_bytes
        )
        oversized_idx = np.where(lengths > size, np.arange(len(lengths)), -1)
        total_bytes = max(int(lengths.sum()), size)
        block_ids = (
            (np.cumsum(lengths) - lengths) * round(total_bytes / size) // total_bytes
        )
        for start, end in pairwise([*run_starts(block_ids, oversized_idx), len(batch)]):
            yield batch.slice(start, end - start)
