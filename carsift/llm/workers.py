"""Helpers that limit the memory overhead of Python workers outside the executor heap."""

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carsift.llm.corpus import Batches
from carsift.session import BATCH_BYTES_SETTING, use_small_batches

__all__ = ["BATCH_BYTES_SETTING", "map_texts", "release_memory", "use_small_batches"]


def map_texts(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over large rows in small batches, releasing memory when each task finishes."""

    def map_and_release(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    use_small_batches(texts.sparkSession)
    return texts.mapInArrow(map_and_release, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Call this in a task, or the reused worker holds it through later stages."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer allocate on the C heap, and glibc only trims the top of that heap automatically.
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
