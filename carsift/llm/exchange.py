"""Shuffle one small record per token without the overhead of one Spark row per token.

Records are the columns of an int64 matrix. Each map task hash-partitions a block of records into
shards and writes one row per shard, with a compressed payload in the ``parcel`` column. Spark
shuffles these rows, and each reduce task deserializes one shard at a time. The shard count scales
with the data, so shard size is bounded.
"""

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.llm.arrays import run_starts, hash_keys
from carsift.llm.corpus import Batches
from carsift.session import get_shuffle_partitions

PARCELS = "shard bigint, kind int, parcel binary"
SHARD_RECORDS = 600_000
FAN_OUT = 2048
FIRST_FIELD = itemgetter(0)

_LEAST_TASK_RECORDS = 75_000
# The payload header holds the field and record counts. Values that do not fit in four bytes are "wide".
_SHAPE, _SHAPE_BYTES = "<BI", 5
_WIDE = np.uint64(0xFFFFFFFF)

Records = np.ndarray
Key = Callable[[Records], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """A shuffle that hash-partitions records by key into ``shards``, distributed across ``tasks``.

    Several record kinds can share one shuffle. Kinds are numbered from 0, and each has its own key
    function in ``keys``. Within a shard, records arrive ordered by kind.

    A block is split into at most ``fan_out`` payloads, because tiny payloads compress poorly. With
    more shards than that, payloads are routed to shard ranges and split again at intermediate hops.
    """

    shards: int
    tasks: int
    keys: tuple[Key, ...]
    fan_out: int

    def send(self, records: Records, kind: int = 0, hop: int = 0) -> pa.RecordBatch:
        """Partition a block of records into payloads, preserving record order. Runs on executors."""
        hashes = hash_keys(self.keys[kind](records)) >> np.uint64(32)
        shards = hashes * np.uint64(self.shards) // np.uint64(self._spans()[hop] << 32)
        sort_keys = shards.astype(np.uint16)
        order = np.argsort(sort_keys, kind="stable")
        starts = run_starts(sort_keys[order])
        shard_records = np.split(records.take(order, axis=1), starts, axis=1)[1:]
        return build_payload_batch(shards[order[starts]].tolist(), kind, shard_records)

    def deliver(
        self, payloads: DataFrame, resident: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle payloads for ``read_shards``, along with ``resident`` payloads that a shard wrote for itself."""
        spans = self._spans()
        for hop in range(1, len(spans)):
            salt = F.spark_partition_id() % math.ceil(
                4 * self.tasks * spans[hop - 1] / self.shards
            )
            shuffled = (
                payloads.withColumn("lane", salt)
                .repartition(self.tasks, "shard", "lane")
                .drop("lane")
            )
            payloads = shuffled.sortWithinPartitions("shard", "kind").mapInArrow(
                partial(self._relay, hop), PARCELS
            )
        if resident is not None:
            payloads = payloads.union(resident)
        partitioned = payloads.repartitionById(
            self.tasks, (F.col("shard") % self.tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", "kind")

    def _spans(self) -> list[int]:
        num_hops = max(1, math.ceil(math.log(self.shards, self.fan_out)))
        hop_fan_out = math.ceil(self.shards ** (1 / num_hops))
        return [hop_fan_out**hop for hop in reversed(range(num_hops))]

    def _relay(self, hop: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        for (_, kind), chunks in read_shards(batches):
            for records in chunks:
                yield self.send(records, kind, hop)


def plan_exchange(
    spark: SparkSession, records: int, keys: tuple[Key, ...] = (FIRST_FIELD,)
) -> Exchange:
    """Size an exchange for the given record count, with the same number of shards per task.

    Every map task writes a payload per shard, so small inputs use only enough tasks to keep the cores busy.
    """
    max_useful_tasks = max(
        spark.sparkContext.defaultParallelism, records // _LEAST_TASK_RECORDS
    )
    num_tasks = min(get_shuffle_partitions(spark), max_useful_tasks)
    return Exchange(
        num_tasks * max(1, math.ceil(records / SHARD_RECORDS / num_tasks)),
        num_tasks,
        keys,
        FAN_OUT,
    )


def coalesce_blocks(
    blocks: Iterable[tuple[int, Records]],
) -> Iterator[tuple[int, Records]]:
    """Merge small blocks of each kind into bounded chunks to produce fewer, larger payloads. Runs on executors."""
    buffers = defaultdict(list)
    record_counts = Counter()
    for kind, records in blocks:
        buffers[kind].append(records)
        record_counts[kind] += records.shape[1]
        if record_counts[kind] >= SHARD_RECORDS:
            del record_counts[kind]
            yield kind, np.hstack(buffers.pop(kind))
    for kind in list(buffers):
        yield kind, np.hstack(buffers.pop(kind))


def build_payload_batch(
    shards: list[int], kind: int, shard_records: Iterable[Records]
) -> pa.RecordBatch:
    """Serialize each shard's records into one row of the ``PARCELS`` schema."""
    compressor = zstandard.ZstdCompressor(level=1)
    columns = {
        "shard": pa.array(shards, pa.int64()),
        "kind": pa.array([kind] * len(shards), pa.int32()),
        "parcel": pa.array(
            [_pack(records, compressor) for records in shard_records], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def read_shards(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], Iterator[Records]]]:
    """Yield each ``(shard, kind)`` with its records in bounded chunks. Runs on executors."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for group_key, group_rows in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        yield group_key, _unpack_chunks(payload.as_py() for _, _, payload in group_rows)


def reduce_chunks(
    chunks: Iterator[Records], combine: Callable[[Records], Records]
) -> Records:
    """Aggregate a shard incrementally, keeping only the running result and one chunk in memory."""
    result = combine(next(chunks))
    for records in chunks:
        result = combine(np.hstack([result, records]))
    return result


def _unpack_chunks(payloads: Iterator[bytes]) -> Iterator[Records]:
    buffer, offsets = [], [0]
    for payload in chain(payloads, [None]):
        if buffer and (payload is None or offsets[-1] >= SHARD_RECORDS):
            chunk = np.empty(
                (struct.unpack_from(_SHAPE, buffer[0])[0], offsets[-1]), dtype=np.int64
            )
            for packed, (start, end) in zip(buffer, pairwise(offsets)):
                _unpack(packed, chunk[:, start:end])
            buffer, offsets = [], [0]
            yield chunk
        if payload is not None:
            buffer.append(payload)
            offsets.append(offsets[-1] + struct.unpack_from(_SHAPE, payload)[1])


def _pack(records: Records, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each field as separate byte planes, with zigzag delta encoding for mostly increasing fields.

    Wide values are replaced by a 0 sentinel and stored separately, so that a few hashes do not
    increase the byte width of the whole field.
    """
    delta_flags, widths, blocks = [], [], []
    for field in np.asarray(records, dtype=np.int64):
        delta_flags.append(
            4 * np.count_nonzero(field[1:] < field[:-1])
            < np.count_nonzero(field[1:] > field[:-1])
        )
        if delta_flags[-1]:
            deltas = np.concatenate([field[:1], field[1:] - field[:-1]])
            field = (deltas << 1) ^ (deltas >> 63)
        narrow, wide_indices = field.astype(np.uint32) + np.uint32(1), np.flatnonzero(
            field.view(np.uint64) >= _WIDE
        )
        narrow[wide_indices] = 0
        widths.append((int(narrow.max(initial=0)).bit_length() + 7) // 8)
        blocks += [
            (narrow >> np.uint32(8 * plane)).astype(np.uint8)
            for plane in range(widths[-1])
        ]
        if len(wide_indices):
            planes = field[wide_indices].view(np.uint8).reshape(-1, 8).T.copy()
            blocks += [planes[:4], planes[4:]]
    stream = compressor.compressobj(size=sum(block.nbytes for block in blocks))
    packed = [
        struct.pack(_SHAPE, *records.shape),
        bytes(map(int, delta_flags + widths)),
    ]
    for block in blocks:
        packed += [
            stream.compress(block),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*packed, stream.flush()])


def _unpack(parcel: bytes, records: Records) -> None:
    """Deserialize a payload into ``records``, which must be preallocated with the matching shape."""
    num_fields, num_records = records.shape
    delta_flags, widths = struct.unpack_from(
        f"{num_fields}s{num_fields}s", parcel, _SHAPE_BYTES
    )
    data = np.frombuffer(
        zstandard.decompress(parcel[_SHAPE_BYTES + 2 * num_fields :]), np.uint8
    )
    for field, is_delta_encoded, width in zip(records, delta_flags, widths):
        planes = data[: width * num_records].reshape(width, num_records)
        data = data[width * num_records :]
        narrow = np.zeros(num_records, dtype=np.uint32)
        for plane in planes[::-1]:
            narrow <<= np.uint32(8)
            narrow |= plane
        field[:], wide_indices = narrow - np.uint32(1), np.flatnonzero(narrow == 0)
        if len(wide_indices):
            planes = data[: 8 * len(wide_indices)].reshape(8, -1)
            data = data[8 * len(wide_indices) :]
            wide_bytes = np.empty((len(wide_indices), 8), dtype=np.uint8)
            for byte_index, plane in enumerate(planes):
                wide_bytes[:, byte_index] = plane
            field[wide_indices] = wide_bytes.view(np.int64)[:, 0]
        if is_delta_encoded:
            np.cumsum(
                (field.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(field & 1),
                out=field,
            )
