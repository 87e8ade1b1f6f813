"""State tables for streaming jobs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.operators.joins import broadcast_if_small
from carsift.sources.published import AppendTable, VersionedTable

BUCKETS_SETTING = "spark.carsift.stateBuckets"
_DEFAULT_BUCKETS = 16

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StateTable:
    """A merge-on-read table stored as consecutively numbered batches.

    ``resolve`` reduces rows with the table's schema to one per key, by deduplicating or summing,
    so appending a batch acts as an upsert whose cost depends only on the batch size. Every
    ``fan_in`` batches are also compacted, then every ``fan_in`` compacted batches, and so on. Both
    the number of directories to read and write amplification grow logarithmically with the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        resolve: Transform = _identity,
        fan_in: int = 8,
    ):
        self._batches = AppendTable(spark, f"{location}/batches")
        self._merged = AppendTable(spark, f"{location}/merged")
        self._resolve = resolve
        self._fan_in = fan_in

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append batch ``batch_id`` and return the stored batch."""
        stored_df = self._append(self._batches, rows, batch_id)
        if self._span(batch_id) > 1:
            self._append(
                self._merged,
                self._resolve(self._rows(batch_id - self._span(batch_id), batch_id)),
                batch_id,
            )
        return stored_df

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the table as of batch ``up_to``, which defaults to the latest batch."""
        return self._resolve(
            self._rows(
                -1, max(self._batches.last_number(), 0) if up_to is None else up_to
            )
        )

    def _append(self, table: AppendTable, rows: DataFrame, batch_id: int) -> DataFrame:
        return table.append(rows, batch_id)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the compaction at ``batch_id``, or 1 if none is due."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _rows(self, after_batch_id: int, batch_id: int) -> DataFrame:
        batch_dfs = []
        while batch_id > after_batch_id:
            compacted = self._span(batch_id) > 1 and self._merged.folder_of(batch_id)
            batch_dfs.append(
                (self._merged if compacted else self._batches).read_number(batch_id)
            )
            batch_id -= self._span(batch_id) if compacted else 1
        return reduce(DataFrame.unionByName, batch_dfs)


class KeyedState(StateTable):
    """A state table partitioned by hash bucket of ``key``, so that lookups benefit from partition pruning.

    The bucket count is fixed by ``spark.carsift.stateBuckets`` when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        resolve: Transform = _identity,
        fan_in: int = 8,
    ):
        super().__init__(
            spark, location, lambda rows: resolve(rows.drop("bucket")), fan_in
        )
        self._key, self._buckets = key, None
        self._layout = VersionedTable(spark, f"{location}/layout")

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if not self._layout.current_folder():
            num_buckets = int(
                self._layout.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
            )
            self._layout.publish(
                rows.select(
                    "*", F.lit(0).alias("bucket", metadata={"buckets": num_buckets})
                ).limit(0)
            )
        self._open()
        return super().add(rows, batch_id)

    def read(self, up_to: int | None = None) -> DataFrame:
        self._open()
        return super().read(up_to)

    def lookup(self, rows: DataFrame, up_to: int) -> DataFrame:
        """Return the state as of batch ``up_to`` for the keys in ``rows``, which should already be materialized."""
        self._open()
        bucket_ids = rows.agg(F.collect_set(self._bucket())).first()[0]
        pruned_df = self._rows(-1, up_to).filter(F.col("bucket").isin(bucket_ids))
        return self._resolve(
            pruned_df.join(
                broadcast_if_small(rows.select(self._key)), self._key, "left_semi"
            )
        )

    def _open(self) -> None:
        """Load the schema and bucket count from the empty layout table on first use."""
        if self._buckets is None:
            schema = self._layout.read().schema
            self._buckets = schema["bucket"].metadata["buckets"]
            self._batches, self._merged = (
                AppendTable(table.spark, table.location, "bucket", schema)
                for table in (self._batches, self._merged)
            )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")

    def _append(self, table: AppendTable, rows: DataFrame, batch_id: int) -> DataFrame:
        bucketed_df = rows.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        return table.append(bucketed_df, batch_id).drop("bucket")
