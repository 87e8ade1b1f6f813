"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import listed, quoted
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize, materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.carsift.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 250_000

# Salt keys that account for this fraction of the rows. Milder skew is left to adaptive query execution.
_HOT_KEY_FRACTION = 0.005

# Caps the Bloom filter at 32 MB. The false positive rate is 3% at 30 million keys and 30% at 100 million.
_FILTER_WORDS = 1 << 22


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows the library will broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast limit. This triggers a job, so materialize ``df`` first."""
    return df.select().offset(get_broadcast_row_limit(df.sparkSession)).isEmpty()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table that does not.

    A small lookup is broadcast to avoid shuffling ``df``; otherwise hot keys are salted.
    Pass ``small`` if the lookup's size has already been checked. ``how`` must be a join type
    that drops unmatched lookup rows: inner, left, semi or anti.
    """
    if fits_broadcast(lookup) if small is None else small:
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` to spread them across all tasks.

    One pass finds at most ``1 / _HOT_KEY_FRACTION`` candidate keys. Their rows are salted by source
    partition id, which also splits up duplicate rows and is stable across task retries.
    Only the lookup rows for those keys are replicated. ``df`` is evaluated twice.
    """
    key_hash = f"xxhash64({listed(map(quoted, on))})"
    hot_keys = (
        df.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    if not hot_keys:
        return df.join(lookup, list(on), how)
    num_salts = get_shuffle_partitions(df.sparkSession)
    is_hot = f"{key_hash} IN ({listed(f'{value}L' for value in hot_keys)})"
    salted = df.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS salt"
    )
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def anti_join_large_table(
    df: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table``, which may be huge but must have unique keys.

    ``df`` should be materialized. If it can be broadcast, ``table`` is scanned for its keys without a shuffle.
    """
    existing_keys = table.select(*key)
    can_broadcast = fits_broadcast(df)
    if can_broadcast:
        existing_keys = existing_keys.join(
            F.broadcast(df.select(*key)), list(key), "left_semi"
        )
    return join_lookup(df, existing_keys, key, "left_anti", small=can_broadcast)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 128
) -> DataFrame:
    """Inner join two materialized DataFrames whose keys may be skewed on both sides.

    A hot key's left rows are hashed into blocks and its right rows are replicated to each block,
    so the blocks can be joined in separate tasks.
    """
    hot_keys = (
        left.groupBy(*on)
        .agg(F.expr(f"ceil(count(*) / {block_rows}) AS blocks"))
        .filter("blocks > 1")
    )
    hot_keys, hot_key_count = materialize_with_metrics(hot_keys, "crowds", "count(*)")
    if not hot_key_count:
        return left.join(right, list(on))
    can_broadcast = hot_key_count <= get_broadcast_row_limit(left.sparkSession)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        join_lookup(side, hot_keys, on, "left", can_broadcast).fillna({"blocks": 1})
        for side in (left, right)
    )
    salted = left.selectExpr(
        "* EXCEPT (blocks)", "pmod(xxhash64(*), blocks) AS block"
    ).repartition(num_partitions, *on, "block")
    replicated = right.selectExpr(
        "* EXCEPT (blocks)", "explode(sequence(0, blocks - 1)) AS block"
    )
    return salted.join(replicated.hint("merge"), [*on, "block"]).drop("block")


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join the wide DataFrame ``df`` against ``keys``, a materialized single-column DataFrame.

    Only rows that pass a Bloom filter of the keys are shuffled, and none if ``keys`` can be broadcast.
    """
    [key] = keys.columns
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), key, "left_anti")
    bloom_filter = KeyBloomFilter(keys)
    return bloom_filter.impossible(df, key).unionByName(
        bloom_filter.possible(df, key).join(keys, key, "left_anti")
    )


class KeyBloomFilter:
    """A bounded-size Bloom filter over the single-column DataFrame ``keys``, which is evaluated twice.

    Membership is tested map-side, so only candidate matches need a shuffle. There are no false
    negatives; adding keys only raises the false positive rate.
    """

    def __init__(self, keys: DataFrame):
        self._slots = min(keys.count() // 2 + 1, _FILTER_WORDS)
        slot, bitmask = self._probe(quoted(keys.columns[0]))
        words = keys.groupBy(F.expr(f"{slot} AS filter_slot")).agg(
            F.expr(f"bit_or({bitmask}) AS filter_bits")
        )
        self._words = materialize(words, "key-filter")

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter. ``key`` is an expression of the keys' type."""
        return self._select(df, key, True)

    def impossible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return self._select(df, key, False)

    def _select(self, df: DataFrame, key: str, keep_matches: bool) -> DataFrame:
        slot, bitmask = self._probe(key)
        might_contain = F.expr(
            f"{slot} = filter_slot AND ({bitmask}) & ~filter_bits = 0"
        )
        return df.join(
            F.broadcast(self._words),
            might_contain,
            "left_semi" if keep_matches else "left_anti",
        )

    def _probe(self, key: str) -> tuple[str, str]:
        bitmask = " | ".join(
            f"shiftleft(1L, shiftright(hash({key}), {shift}))" for shift in (0, 6, 12)
        )
        return f"pmod(xxhash64({key}), {self._slots})", bitmask
