"""Row numbering, top-k and deduplication that avoid shuffling a whole group to one task."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, quoted
from carsift.operators.joins import join_lookup
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize

SortOrder = Sequence[Column | str]

_COPIES_PER_CHUNK = 10_000


def add_row_number(
    rows: DataFrame, order: SortOrder, within: Sequence[str] = (), name: str = "no"
) -> DataFrame:
    """Add a 1-based bigint row number within each group, sorted by ``order``.

    The rows are range-partitioned and sorted, so a large group spans many tasks. The row number
    is the row's position in its partition plus its group's row count in earlier partitions. The
    source partition id is the last sort key, so duplicate rows can be split across partitions.
    """
    return _number_sorted_partitions(
        materialize(_range_partition_and_sort(rows, order, within), "sorted"),
        within,
        name,
    )


@contextmanager
def numbered_in_order(
    rows: DataFrame, order: SortOrder, within: Sequence[str] = (), name: str = "no"
) -> Iterator[DataFrame]:
    """Like ``add_row_number``, but keep the rows range-partitioned and sorted for writing inside the block."""
    sorted_df = _range_partition_and_sort(rows, order, within).persist()
    try:
        yield _number_sorted_partitions(sorted_df, within, name)
    finally:
        sorted_df.unpersist()


def get_top_k(rows: DataFrame, order: SortOrder, k: int, name: str = "no") -> DataFrame:
    """Return the top ``k`` rows, sorted and numbered from 1. Only those rows go to a single partition."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        rows.orderBy(*order).limit(k).select(row_number.alias(name), "*").orderBy(name)
    )


def get_top_k_per_group(
    rows: DataFrame, within: Sequence[str], order: SortOrder, k: int, name: str = "no"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For a small ``k``, Spark applies a window group limit before the shuffle, so a skewed group
    shuffles at most ``k`` rows per task. Above that threshold, this falls back to ``add_row_number``.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        numbered = rows.select(row_number.alias(name), "*")
    else:
        numbered = add_row_number(rows, order, within, name)
    return numbered.filter(f"{quoted(name)} <= {k}").withColumn(
        name, F.expr(f"INT({quoted(name)})")
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by the ``order`` expressions."""
    return _deduplicate_by_key(rows, key, order, "max")


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts first by the ``order`` expressions (nulls first)."""
    return _deduplicate_by_key(rows, key, order, "min")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive. Large counts are split across tasks."""
    columns = [quoted(name) for name in rows.columns if name != count_col]
    chunks = rows.selectExpr(
        *columns,
        f"explode(sequence({quoted(count_col)}, 1, -{_COPIES_PER_CHUNK})) AS to_go",
    )
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession), *columns, "to_go")
        .selectExpr(
            *columns, f"explode(sequence(1, least(to_go, {_COPIES_PER_CHUNK}))) AS copy"
        )
        .drop("copy")
    )


def _range_partition_and_sort(
    rows: DataFrame, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    return (
        rows.withColumn("origin", F.spark_partition_id())
        .orderBy(*within, *order, "origin")
        .selectExpr(
            "* EXCEPT (origin)",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS row_id",
        )
    )


def _number_sorted_partitions(
    sorted_df: DataFrame, within: Sequence[str], name: str
) -> DataFrame:
    # This window processes only one row per group and partition.
    cumulative_window = (
        Window.partitionBy(*within)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sorted_df.groupBy(*within, "part")
        .agg(*exprs("count(*) AS size", "max(row_id) AS last_id"))
        .select(
            *within,
            "part",
            (F.sum("size").over(cumulative_window) - F.col("last_id")).alias("shift"),
        )
    )
    if within:
        with_offsets = join_lookup(
            sorted_df, materialize(offsets, "shifts"), [*within, "part"]
        )
    else:
        with_offsets = sorted_df.join(
            F.broadcast(offsets), "part"
        )  # Safe to broadcast: one row per partition.
    return with_offsets.selectExpr(
        f"row_id + shift AS {quoted(name)}", *map(quoted, sorted_df.columns[:-2])
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    """Deduplicate with an aggregate rather than a window, so each task shuffles only one row per key."""
    other_cols = [
        quoted(name) for name in rows.columns if name not in key and name not in order
    ]
    deduplicated = rows.groupBy(*key).agg(
        F.expr(f"{agg_func}(struct({listed([*order, *other_cols])})) AS picked")
    )
    return deduplicated.select(
        *(
            quoted(name) if name in key else f"picked.{quoted(name)}"
            for name in rows.columns
        )
    )
