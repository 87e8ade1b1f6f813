"""Exact ranks and order statistics, computed from value histograms.

Sorting by a column sends all rows with a hot value to one task, and an unpartitioned window does
the same for the whole table. Aggregating first leaves one row per distinct value, and every rank
and quantile can be derived from the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal, quoted
from carsift.operators.joins import get_broadcast_row_limit, salted_join
from carsift.sources.folders import materialize, materialize_with_metrics

# Order-preserving buckets, each 0.1% wide. All doubles fit in 1.5 million buckets, and no bucket
# holds more than about two million 32-bit integers.
_VALUE_BUCKET_EXPR = "signum(value) * rint(log1p(abs(value)) * 1024)"


def unpivot(
    df: DataFrame,
    values: Mapping[str, str] | Sequence[str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to long format, with columns ``id_cols``, ``attr`` and ``value`` (a double).

    ``values`` is a sequence of column names or a mapping of names to SQL expressions.
    """
    value_exprs = (
        values
        if isinstance(values, Mapping)
        else {name: quoted(name) for name in values}
    )
    stack_args = listed(
        f"{literal(name)}, DOUBLE({expr})" for name, expr in value_exprs.items()
    )
    return df.selectExpr(
        *id_cols, f"stack({len(value_exprs)}, {stack_args}) AS (attr, value)"
    )


def histogram(
    df: DataFrame,
    values: Mapping[str, str] | Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row count, ``rows``, for each group, ``attr`` and non-null ``value``."""
    non_null = unpivot(df, values, group_cols).filter("value IS NOT NULL")
    return non_null.groupBy(*group_cols, "attr", "value").agg(
        F.expr("count(*) AS rows")
    )


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``below`` (the count of rows with a smaller value) and ``total`` (all rows) to a histogram.

    A high-cardinality column has a histogram almost as large as the table, so the cumulative sum
    is computed in two stages: across buckets, then within each bucket. One extra row per bucket
    supplies its starting offset.
    """
    partition_by = listed([*group_cols, "attr"])
    bucketed = counts.selectExpr("*", f"{_VALUE_BUCKET_EXPR} AS band")
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "attr", "band")
        .agg(F.expr("sum(rows) AS rows"))
        .selectExpr(
            *group_cols,
            "attr",
            "band",
            f"sum(rows) OVER (PARTITION BY {partition_by} ORDER BY band) - rows AS below_band",
            f"sum(rows) OVER (PARTITION BY {partition_by}) AS total",
        )
    )
    window = f"OVER (PARTITION BY {partition_by}, band ORDER BY value NULLS FIRST)"
    cumulative = bucketed.unionByName(
        bucket_offsets, allowMissingColumns=True
    ).selectExpr(
        *counts.columns,
        f"sum(coalesce(rows, below_band)) {window} - rows AS below",
        f"max(total) {window} AS total",
    )
    return cumulative.filter("rows IS NOT NULL")


def value_at_rank(rank: str) -> str:
    """Build SQL for a cumulative histogram that returns ``value`` if it is the ``rank``-th smallest, else null."""
    return f"IF(below < {rank} AND {rank} <= below + rows, value, NULL)"


def medians(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median`` and ``total`` value count for each group and ``attr`` of a histogram."""
    lower = value_at_rank("(total + 1) DIV 2")
    upper = value_at_rank("total DIV 2 + 1")
    agg_exprs = exprs(
        f"(max({lower}) + max({upper})) / 2 AS median", "max(total) AS total"
    )
    return (
        with_cumulative_counts(counts, group_cols)
        .groupBy(*group_cols, "attr")
        .agg(*agg_exprs)
    )


def with_percent_ranks(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Add a column for each name in ``values`` with the global percent rank of its non-null expression.

    The rank is the number of rows with a smaller value divided by the number of other rows, or 0
    for a single row. This is equivalent to ``percent_rank()`` over an unpartitioned window.
    """
    percent_ranks = with_cumulative_counts(histogram(df, values)).selectExpr(
        "attr", "value", "below / greatest(total - 1, 1) AS share"
    )
    ranks, *cardinalities = materialize_with_metrics(
        percent_ranks,
        "ranks",
        *(f"count_if(attr = {literal(name)})" for name in values),
    )
    # Combine the lowest-cardinality attributes into one broadcast lookup, up to the broadcast limit.
    broadcast_attrs = []
    row_budget = get_broadcast_row_limit(df.sparkSession)
    for cardinality, name in sorted(zip(cardinalities, values)):
        if (row_budget := row_budget - cardinality) >= 0:
            broadcast_attrs.append(name)

    ranked = df
    for name in (name for name in values if name not in broadcast_attrs):
        lookup = ranks.filter(f"attr = {literal(name)}").selectExpr(
            "value AS ranked_value", f"share AS {name}"
        )
        keyed = materialize(
            ranked.selectExpr("*", f"DOUBLE({values[name]}) AS ranked_value"), "ranked"
        )
        ranked = salted_join(keyed, lookup, ["ranked_value"]).drop("ranked_value")
    by_value = ranks.filter(F.col("attr").isin(broadcast_attrs)).groupBy(
        F.expr("value AS ranked_value")
    )
    lookup = F.broadcast(
        by_value.agg(
            F.expr("map_from_entries(collect_list(struct(attr, share))) AS shares")
        )
    )
    for name in broadcast_attrs:
        keyed = ranked.selectExpr("*", f"DOUBLE({values[name]}) AS ranked_value").join(
            lookup, "ranked_value"
        )
        ranked = keyed.selectExpr(
            "* EXCEPT (ranked_value, shares)", f"shares[{literal(name)}] AS {name}"
        )
    return ranked.select(*df.columns, *values)
