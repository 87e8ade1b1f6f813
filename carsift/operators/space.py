"""Distributed spatial index that partitions points into bounded-size cells and routes probes to them.

The index is built level by level. Each level splits every oversized cell on the executors, using a
sample of that cell only, until none remain. Probes (query points) traverse each level's bounding boxes,
so no points are collected to the driver and no task holds more than one cell or its child boxes.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carsift.functions import cells
from carsift.functions.cells import iter_row_chunks, assign_kd_leaves
from carsift.functions.sql import exprs, listed
from carsift.operators.joins import get_broadcast_row_limit, join_lookup
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(cells)

# Each level splits a cell into at most 2 ** 8 children and appends the child index to the cell ID.
_TIER_BITS = 8
_SAMPLE_PER_CELL = 64
_PROBES_PER_TASK = 20_000

CompareFn = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


class CellIndex:
    """Spatial index whose ``located`` maps each distinct ``position`` to a ``cell`` of at most ``2 * cell_rows`` points."""

    def __init__(self, points: DataFrame, cell_rows: int):
        root_points = points.selectExpr("position", "0L AS cell").distinct()
        self.located, self.count, self._axes = materialize_with_metrics(
            root_points, "cells", "count(*)", "max(size(position))"
        )
        self._tiers, largest_cell_size = 0, self.count
        while largest_cell_size > 2 * cell_rows:
            self.located = materialize(self._subdivide(cell_rows), "cells")
            self._tiers += 1
            largest_cell_size = (
                self.located.groupBy("cell").count().agg(F.max("count")).first()[0]
            )

    def route(
        self,
        probes: DataFrame,
        members: DataFrame,
        find_candidate_cells: CompareFn,
        *box_stats: tuple[str, str],
    ) -> DataFrame:
        """Return each of the materialized ``probes`` once per candidate ``cell`` of the indexed ``members``.

        ``find_candidate_cells`` takes a batch of probes and one cell's child bounding boxes, and returns the
        probes with the ``cell`` of each box they match. A box has the corners ``low`` and ``high``, plus an
        aggregate over its members for each ("min" or "max", column) pair in ``box_stats``.
        """
        corner_exprs = (
            f"array({listed(f'{agg_func}({corner}[{axis}])' for axis in range(self._axes))}) AS {corner}"
            for agg_func, corner in (("min", "low"), ("max", "high"))
        )
        agg_exprs = exprs(
            *corner_exprs,
            *(f"{agg_func}({name}) AS {name}" for agg_func, name in box_stats),
        )
        boxes_by_level = []
        children = members.withColumns(
            dict.fromkeys(("low", "high"), F.col("position"))
        )
        for _ in range(self._tiers):
            boxes = children.groupBy(F.expr("cell AS part")).agg(*agg_exprs)
            children = materialize(
                boxes.withColumn("cell", F.shiftright("part", _TIER_BITS)), "boxes"
            )
            boxes_by_level.append(children)

        def route_to_children(
            probe_batch: pd.DataFrame, boxes: pd.DataFrame
        ) -> pd.DataFrame:
            boxes = boxes.assign(cell=boxes.part)
            return pd.concat(
                [
                    find_candidate_cells(probe_batch.iloc[chunk], boxes)
                    for chunk in iter_row_chunks(len(probe_batch), len(boxes))
                ]
            )

        probes = probes.withColumn("cell", F.lit(0).cast("bigint"))
        for boxes in reversed(boxes_by_level):
            probes = materialize(
                self.by_cell(
                    probes, boxes, route_to_children, probes.schema.toNullable()
                ),
                "visits",
            )
        return probes

    def by_cell(
        self,
        probes: DataFrame,
        members: DataFrame,
        compare: CompareFn,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup materialized ``probes`` with ``members`` by cell and apply ``compare``, sharding cells with many probes."""
        spark = probes.sparkSession
        shard_counts = probes.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {_PROBES_PER_TASK}) AS shards")
        )
        can_broadcast = min(
            self.count, 1 << _TIER_BITS * self._tiers
        ) <= get_broadcast_row_limit(spark)
        left = join_lookup(probes, shard_counts, ["cell"], small=can_broadcast)
        left = left.selectExpr(
            *probes.columns,
            f"pmod(xxhash64({listed(probes.columns)}), shards) AS shard",
        )
        # Both sides may derive from the same table, so alias this side's columns to avoid ambiguous references.
        right = join_lookup(
            members, shard_counts, ["cell"], small=can_broadcast
        ).selectExpr(
            *(f"{name} AS {name}" for name in members.columns),
            "explode(sequence(0, shards - 1)) AS shard",
        )
        left, right = (
            side.repartition(get_shuffle_partitions(spark), "cell", "shard")
            for side in (left, right)
        )
        grouped = left.groupBy("cell", "shard").cogroup(right.groupBy("cell", "shard"))
        return grouped.applyInPandas(
            lambda probe_batch, cell_members: compare(
                probe_batch.drop(columns="shard"), cell_members
            ),
            schema,
        )

    def _subdivide(self, cell_rows: int) -> DataFrame:
        bits = _TIER_BITS
        depth_expr = f"IF(count > {2 * cell_rows}, least(ceil(log2(count / {cell_rows})), {bits}), 0) AS depth"
        cell_sizes = materialize(
            self.located.groupBy("cell").count().selectExpr("*", depth_expr), "sizes"
        )
        is_sampled = f"pmod(xxhash64(position, {self._tiers}), count) < {_SAMPLE_PER_CELL} * pow(2, depth)"
        sample = join_lookup(
            self.located, cell_sizes.where("depth > 0"), ["cell"]
        ).where(is_sampled)

        def split_cell(points: pd.DataFrame, cell_sample: pd.DataFrame) -> pd.DataFrame:
            if cell_sample.empty:
                return points.assign(cell=points.cell.values << bits)
            sorted_sample = np.array(sorted(map(tuple, cell_sample.position)))
            leaf_ids = assign_kd_leaves(
                np.stack(points.position), sorted_sample, cell_sample.depth.iat[0]
            )
            return points.assign(cell=(points.cell.values << bits) + leaf_ids)

        return self.by_cell(
            self.located, sample, split_cell, "position array<double>, cell bigint"
        )
