"""Compute Pareto layers: the non-dominated rows, then the rows dominated only by those, and so on."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from carsift.functions.cells import dominated_by, iter_row_chunks
from carsift.functions.sql import listed
from carsift.operators.joins import join_lookup
from carsift.operators.space import CellIndex
from carsift.sources.folders import materialize, materialize_with_metrics

_CELLS_PER_BLOCK = 20


def with_pareto_layers(
    df: DataFrame, objectives: Sequence[str], max_layers: int, block_rows: int = 20_000
) -> DataFrame:
    """Return the rows in the first ``max_layers`` Pareto layers with their ``layer``, maximizing ``objectives``.

    A point beyond ``max_layers`` in any subset is also beyond it globally. Distinct points are
    therefore hash-partitioned into blocks, pruned locally and repartitioned until they fit in one
    block. If pruning stalls first, the layers are too large for one block and are computed with
    a spatial index, comparing each point only with the cells that could dominate it.
    """
    axes = [f"merit_{index}" for index in range(len(objectives))]
    with_coordinates = df.selectExpr(
        "*",
        *(
            f"DOUBLE({objective}) AS {axis}"
            for objective, axis in zip(objectives, axes)
        ),
    )
    with_coordinates, row_count = materialize_with_metrics(
        with_coordinates, "points", "count(*)"
    )
    points = with_coordinates.select(*axes).distinct()
    while True:
        num_blocks = max(1, math.ceil(row_count / block_rows))
        partitioned_points = points.selectExpr(
            *axes, f"{_block_id_sql(axes, num_blocks)} AS block"
        )
        points, remaining_count = materialize_with_metrics(
            _compute_layers_per_block(partitioned_points, axes, max_layers),
            "survivors",
            "count(*)",
        )
        if num_blocks == 1:
            break
        if remaining_count > max(block_rows, 0.75 * row_count):
            points = _compute_layers_across_cells(
                points, axes, max_layers, math.ceil(block_rows / _CELLS_PER_BLOCK)
            )
            break
        row_count = remaining_count
    return join_lookup(with_coordinates, points, axes).select(*df.columns, "layer")


def _compute_layers_across_cells(
    points: DataFrame, axes: list[str], max_layers: int, cell_rows: int
) -> DataFrame:
    """Extract successive Pareto fronts, checking each point only against cells whose upper corner dominates it."""

    def find_candidate_cells(probes: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        probe_indices, box_indices = np.nonzero(
            dominated_by(np.stack(probes.position), np.stack(boxes.high))
        )
        return probes.iloc[probe_indices].assign(cell=boxes.cell.values[box_indices])

    def find_dominated(probes: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        probe_coords = np.stack(probes.position)
        member_coords = np.array(list(members.position)).reshape(-1, len(axes))
        dominated_masks = [
            dominated_by(probe_coords[chunk], member_coords).any(axis=1)
            for chunk in iter_row_chunks(len(probe_coords), len(member_coords))
        ]
        return probes.loc[np.concatenate(dominated_masks), ["position"]]

    index = CellIndex(
        points.selectExpr(f"array({listed(axes)}) AS position"), cell_rows
    )
    remaining, routed_probes, fronts = (
        index.located,
        index.route(index.located, index.located, find_candidate_cells),
        [],
    )
    for layer in range(1, max_layers + 1):
        dominated = materialize(
            index.by_cell(
                routed_probes, remaining, find_dominated, "position array<double>"
            ).distinct(),
            "beaten",
        )
        coordinates = (
            f"position[{axis_index}] AS {axis}" for axis_index, axis in enumerate(axes)
        )
        fronts.append(
            remaining.join(dominated, "position", "left_anti").selectExpr(
                *coordinates, f"{layer} AS layer"
            )
        )
        remaining, routed_probes = (
            materialize(df.join(dominated, "position", "left_semi"))
            for df in (remaining, routed_probes)
        )
    return materialize(reduce(DataFrame.union, fronts), "layers")


def _block_id_sql(axes: list[str], num_blocks: int) -> str:
    return f"pmod(xxhash64({num_blocks}, {listed(axes)}), {num_blocks})"


def _compute_layers_per_block(
    partitioned_points: DataFrame, axes: list[str], max_layers: int
) -> DataFrame:
    """Compute the first ``max_layers`` layers independently for each ``block`` of distinct points."""

    def compute_local_layers(block: pd.DataFrame) -> pd.DataFrame:
        # Sort by descending rank sum so that a point can only be dominated by earlier points.
        points = block[axes].to_numpy()[
            np.argsort(-block[axes].rank().sum(axis=1).to_numpy())
        ]
        point_layers = np.ones(len(points), dtype=np.int32)
        pending, selected = np.arange(len(points)), []
        while len(pending):
            current, pending = pending[0], pending[1:]
            selected.append(current)
            dominated = pending[(points[pending] <= points[current]).all(axis=1)]
            point_layers[dominated] = np.maximum(
                point_layers[dominated], point_layers[current] + 1
            )
            pending = pending[point_layers[pending] <= max_layers]
        return pd.DataFrame(points[selected], columns=axes).assign(
            layer=point_layers[selected]
        )

    return partitioned_points.groupBy("block").applyInPandas(
        compute_local_layers,
        listed([*(f"{axis} double" for axis in axes), "layer int"]),
    )
