"""An exact k-nearest-neighbour join that compares each point with nearby cells only."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.cells import box_distances, find_nearest_pairs, knn_radius
from carsift.operators.joins import get_broadcast_row_limit, join_lookup
from carsift.operators.ordering import get_top_k_per_group
from carsift.operators.space import CellIndex
from carsift.sources.folders import materialize, materialize_with_metrics


def find_nearest_in_other_groups(
    points: DataFrame, k: int, cell_rows: int = 1024
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in other groups by Euclidean distance, breaking ties by id.

    ``points`` has a string ``id``, a ``group`` and a ``position`` array, and is read twice. The
    result has ``id``, ``place``, ``neighbour`` and ``distance``.

    The space is partitioned into cells of about ``cell_rows`` points. A point's own cell gives an
    upper bound on its search radius, and only cells within that radius are searched. Points with
    the same position and group share one query, and only the first ``k`` are candidate neighbours.
    """
    broadcast_limit = get_broadcast_row_limit(points.sparkSession)
    labelled = points.selectExpr("id", "position", "xxhash64(`group`) AS label")
    capped_points = get_top_k_per_group(
        labelled, ["position", "label"], ["id"], k, "copy"
    )
    capped_points, point_count = materialize_with_metrics(
        capped_points, "spots", "count(*)"
    )
    if not point_count:
        return capped_points.selectExpr(
            "id", "copy AS place", "id AS neighbour", "0D AS distance"
        )

    index = CellIndex(capped_points, cell_rows)
    indexed_points = materialize(
        join_lookup(
            capped_points,
            index.located,
            ["position"],
            small=index.count <= broadcast_limit,
        ),
        "located",
    )
    # 2k points per position is enough: at most k belong to any one group, which leaves k from other groups.
    candidates = get_top_k_per_group(
        indexed_points, ["cell", "position"], ["id"], 2 * k
    ).select("id", "position", "label", "cell")

    def search_cell(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        query_arrays = (
            np.stack(queries.position),
            queries.label.values,
            queries.radius.values,
        )
        query_idx, match_idx, distances = find_nearest_pairs(
            *query_arrays, np.stack(cell.position), cell.label.values, k
        )
        return (
            queries[["position", "label"]]
            .iloc[query_idx]
            .assign(neighbour=cell.id.values[match_idx], distance=distances)
        )

    schema = "position array<double>, label bigint, neighbour string, distance double"
    cell_matches = index.by_cell(
        _find_cells_to_search(index, indexed_points, candidates, k),
        candidates,
        search_cell,
        schema,
    )
    nearest = get_top_k_per_group(
        cell_matches, ["position", "label"], ["distance", "neighbour"], k, "place"
    )
    return join_lookup(
        labelled,
        nearest,
        ["position", "label"],
        small=point_count * k <= broadcast_limit,
    ).drop("position", "label")


def _find_cells_to_search(
    index: CellIndex, indexed_points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return one row per distinct query point and ``cell`` to search, with the search ``radius``.

    Each bounding box keeps its lowest- and highest-labelled points as samples. Boxes that contain
    only the query's own label are pruned. If a query's own cell gives no finite radius, the radius
    is derived from the samples seen while traversing the index.
    """

    def compute_radii(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        candidate_arrays = np.stack(cell.position), cell.label.values
        radii = knn_radius(
            np.stack(queries.position), queries.label.values, *candidate_arrays, k
        )
        return queries[["position", "label"]].assign(
            radius=radii, lonely=np.isinf(radii)
        )

    def route_to_boxes(queries: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        positions = np.stack(queries.position)
        labels = queries.label.values
        radii = queries.radius.values.copy()
        lowest, highest = (
            pd.DataFrame(list(boxes[name])) for name in ("lowest", "highest")
        )
        samples = pd.concat([lowest, highest[highest.label > lowest.label]])
        unbounded = queries.lonely.values
        sample_radii = knn_radius(
            positions[unbounded],
            labels[unbounded],
            np.stack(samples.position),
            samples.label.values,
            k,
        )
        radii[unbounded] = np.minimum(radii[unbounded], sample_radii)
        in_radius = box_distances(
            positions, np.stack(boxes.low), np.stack(boxes.high)
        ) <= radii[:, None] * (1 + 1e-9)
        has_other_labels = (lowest.label.values < labels[:, None]) | (
            highest.label.values > labels[:, None]
        )
        query_idx, box_idx = np.nonzero(in_radius & has_other_labels)
        return queries.iloc[query_idx].assign(
            radius=radii[query_idx], cell=boxes.cell.values[box_idx]
        )

    schema = "position array<double>, label bigint, radius double, lonely boolean"
    queries = index.by_cell(
        indexed_points.where("copy = 1").select("position", "label", "cell"),
        candidates,
        compute_radii,
        schema,
    )
    members = indexed_points.withColumns(
        dict.fromkeys(("lowest", "highest"), F.struct("label", "position"))
    )
    return index.route(
        materialize(queries, "probes"),
        members,
        route_to_boxes,
        ("min", "lowest"),
        ("max", "highest"),
    )
