"""NumPy helpers for spatial search: partitioning a cell and searching within a cell.

This module is pickled by value for the executors, so it must not import anything else from this package.
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_CHUNK = 100_000


def assign_kd_leaves(points: np.ndarray, sample: np.ndarray, depth: int) -> np.ndarray:
    """Return each point's zero-based leaf index in a k-d tree of ``2 ** depth`` leaves balanced on ``sample``.

    Split axes are chosen by the standard deviation of ranks, so axes may have any units and infinite values.
    """
    ranks = np.column_stack(
        [np.searchsorted(np.sort(values), values) for values in sample.T]
    )
    axes = np.zeros(2**depth, dtype=np.int64)
    splits = np.zeros(2**depth)
    node_rows = {1: np.arange(len(sample))}
    for node in range(1, 2**depth):
        rows = node_rows.pop(node)
        if len(rows):
            axes[node] = ranks[rows].std(axis=0).argmax()
            values = np.sort(sample[rows, axes[node]])
            splits[node] = values[
                max(min(len(rows) // 2, np.searchsorted(values, values[-1])) - 1, 0)
            ]
        above_split = sample[rows, axes[node]] > splits[node]
        node_rows[2 * node], node_rows[2 * node + 1] = (
            rows[~above_split],
            rows[above_split],
        )
    rows = np.arange(len(points))
    nodes = np.ones(len(points), dtype=np.int64)
    for _ in range(depth):
        nodes = 2 * nodes + (points[rows, axes[nodes]] > splits[nodes])
    return nodes - 2**depth


def iter_row_chunks(rows: int, num_candidates: int) -> Iterator[np.ndarray]:
    """Yield row indices in chunks sized to keep the pairwise matrix against ``num_candidates`` points small."""
    chunk_size = 1 + _PAIRS_PER_CHUNK // (1 + num_candidates)
    return (
        np.arange(start, min(start + chunk_size, rows))
        for start in range(0, rows, chunk_size)
    )


def box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the minimum distance from each point to each bounding box."""
    axes = zip(points.T[:, :, None], lower_bounds.T, upper_bounds.T)
    gaps = (
        np.maximum(lower - coords, coords - upper).clip(min=0)
        for coords, lower, upper in axes
    )
    return np.sqrt(sum(gap**2 for gap in gaps))


def dominated_by(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return a point-by-candidate Pareto dominance mask: the candidate is >= on all axes and > on at least one."""
    all_ge, any_gt = True, False
    for coords, candidate_coords in zip(points.T, candidates.T):
        all_ge = all_ge & (candidate_coords >= coords[:, None])
        any_gt = any_gt | (candidate_coords > coords[:, None])
    return all_ge & any_gt


def find_nearest_pairs(
    points: np.ndarray,
    labels: np.ndarray,
    radii: np.ndarray,
    candidates: np.ndarray,
    candidate_labels: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's ``k`` nearest candidates with a different label within its radius, including ties.

    Returns row indices into ``points``, row indices into ``candidates`` and the distances. A matrix product
    prunes the pairs, with a tolerance for rounding error, and exact distances are computed for the rest.
    """
    squared_norms = (candidates**2).sum(axis=1)
    tolerance = 1e-12 * (
        1 + squared_norms.max(initial=0) + (points**2).sum(axis=1).max(initial=0)
    )
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for rows in iter_row_chunks(len(points) if len(candidates) else 0, len(candidates)):
        partial_sq_dists = points[rows] @ (-2 * candidates.T) + squared_norms
        partial_sq_dists[labels[rows, None] == candidate_labels] = np.inf
        thresholds = np.minimum(
            radii[rows] ** 2 - (points[rows] ** 2).sum(axis=1), np.finfo(float).max
        )
        has_candidate = partial_sq_dists.min(axis=1) <= thresholds + tolerance
        rows = rows[has_candidate]
        partial_sq_dists = partial_sq_dists[has_candidate]
        thresholds = thresholds[has_candidate]
        if len(candidates) > k:
            thresholds = np.minimum(
                thresholds, np.partition(partial_sq_dists, k - 1, axis=1)[:, k - 1]
            )
        chunk_rows, candidate_rows = np.nonzero(
            partial_sq_dists <= thresholds[:, None] + tolerance
        )
        pairs.append(np.stack([rows[chunk_rows], candidate_rows]))
    rows, candidate_rows = np.hstack(pairs)
    return (
        rows,
        candidate_rows,
        np.sqrt(((points[rows] - candidates[candidate_rows]) ** 2).sum(axis=1)),
    )


def knn_radius(
    points: np.ndarray,
    labels: np.ndarray,
    candidates: np.ndarray,
    candidate_labels: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a radius per point covering ``k`` candidates with a different label, or infinity if there are fewer."""
    radii = np.zeros(len(points))
    rows, _, distances = find_nearest_pairs(
        points, labels, radii + np.inf, candidates, candidate_labels, k
    )
    np.maximum.at(radii, rows, distances)
    return np.where(np.bincount(rows, minlength=len(points)) >= k, radii, np.inf)
