"""Plan the bin packing of pieces into sequences by linear grouping (Fernandez de la Vega and Lueker, 1981).

The planner needs only a histogram of piece lengths, and represents sequences with the same contents
as one ``Lot``. Runtime and plan size therefore depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Column generation stops within this relative gap of the LP optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50


class Lot(NamedTuple):
    """A group of identically packed ``sequences``, each with (length, copies) ``contents`` and ``free`` tokens left."""

    sequences: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, num_sequences: int, length: int, copies: int) -> "Lot":
        """Return a lot of ``num_sequences`` of these sequences, each with ``copies`` more pieces of ``length``."""
        return Lot(
            num_sequences,
            self.free - length * copies,
            (*self.contents, (length, copies)),
        )


def plan_sequences(
    counts: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Lot]:
    """Return lots that hold exactly ``counts`` pieces of each length.

    Pieces longer than ``small_share`` of the capacity are large. They are split into ``groups`` of equal
    cardinality and rounded up to their group's maximum length, which leaves few enough distinct sizes
    to optimise over configurations. The rounded slots are then filled with actual lengths. Small pieces,
    and those left over from rounding down the LP solution, are packed with best-fit decreasing.
    """
    remaining = Counter(counts)
    queues = _linear_groups(
        {
            size: n
            for size, n in counts.items()
            if small_share * capacity < size < capacity
        },
        groups,
    )
    lots = []
    if queues:
        rounded_sizes = np.array([queue[0][0] for queue in queues])
        demands = np.array([sum(count for _, count in queue) for queue in queues])
        for configuration, num_sequences in solve_cutting_stock(
            rounded_sizes, demands, capacity
        ):
            lots += _fill_configuration(
                Lot(num_sequences, capacity), [queues[group] for group in configuration]
            )
    for lot in lots:
        for length, copies in lot.contents:
            remaining[length] -= copies * lot.sequences
    return best_fit_decreasing(lots, remaining, capacity)


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration, as indices into ``sizes``, with its count in the LP solution rounded down.

    The LP relaxation is solved by column generation (Gilmore and Gomory, 1961): a knapsack over
    the current dual prices selects the next configuration to enter the basis.
    """
    basis = np.diag(capacity // sizes)
    costs = np.ones(len(sizes))
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly to avoid stalling on degenerate pivots.
    solution = inverse @ (demands + np.linspace(1e-6, 2e-6, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = costs @ inverse
        if prices.min() < -_TOLERANCE:
            column = -np.bincount([prices.argmin()], minlength=len(sizes))
            cost = 0
        else:
            column = _solve_knapsack(sizes, prices, capacity)
            cost = 1
            if prices @ column <= 1 + _OPTIMALITY_GAP:
                break
        direction = inverse @ column
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution = (solution - ratios[leaving] * direction).clip(min=0)
        basis[leaving], costs[leaving], inverse[leaving], solution[leaving] = (
            column,
            cost,
            pivot_row,
            ratios[leaving],
        )
    for column, count in zip(basis[costs > 0], solution[costs > 0]):
        yield np.repeat(np.arange(len(sizes)), column).tolist(), int(count + 1e-3)


def best_fit_decreasing(
    lots: list[Lot], counts: Mapping[int, int], capacity: int
) -> list[Lot]:
    """Put each piece, longest first, into the fullest sequence that has room, or else into a new one."""
    by_free_space = attrgetter("free")
    lots = sorted(lots, key=by_free_space)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(lots, length, key=by_free_space)
            lot = lots.pop(index) if index < len(lots) else Lot(count, capacity)
            copies = min(lot.free // length, count)
            num_sequences = min(lot.sequences, count // copies)
            count -= num_sequences * copies
            insort(lots, lot.adding(num_sequences, length, copies), key=by_free_space)
            if lot.contents and num_sequences < lot.sequences:
                insort(
                    lots,
                    lot._replace(sequences=lot.sequences - num_sequences),
                    key=by_free_space,
                )
    return lots


def _linear_groups(counts: Mapping[int, int], groups: int) -> list[deque]:
    """Split pieces, longest first, into equal-sized queues of (length, count), merging those with the same maximum."""
    pieces = deque(sorted(counts.items(), reverse=True))
    total = sum(counts.values())
    boundaries = sorted({total * group // groups for group in range(groups + 1)})
    queues = defaultdict(deque)
    for start, end in pairwise(boundaries):
        queues[pieces[0][0]].extend(_dequeue_pieces(pieces, end - start))
    return list(queues.values())


def _dequeue_pieces(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def _fill_configuration(empty_lot: Lot, slot_queues: list[deque]) -> list[Lot]:
    """Fill each slot of a configuration from its group's queue, leaving it empty once the queue is exhausted."""
    lots = [empty_lot]
    for queue in slot_queues:
        previous_lots, lots = lots, []
        for lot in previous_lots:
            filled = [
                lot.adding(count, length, 1)
                for length, count in _dequeue_pieces(queue, lot.sequences)
            ]
            num_unfilled = lot.sequences - sum(part.sequences for part in filled)
            lots += (
                [*filled, lot._replace(sequences=num_unfilled)]
                if num_unfilled
                else filled
            )
    return [lot for lot in lots if lot.contents]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the count of each size."""
    step, max_size = sizes.min(), sizes.max()
    # DP table of the best value per capacity, left-padded with ``max_size`` entries for negative capacities.
    best = np.append(np.full(max_size, -np.inf), np.zeros(capacity + step))
    last_item = np.zeros(capacity + step, dtype=int)
    windows = np.lib.stride_tricks.sliding_window_view(best, step)
    for space in range(step, capacity + 1, step):
        values = windows[max_size + space - sizes] + prices[:, None]
        (
            best[max_size + space : max_size + space + step],
            last_item[space : space + step],
        ) = values.max(0), values.argmax(0)
    selected, space = [], capacity
    while space >= step:
        selected.append(last_item[space])
        space -= sizes[last_item[space]]
    return np.bincount(selected, minlength=len(sizes))
