"""NumPy and Arrow helpers shared by the operators' tasks. Integer arithmetic wraps at 64 bits."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Odd 64-bit multipliers: the fractional part of the golden ratio, and a SplitMix64 constant.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0x94D049BB133111EB)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in an array of ``total`` elements."""
    return np.diff(starts, append=total)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted, dropping empty spans."""
    non_empty = starts < ends
    starts = np.sort(starts[non_empty])
    ends = np.sort(ends[non_empty])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def spans_from_counts(
    counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build an Arrow column of type ``SPANS_TYPE`` in which row ``i`` holds the next ``counts[i]`` spans."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), spans
    )


def spans_to_arrow(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Convert per-row starts and ends to an Arrow column of type ``SPANS_TYPE``."""
    starts, ends = zip(*rows)
    return spans_from_counts(
        np.array([len(row) for row in starts]),
        np.concatenate(starts),
        np.concatenate(ends),
    )


def spans_from_arrow(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert an Arrow column of type ``SPANS_TYPE`` to per-row starts and ends. Null rows yield empty arrays."""
    spans = column.flatten()
    offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy())[:-1]
    return list(
        zip(
            *(
                np.split(spans.field(name).to_numpy(), offsets)
                for name in ("start", "end")
            )
        )
    )


def remove_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from ``data``. The spans must be sorted and disjoint."""
    return b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return unsigned hashes of 64-bit keys, uniformly distributed even if the keys are consecutive."""
    hashes = keys.astype(np.uint64)
    for multiplier in HASH_MULTIPLIERS:
        hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each sliding window of ``width`` unsigned values.

    Each window's polynomial is combined from those of its halves, so hashing the whole array
    takes O(log ``width``) passes.
    """
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(base, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[current_width:]
            current_width += 1
    return hashes
