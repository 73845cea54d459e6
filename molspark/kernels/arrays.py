"""Helpers for ragged arrays, stored as flat arrays of variable-length runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 finaliser."""
    hashed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(30)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(27)
    hashed *= np.uint64(0x94D049BB133111EB)
    hashed ^= hashed >> np.uint64(31)
    return hashed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into (index into ``counts``, zero-based position within the run)."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def expand_runs(offsets: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (index into ``runs``, flat position) for each element of the selected runs."""
    starts = offsets[runs]
    counts = offsets[runs + 1] - starts
    run_ids = np.repeat(np.arange(len(runs)), counts)
    return (
        run_ids,
        np.arange(len(run_ids)) + (starts - counts_to_offsets(counts)[:-1])[run_ids],
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run modulo 2**64; an empty run sums to zero."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def unique_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of unsigned 32-bit integers."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as integer codes; return each hash's code and one input position per code."""
    # Sorting with the position in the low bits is much faster than argsort, and rarely differs.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(packed) & position_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(hashes)
        sorted_hashes = np.sort(hashes)
    is_start = run_starts(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_start) - 1
    return codes, order[is_start]


def smallest_k_indices(costs: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest costs in order, breaking ties by the smaller key."""
    candidates = np.arange(len(costs))
    if len(costs) > k:
        candidates = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
    return candidates[np.lexsort((keys[candidates], costs[candidates]))[:k]]


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to edges (a, b); return each node's root, the minimum of its component."""
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column, and the value offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into Arrow binary values. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_ids``."""
    offsets = counts_to_offsets(np.bincount(row_ids, minlength=n_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
