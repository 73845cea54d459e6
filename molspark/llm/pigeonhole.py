"""Exact Hamming self-join of 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, any two fingerprints within ``max_distance`` are within the threshold in
at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are
allocated per fingerprint, which avoids probing partitions where its value is a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from molspark.functions.batches import Batches, map_batches
from molspark.kernels.arrays import expand_counts, splitmix64
from molspark.models.fitting import sum_over_batches
from molspark.runtime import MaterializedFrame

N_BITS = 64
# Hot keys are salted into slices of about this many fingerprints to spread them across tasks.
SLICE_ENTRIES = 2048
# Each partition's values are counted in a histogram of 2**_CELL_BITS cells.
_CELL_BITS = 14
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_MAX_PROBES = 4096
_PROBES_PER_BATCH = 1 << 18
_JOIN_KEYS = ["partition", "value", "slice"]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram of their values and a maximum threshold."""

    bits: np.ndarray
    histogram: np.ndarray
    max_threshold: int

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & np.uint64(sum(1 << int(bit) for bit in self.bits))

    def n_slices(self, values: np.ndarray, slice_entries: int) -> np.ndarray:
        return (
            self._crowds[_hash_to_cells(values, self.bits)] // slice_entries
        ).astype(np.int64) + 1

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate probe and verification costs, indexed by ``[threshold + 1, fingerprint]``."""
        costs = np.full((max_distance + 2, len(fingerprints)), np.inf)
        costs[0] = 0
        costs[1 : self.max_threshold + 2] = self._cell_costs[
            :, _hash_to_cells(fingerprints, self.bits)
        ]
        return costs

    @cached_property
    def flips(self) -> list[np.ndarray]:
        """For each Hamming distance, the XOR masks that flip that many of the partition's bits."""
        masks = [1 << int(bit) for bit in self.bits]
        distances = range(self.max_threshold + 1)
        return [
            np.array(list(map(sum, combinations(masks, n))), np.uint64)
            for n in distances
        ]

    @cached_property
    def _crowds(self) -> np.ndarray:
        """Each cell's count in excess of random variation, attributed to a single hot key."""
        mean = self.histogram.sum() / 2 ** min(len(self.bits), _CELL_BITS)
        return np.maximum(self.histogram - mean - 3 * np.sqrt(mean), 0)

    @cached_property
    def _cell_costs(self) -> np.ndarray:
        probe_costs = (
            _PROBE_COST + self._crowds + self.histogram.sum() / 2 ** len(self.bits)
        )
        cells = np.arange(len(probe_costs))
        zeros = np.zeros_like(probe_costs)
        costs_by_distance = [
            sum(
                (
                    probe_costs[cells ^ mask]
                    for mask in _hash_to_cells(flips, self.bits)
                ),
                zeros,
            )
            for flips in self.flips
        ]
        return np.cumsum(costs_by_distance, axis=0)


def find_hamming_pairs(
    fingerprints: MaterializedFrame, max_distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return all fingerprint pairs ``a < b`` within ``max_distance``, possibly with duplicates.

    ``n_partitions`` affects only performance. By default it is chosen from the fingerprint count.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {N_BITS - 1}, not {max_distance}"
        )
    n_partitions = n_partitions or choose_partition_count(
        fingerprints.n_rows, max_distance
    )
    index_options = {
        "partitions": _build_bit_partitions(fingerprints, n_partitions, max_distance),
        "slice_entries": SLICE_ENTRIES,
    }
    key_schema = "partition int, value bigint, slice int"
    probe_fn = partial(_generate_probes, max_distance=max_distance, **index_options)
    probes = map_batches(fingerprints.frame, probe_fn, f"{key_schema}, a bigint")
    entries = map_batches(
        fingerprints.frame,
        partial(_generate_index_entries, **index_options),
        f"{key_schema}, b bigint",
    )
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return (
        probes.join(entries, _JOIN_KEYS)
        .where((col("a") < col("b")) & within_distance)
        .select("a", "b")
    )


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Narrow partitions need fewer probes, while wide ones produce fewer false-positive candidates.
    """

    def estimate_cost(n_partitions: int) -> float:
        widths = map(len, np.array_split(range(N_BITS), n_partitions))
        allocations = map(len, np.array_split(range(max_distance + 1), n_partitions))
        return sum(
            _hamming_ball_size(width, units - 1)
            * (_PROBE_COST + n_fingerprints / 2**width)
            for width, units in zip(widths, allocations)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, n_rows: int, n_partitions: int
) -> list[np.ndarray]:
    """Build each partition by greedily adding the unassigned bit most correlated with its bits."""
    mean = np.diag(cooccurrences) / max(n_rows, 1)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(
        cooccurrences / max(n_rows, 1) - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for width in map(len, np.array_split(range(N_BITS), n_partitions)):
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid thresholds given ``costs[partition, threshold + 1, fingerprint]``.

    A threshold t uses t + 1 of the ``max_distance + 1`` available units. Dynamic programming over
    the partitions tracks the minimum cost for each unit total, vectorised across fingerprints.
    """
    _, n_totals, n_rows = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((n_totals, n_totals, n_rows), np.inf)
        for units in range(n_totals):
            candidate_costs[units, units:] = min_costs[: n_totals - units] + cost[units]
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    remaining = np.full(n_rows, n_totals - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_rows)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _build_bit_partitions(
    fingerprints: MaterializedFrame, n_partitions: int, max_distance: int
) -> list[BitPartition]:
    """Build the partitions in two full passes: one for bit correlations, one for histograms."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = _bit_matrix(_fingerprints_as_uint64(batch)).astype(np.float64)
        return bits.T @ bits

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        cells_by_group = (
            _hash_to_cells(_fingerprints_as_uint64(batch), bits) for bits in bit_groups
        )
        return np.stack(
            [np.bincount(cells, minlength=1 << _CELL_BITS) for cells in cells_by_group]
        )

    def get_max_threshold(width: int) -> int:
        max_radius = (
            sum(
                _hamming_ball_size(width, t) <= _MAX_PROBES
                for t in range(max_distance + 1)
            )
            - 1
        )
        return max(max_radius, max_distance // n_partitions)

    cooccurrences = sum_over_batches(
        fingerprints.frame, count_cooccurrences, (N_BITS, N_BITS)
    )
    bit_groups = group_correlated_bits(cooccurrences, fingerprints.n_rows, n_partitions)
    histograms = sum_over_batches(
        fingerprints.frame, compute_histograms, (n_partitions, 1 << _CELL_BITS)
    )
    return [
        BitPartition(bits, histogram, get_max_threshold(len(bits)))
        for bits, histogram in zip(bit_groups, histograms)
    ]


def _generate_index_entries(
    batches: Batches, partitions: Sequence[BitPartition], slice_entries: int
) -> Batches:
    for fingerprints in map(_fingerprints_as_uint64, batches):
        for partition_id, partition in enumerate(partitions):
            values = partition.values(fingerprints)
            n_slices = partition.n_slices(values, slice_entries).view(np.uint64)
            yield _build_keyed_batch(
                partition_id,
                values,
                splitmix64(fingerprints) % n_slices,
                "b",
                fingerprints,
            )


def _generate_probes(
    batches: Batches,
    partitions: Sequence[BitPartition],
    slice_entries: int,
    max_distance: int,
) -> Batches:
    for fingerprints in map(_fingerprints_as_uint64, batches):
        costs = np.stack(
            [partition.costs(fingerprints, max_distance) for partition in partitions]
        )
        for partition_id, thresholds in enumerate(allocate_thresholds(costs)):
            partition = partitions[partition_id]
            for distance, flips in enumerate(partition.flips):
                queries = fingerprints[thresholds >= distance]
                n_batches = len(queries) * len(flips) // _PROBES_PER_BATCH + 1
                for chunk in np.array_split(queries, n_batches):
                    values = (partition.values(chunk)[:, None] ^ flips).ravel()
                    probe_indices, slice_ids = expand_counts(
                        partition.n_slices(values, slice_entries)
                    )
                    yield _build_keyed_batch(
                        partition_id,
                        values[probe_indices],
                        slice_ids,
                        "a",
                        chunk.repeat(len(flips))[probe_indices],
                    )


def _build_keyed_batch(
    partition_id: int,
    values: np.ndarray,
    slice_ids: np.ndarray,
    name: str,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    key_arrays = [
        np.full(len(values), partition_id, np.int32),
        values.view(np.int64),
        slice_ids.astype(np.int32),
    ]
    return pa.record_batch(
        [*key_arrays, fingerprints.view(np.int64)], [*_JOIN_KEYS, name]
    )


def _hash_to_cells(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """XOR-fold the given bits into a cell index, so that ``cell(a ^ b) == cell(a) ^ cell(b)``."""
    bit_weights = 1 << np.arange(len(bits)) % _CELL_BITS
    return np.bitwise_xor.reduce(_bit_matrix(values)[:, bits] * bit_weights, axis=1)


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    as_bytes = values.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(len(values), N_BITS)


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))
