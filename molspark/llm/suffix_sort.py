"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts the suffixes to a shallow depth, which resolves most of them. Groups that
are still tied tend to share much longer prefixes, so each is sorted with a blind trie, using one
comparison per suffix. As in the paper, groups too large for a trie continue with quicksort.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from molspark.kernels.arrays import counts_to_offsets, run_starts
from molspark.llm.text import uint64_windows

SHALLOW_DEPTH = 16
# At this trie size, any root-to-leaf path can be encoded in one 64-bit integer.
TRIE_SIZE = 64
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: bytes, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes. No suffix may be shorter.

    ``is_bucket_start`` marks where each bucket begins in ``starts``. Returns the suffix array as
    indices into ``starts``, and a mask of entries that differ from the previous one. The sort is
    stable.
    """
    order = np.arange(len(starts))
    is_group_start = is_bucket_start.copy()
    trie_positions = _multikey_quicksort(data, starts, order, is_group_start, depth)
    if len(trie_positions):
        group = np.cumsum(is_group_start[trie_positions])
        paths = _BlindTries(
            data, starts[order[trie_positions]], is_group_start[trie_positions], depth
        ).paths()
        permutation = np.lexsort((paths, group))
        order[trie_positions] = order[trie_positions][permutation]
        is_group_start[trie_positions] |= run_starts(paths[permutation])
    return order, is_group_start


def _multikey_quicksort(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Refine ``order`` and ``is_group_start`` in place; return the positions left for trie sorting.

    Each pass partitions every unresolved group three ways around a random pivot's next eight bytes.
    Only the partition equal to the pivot advances to the following bytes.
    """
    keys_at = uint64_windows(data, ">")
    rng = np.random.default_rng(0)
    positions = np.arange(len(order))
    sizes = np.diff(np.flatnonzero(is_group_start), append=len(order))
    prefix_len = np.zeros_like(sizes)
    trie_positions = [positions[:0]]
    while len(positions):
        unresolved = (sizes > 1) & (prefix_len < depth)
        use_trie = unresolved & (prefix_len >= SHALLOW_DEPTH) & (sizes <= TRIE_SIZE)
        trie_positions.append(positions[use_trie.repeat(sizes)])
        active = unresolved & ~use_trie
        positions = positions[active.repeat(sizes)]
        sizes = sizes[active]
        prefix_len = prefix_len[active]

        group = np.arange(len(sizes)).repeat(sizes)
        members = order[positions]
        excess_bits = (8 * np.maximum(prefix_len + 8 - depth, 0)).astype(np.uint64)
        keys = keys_at[starts[members] + prefix_len[group]] >> excess_bits[group]
        pivots = keys[counts_to_offsets(sizes)[:-1] + rng.integers(sizes)][group]
        partition_ids = 3 * group + (keys >= pivots) + (keys > pivots)
        order[positions] = members[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids)
        nonempty = np.flatnonzero(sizes)
        sizes = sizes[nonempty]
        prefix_len = prefix_len[nonempty // 3] + 8 * (nonempty % 3 == 1)
        is_group_start[positions[counts_to_offsets(sizes)[:-1]]] = True
    return np.concatenate(trie_positions)


class _BlindTries:
    """One binary Patricia trie per group. Nodes store only the position of the bit they test.

    Suffix ``i`` owns leaf ``~i`` and internal node ``i``. The node of a group's first suffix is a
    sentinel whose left child is the root. All tries are built in lockstep, one suffix at a time.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, is_group_start: np.ndarray, depth: int
    ):
        self.data = np.frombuffer(data, np.uint8)
        self.starts = starts
        self.n_bits = 8 * depth
        self.prefixes = sliding_window_view(self.data, depth)
        heads = np.flatnonzero(is_group_start)
        sizes = np.diff(heads, append=len(starts))
        self.head = heads.repeat(sizes)
        self.tested = np.zeros(len(starts), np.int64)
        self.children = np.zeros((len(starts), 2), np.int64)
        self.children[heads, 0] = ~heads
        for i in range(1, sizes.max()):
            self._insert(heads[sizes > i] + i)

    def paths(self) -> np.ndarray:
        """Return each suffix's root-to-leaf path as an integer that sorts in suffix order."""
        suffixes = np.arange(len(self.starts))
        return self._descend(suffixes, np.full(len(suffixes), self.n_bits))[2]

    def _insert(self, suffixes: np.ndarray) -> None:
        """Find a leaf by blind search, compare once, and branch at the first mismatched bit."""
        node, side, _ = self._descend(suffixes, np.full(len(suffixes), self.n_bits))
        leaves = ~self.children[node, side]
        diff = self.prefixes[self.starts[suffixes]] ^ self.prefixes[self.starts[leaves]]
        byte_idx = (diff != 0).argmax(axis=1)
        bits = diff[np.arange(len(byte_idx)), byte_idx]
        suffixes = suffixes[bits != 0]
        mismatch_bit = (8 * byte_idx + _LEADING_ZEROS[bits])[bits != 0]

        node, side, _ = self._descend(suffixes, mismatch_bit)
        leaf_side = self._bit(suffixes, mismatch_bit)
        self.tested[suffixes] = mismatch_bit
        self.children[suffixes, leaf_side] = ~suffixes
        self.children[suffixes, 1 - leaf_side] = self.children[node, side]
        self.children[node, side] = suffixes

    def _descend(
        self, suffixes: np.ndarray, stop_bit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last node testing a bit before ``stop_bit``, the side taken, and the path."""
        node = self.head[suffixes]
        side = np.zeros(len(suffixes), np.int64)
        path_bits = np.zeros(len(suffixes), np.int64)
        active = np.arange(len(suffixes))
        for shift in reversed(range(TRIE_SIZE - 1)):
            child = self.children[node[active], side[active]]
            can_descend = (child >= 0) & (self.tested[child] < stop_bit[active])
            active = active[can_descend]
            child = child[can_descend]
            if len(active) == 0:
                break
            node[active], side[active] = child, self._bit(
                suffixes[active], self.tested[child]
            )
            path_bits[active] |= side[active] << shift
        return node, side, path_bits

    def _bit(self, suffixes: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (position >> 3)] >> (7 - (position & 7))
            & 1
        )
