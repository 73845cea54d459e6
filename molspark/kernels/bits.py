"""Arithmetic on batches of bit vectors. Bit i is bit i mod 8 of byte i div 8."""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from molspark.kernels.arrays import to_binary_array, flatten_bytes, counts_to_offsets

SCORE_DECIMALS = 4
SCORE_STEPS = 10**SCORE_DECIMALS
_CACHE_BYTES = 1 << 18
_ROWS_PER_BLOCK = 2048


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a binary column as one row of bytes per value."""
    data, offsets = flatten_bytes(column)
    widths = np.diff(offsets)
    if (widths != widths[:1]).any():
        raise ValueError(
            "bit vectors differ in length; filter out null and damaged ones first"
        )
    return data.reshape(len(widths), widths.max(initial=0))


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a byte matrix to one binary value."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    fixed_width = pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, data]
    )
    return fixed_width.cast(pa.binary())


def as_words(matrix: np.ndarray) -> np.ndarray:
    """View rows of bytes as 64-bit words, padded with zeros."""
    if padding := -matrix.shape[1] % 8:
        matrix = np.pad(matrix, ((0, 0), (0, padding)))
    return np.ascontiguousarray(matrix).view("<u8")


def pack(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1, bitorder="little")


def unpack(matrix: np.ndarray) -> np.ndarray:
    return np.unpackbits(matrix, axis=1, bitorder="little")


def compress_sparse(matrix: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return a bitmap of non-zero bytes and their values; sparse vectors shrink by over half."""
    bitmap = pack(matrix != 0)
    return bitmap, to_binary_array(
        matrix.take(np.flatnonzero(matrix != 0)), counts_to_offsets(popcount(bitmap))
    )


def decompress_sparse(bitmap: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Reconstruct vectors from the bitmap and concatenated bytes of ``compress_sparse``."""
    matrix = np.zeros((len(bitmap), bitmap.shape[1] * 8), np.uint8)
    offset = 0
    for start in range(0, len(matrix), _ROWS_PER_BLOCK):
        positions = np.flatnonzero(
            unpack(bitmap[start : start + _ROWS_PER_BLOCK]).view(bool)
        )
        matrix[start:].reshape(-1)[positions] = data[offset : offset + len(positions)]
        offset += len(positions)
    return matrix


def popcount(matrix: np.ndarray) -> np.ndarray:
    return np.bitwise_count(as_words(matrix)).sum(axis=1, dtype=np.int32)


def find_set_bits(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, position) of every set bit, in ascending order."""
    row = np.repeat(np.arange(len(matrix)), popcount(matrix))
    return row, np.flatnonzero(unpack(matrix).view(bool)) - row * (matrix.shape[1] * 8)


def reduce_over_bits(
    matrix: np.ndarray, table: np.ndarray, ufunc: np.ufunc = np.add, identity: float = 0
) -> np.ndarray:
    """For each vector, reduce the rows of ``table`` selected by its set bits.

    With addition this is a sparse matrix product, which suits fingerprints as most bits are zero.
    Each result, including its rounding, is independent of the other vectors in the batch.
    """
    n_bits, width = table.shape
    padded = np.ascontiguousarray(
        np.vstack([table, np.full(width, identity, table.dtype)])
    )
    result = np.empty((len(matrix), width), table.dtype)
    counts = popcount(matrix)
    order = np.argsort(counts)
    block_size = min(_CACHE_BYTES // padded[0].nbytes + 1, _ROWS_PER_BLOCK)
    for start in range(0, len(matrix), block_size):
        rows = order[start : start + block_size]
        row, position = find_set_bits(matrix[rows])
        gather_indices = np.full((counts[rows[-1]], len(rows)), n_bits)
        gather_indices[
            np.arange(len(row)) - counts_to_offsets(counts[rows])[row], row
        ] = position
        acc = np.full((len(rows), width), identity, table.dtype)
        for indices in gather_indices:
            ufunc(acc, padded.take(indices, axis=0), out=acc)
        result[rows] = acc
    return result


def rounded_ratio(n_intersection: np.ndarray, n_union: np.ndarray) -> np.ndarray:
    """Return ``round(n_intersection / n_union, 4)`` exactly as Python does, and 0 for 0 / 0."""
    side = (int(n_union.max(initial=0)) | 255) + 1
    return _build_ratio_table(side).take(n_intersection * side + n_union)


@cache
def _build_ratio_table(side: int) -> np.ndarray:
    """Build the lookup table row by row; a single pass would take six times the table's memory."""
    table = np.empty((side, side))
    n_union = np.maximum(np.arange(side), 1)
    for n_intersection in range(side):
        table[n_intersection] = _round_exactly(n_intersection, n_union)
    return table.ravel()


def _round_exactly(n_intersection: int, n_union: np.ndarray) -> np.ndarray:
    ratios = n_intersection / n_union
    rounded = np.round(ratios, SCORE_DECIMALS)
    # NumPy scales before rounding, so it can round a double near a tie in the wrong direction.
    is_tie = 2 * SCORE_STEPS * n_intersection % (2 * n_union) == n_union
    rounded[is_tie] = [
        round(ratio, SCORE_DECIMALS) for ratio in ratios[is_tie].tolist()
    ]
    return rounded


def tanimoto(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the rounded row-wise Tanimoto similarity, broadcasting a single-row ``right``."""
    return rounded_ratio(popcount(left & right), popcount(left | right))


def unrounded_lower_bound(threshold: float) -> float:
    """Return a lower bound on similarities that round to at least a positive ``threshold``."""
    return max(threshold - 0.51 / SCORE_STEPS, 1e-9)


def max_pair_distance(popcount_sum: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum Hamming distance of a matching pair with this combined popcount."""
    return popcount_sum * (
        (1 - unrounded_lower_bound(threshold)) / (1 + unrounded_lower_bound(threshold))
    )


def max_distance_for_size(n_set: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum Hamming distance from a vector with ``n_set`` set bits to any match."""
    return np.floor(n_set * (1 / unrounded_lower_bound(threshold) - 1))


def xor_fold(matrix: np.ndarray) -> np.ndarray:
    """XOR-fold each vector into two 64-bit words. Folding never increases Hamming distance."""
    words = as_words(matrix)
    return np.stack(
        [np.bitwise_xor.reduce(words[:, offset::2], axis=1) for offset in (0, 1)],
        axis=1,
    )


class BitVectors:
    """A batch of bit vectors in word-major layout, for repeated comparison with query vectors."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.matrix = as_matrix(column)
        self._words = np.ascontiguousarray(as_words(self.matrix).T)

    @cached_property
    def n_set(self) -> np.ndarray:
        return popcount(self.matrix)

    @cached_property
    def _sketches(self) -> np.ndarray:
        return np.ascontiguousarray(xor_fold(self.matrix).T)

    def at_least(self, query: bytes, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return rows meeting ``threshold`` and their scores. Sketches prune most rows first."""
        vector = np.frombuffer(query, np.uint8)[None]
        max_distance = (
            max_distance_for_size(popcount(vector)[0], threshold)
            if threshold > 0
            else np.inf
        )
        low, high = map(
            np.bitwise_count, map(np.bitwise_xor, self._sketches, xor_fold(vector)[0])
        )
        candidates = np.flatnonzero(low + high <= int(min(max_distance, 128)))
        scores = tanimoto(self.matrix[candidates], vector)
        return candidates[scores >= threshold], scores[scores >= threshold]

    def overlap(self, query: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the popcounts of each vector's intersection and union with ``query``."""
        n_intersection = self._count(np.bitwise_and, query)
        return (
            n_intersection,
            self.n_set + int.from_bytes(query).bit_count() - n_intersection,
        )

    def tanimoto(self, query: bytes) -> np.ndarray:
        return rounded_ratio(*self.overlap(query))

    def hamming(self, query: bytes) -> np.ndarray:
        """Return Hamming distances, computed over as many 64-bit words as ``query`` has."""
        return self._count(np.bitwise_xor, query)

    def _count(self, ufunc: np.ufunc, query: bytes) -> np.ndarray:
        total = np.zeros(len(self.matrix), np.uint16)
        for words, query_word in zip(
            self._words, as_words(np.frombuffer(query, np.uint8)[None])[0]
        ):
            total += np.bitwise_count(ufunc(words, query_word))
        return total.astype(np.int32)
