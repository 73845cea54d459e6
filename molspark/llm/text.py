"""Words, lines and their hashes for a whole block of texts at once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from molspark.functions.batches import Batches
from molspark.functions.keys import ColumnOrName
from molspark.kernels.arrays import (
    expand_counts,
    flatten_bytes,
    splitmix64,
    counts_to_offsets,
    sum_runs,
)
from molspark.runtime import ship_package

# Texts are worked on in blocks of about this size, which keeps the arrays in the processor's cache.
BLOCK_BYTES = 1 << 19
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD_MULTIPLIERS = splitmix64(np.arange(64)) | np.uint64(1)


def byte_class(pattern: str) -> bytes:
    """A translation table that turns the bytes that match into 1 and all others into 0."""
    return bytes(re.fullmatch(pattern, chr(value)) is not None for value in range(256))


WORD_BYTES = byte_class(WORD_PATTERN)
CHARACTER_STARTS = byte_class(r"[^\x80-\xBF]")
# The characters inside words, and the sorts of them whose shares describe a text.
WORD_CHARACTERS = byte_class(r"[^\x20\x09-\x0D\x80-\xBF]")
CAPITALS = byte_class("[A-Z]")
DIGITS = byte_class("[0-9]")
SYMBOLS = byte_class("[#*$%&|<>]")
PUNCTUATION = byte_class(r"[!-/:-@\[-`{-~]")


@dataclass(frozen=True)
class Spans:
    """Byte ranges of a block in order. Text ``i`` has those from ``offsets[i]`` to the next."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The spans that begin ``width`` consecutive spans of one text."""
        last = self.row[width - 1 :]
        return np.flatnonzero(self.row[: len(last)] == last)


class TextBlock:
    """UTF-8 texts end to end, each followed by a line feed so that no word runs into the next."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        data, self.offsets = flatten_bytes(pc.binary_join_element_wise(texts, "", "\n"))
        self.raw = data.tobytes().lower() if lower_case else data.tobytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def marks(self, members: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(members), bool)

    def count(self, members: bytes, starts: np.ndarray) -> np.ndarray:
        """The bytes of a class from each of these rising positions to the next."""
        return np.add.reduceat(self.marks(members), starts, dtype=np.int32).astype(
            np.int64
        )

    def words(self, members: bytes = WORD_BYTES) -> Spans:
        edges = np.flatnonzero(np.diff(self.marks(members), prepend=False))
        return self._spans(edges[0::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of the bytes in each span."""
        sizes = spans.end - spans.start
        n_chunks = (sizes + 7) >> 3
        span, nth = expand_counts(n_chunks)
        chunks = uint64_windows(self.raw, "<")[spans.start[span] + 8 * nth]
        chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[span] - 8 * nth, 8)]
        chunks += nth.view(np.uint64) * _ODD_MULTIPLIERS[0]
        return (
            sum_runs(splitmix64(chunks), counts_to_offsets(n_chunks))
            + sizes.view(np.uint64) * _ODD_MULTIPLIERS[1]
        )

    def _spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        return Spans(start, end, np.searchsorted(start, self.offsets))


def uint64_windows(raw: bytes, byte_order: str) -> np.ndarray:
    """For each position, the eight bytes from there as one number; zeros follow the end."""
    return np.ndarray(len(raw) + 1, f"{byte_order}u8", raw + bytes(8), strides=(1,))


def iter_slices(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes."""
    for step, factor in zip(_doubling_steps(width), _ODD_MULTIPLIERS[2:]):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def split_into_blocks(batches: Batches, column: str = "text") -> Batches:
    """Cut batches into blocks of whole rows by the size of a text column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        borders = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in pairwise(borders.tolist()))


def make_text_udf(
    name: str, kernel: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Make a column function of a kernel that takes a block of texts, then any other columns."""
    ship_package(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), [str(number) for number in range(len(columns))]
        )
        results = [
            pa.array(kernel(*block.columns))
            for block in split_into_blocks([batch], "0")
        ]
        return pa.concat_arrays(results) if results else pa.nulls(0)

    apply.__name__ = name
    return arrow_udf(apply, return_type)


def word_count(column: ColumnOrName, members: bytes = WORD_BYTES) -> Column:
    """The number of words, which are the maximal runs of bytes of a class. Null has none."""

    def count(texts: pa.Array) -> np.ndarray:
        return TextBlock(texts).words(members).counts

    return make_text_udf("count_words", count, "bigint")(column)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
