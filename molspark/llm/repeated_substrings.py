"""Exact substring deduplication across a corpus (Lee et al., 2022).

A *window* is the ``length`` bytes starting at a position, i.e. a suffix truncated to the match
length. In a suffix array equal windows are adjacent, and all but the earliest are duplicates. A
global suffix array would shuffle many times the corpus size, so the suffixes are bucketed first:

1. A window's *anchor* (minimizer) is its short substring with the lowest hash. Equal windows have
   equal anchors, and consecutive windows usually share one, forming a *piece*. Counting anchors
   identifies the candidate ranges that may contain a duplicate.
2. Only candidate ranges are shuffled. They are split by content-defined chunking so that equal
   chunks can be deduplicated, and the remaining pieces are bucketed by anchor. Skewed buckets are
   split again with longer anchors, so that every bucket fits in a task.
3. ``suffix_sort`` sorts each bucket's suffixes, and the earliest in each run of equal windows is
   the first occurrence. All other windows in the candidate ranges are duplicates.

Anchors are used only for partitioning; windows are always compared byte for byte.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from molspark.functions.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    rebatch_by_key,
)
from molspark.kernels.arrays import (
    to_list_array,
    factorize_hashes,
    expand_counts,
    flatten_bytes,
    splitmix64,
    counts_to_offsets,
    run_starts,
)
from molspark.llm import text
from molspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    Annotator,
    document_key,
    text_or_empty,
)
from molspark.llm.suffix_sort import sort_suffixes
from molspark.operators.joins import lookup_join, selective_join
from molspark.runtime import stage, stage_as_table

# Maximum number of distinct pieces sorted in one bucket.
BUCKET_PIECES = 4096
# Anchor lengths as fractions of the window length: the default, then fallbacks for skewed buckets.
_ANCHOR_SHARES = (0.32, 0.84, 1.0)
# Number of anchors a task counts in memory at a time.
BIN_ANCHORS = 1_000_000
# Shuffle record for an anchor. The hash is cut to 32 bits: a collision only adds a candidate.
_OCCURRENCE_DTYPE = np.dtype(
    {
        "names": ["anchor", "repeated", "n_windows", "start", *DOCUMENT_KEY_COLUMNS],
        "formats": ["<u4", "?", "<u2", "<i4", "<i8", "<i8"],
    }
)
_BIN_ASSIGNMENT_BLOCK_SIZE = 256
_MAX_WINDOW_LENGTH = 2**15 - 1
_PIECES_PER_CHUNK = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RANGE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
_CHUNK_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, bytes binary"


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also starts earlier.

    Earlier means in an earlier document or at a lower offset in the same one. Matches may overlap,
    never cross documents, and are found in the original input. Adds ``removed_spans`` (maximal
    runs, as byte ``start`` and exclusive ``end``), ``kept_bytes``, and ``kept_text``, in which a
    partially removed character becomes U+FFFD.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document, so they do not match each other and get the same result. Null ids sort last.
    """
    if not 1 <= length <= _MAX_WINDOW_LENGTH:
        raise ValueError(f"length must be from 1 to {_MAX_WINDOW_LENGTH}, not {length}")
    anchor_lengths = sorted(
        {max(round(fraction * length), 1) for fraction in _ANCHOR_SHARES}
    )
    texts = docs.where(octet_length("text") >= length).select(*document_key(), "text")
    candidates = stage(_find_candidate_ranges(texts, length, anchor_lengths[0]))

    chunks = _distinct_chunks(
        selective_join(texts, candidates, DOCUMENT_KEY_COLUMNS),
        length,
        anchor_lengths[0],
    )
    buckets = _build_bounded_buckets(chunks, length, anchor_lengths).repartition(
        "anchor"
    )
    sorted_pieces = buckets.sortWithinPartitions(
        "anchor", *DOCUMENT_KEY_COLUMNS, "start"
    )
    first_occurrences = map_batches(
        sorted_pieces, partial(_find_first_occurrences, length=length), _RANGE_SCHEMA
    )
    duplicates = _subtract_ranges(first_occurrences, candidates.frame)

    annotator = Annotator(docs)
    (borders,) = annotator.look_up(
        document_key(), duplicates.where(size("borders") > 0), sparse=True
    )
    remove_windows_udf = text.make_text_udf(
        "remove_windows",
        partial(_remove_windows, length=length),
        "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>",
    )
    result = annotator.compute(
        remove_windows_udf(when(borders.isNotNull(), col("text")), borders)
    )
    kept_bytes = when(borders.isNull(), text_or_empty().cast("binary")).otherwise(
        result["kept"]
    )
    kept_text = make_valid_utf8(kept_bytes.cast("string"))
    return annotator.finish(
        removed_spans=result["spans"], kept_bytes=kept_bytes, kept_text=kept_text
    )


def _find_candidate_ranges(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return each document's ranges of windows with a non-unique anchor, as ``borders``."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_anchors = 2 * n_bytes // (length - anchor_length + 2)
    n_bins = (n_anchors // (n_partitions * BIN_ANCHORS) + 1) * n_partitions

    def emit_occurrences(batches: Batches) -> Batches:
        pieces = (
            _AnchoredPieces(block, length, anchor_length)
            for block in _extract_range_bytes(batches, length)
        )
        for locations in coalesce_batches(
            map(_AnchoredPieces.places, pieces), BIN_ANCHORS
        ):
            yield _pack_occurrences_by_bin(locations, n_bins)

    # A task's output depends on its row order, which must be deterministic across retries.
    full_range = F.array(lit(0), octet_length("text") - length + 1)
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).withColumn(
        "borders", full_range
    )
    packed_occurrences = map_batches(
        sorted_texts, emit_occurrences, "bin int, sightings binary"
    )
    by_bin = packed_occurrences.repartitionById(
        n_partitions, "bin"
    ).sortWithinPartitions("bin")
    return _merge_ranges(map_batches(by_bin, _filter_repeated_anchors, _RANGE_SCHEMA))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``borders`` array."""
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    distinct_ranges = collect_set(struct("start", "end"))
    sorted_bounds = (
        sort_array(distinct_ranges[name]).alias(f"{name}s") for name in ("start", "end")
    )
    borders = sort_array(concat(merged_starts, merged_ends)).alias("borders")
    return (
        ranges.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*sorted_bounds)
        .select(*DOCUMENT_KEY_COLUMNS, borders)
    )


def _pack_occurrences_by_bin(locations: pa.RecordBatch, n_bins: int) -> pa.RecordBatch:
    """Pack anchor occurrences into one row per bin.

    If an anchor already repeats within this batch, only one representative goes to its hash bin.
    The rest are known repeats and are distributed evenly, so that common passages cause no skew.
    """
    hashes = splitmix64(locations["anchor"].to_numpy())
    codes, representatives = factorize_hashes(hashes)
    occurrences = np.empty(len(locations), _OCCURRENCE_DTYPE)
    for name in ("n_windows", "start", *DOCUMENT_KEY_COLUMNS):
        occurrences[name] = locations[name].to_numpy()
    occurrences["anchor"] = hashes
    occurrences["repeated"] = (
        np.bincount(codes, locations["n_places"].to_numpy())[codes] > 1
    )

    bin_hashes = splitmix64(
        hashes.sum()
        + np.arange(len(locations), dtype=np.uint64) // _BIN_ASSIGNMENT_BLOCK_SIZE
    )
    bin_hashes[representatives] = hashes[representatives]
    bins = (bin_hashes >> np.uint64(32)).view(np.int64) % n_bins
    order = np.sort(bins << 32 | np.arange(len(bins))) & 0xFFFFFFFF
    bin_starts = np.flatnonzero(run_starts(bins[order]))
    byte_offsets = np.append(bin_starts, len(order)) * _OCCURRENCE_DTYPE.itemsize
    packed = text.iter_slices(
        occurrences.take(order).tobytes(), byte_offsets[:-1], byte_offsets[1:]
    )
    columns = [bins[order[bin_starts]].astype(np.int32), pa.array(packed, pa.binary())]
    return pa.record_batch(columns, ["bin", "sightings"])


def _filter_repeated_anchors(parcels: Batches) -> Batches:
    for batch in rebatch_by_key(text.split_into_blocks(parcels, "sightings"), "bin"):
        occurrences = flatten_bytes(batch["sightings"])[0].view(_OCCURRENCE_DTYPE)
        codes, _ = factorize_hashes(
            occurrences["anchor"].astype(np.uint64) << np.uint64(32)
        )
        repeated = occurrences[
            occurrences["repeated"] | (np.bincount(codes)[codes] > 1)
        ]
        columns = {
            name: repeated[name].copy() for name in (*DOCUMENT_KEY_COLUMNS, "start")
        }
        yield pa.record_batch(
            columns | {"end": repeated["start"] + repeated["n_windows"]}
        )


def _distinct_chunks(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def split_into_chunks(batches: Batches) -> Batches:
        for block in _extract_range_bytes(batches, length):
            yield _AnchoredPieces(block, length, anchor_length).chunks()

    return _deduplicate_chunks(map_batches(texts, split_into_chunks, _CHUNK_SCHEMA))


def _build_bounded_buckets(
    chunks: DataFrame, length: int, anchor_lengths: list[int]
) -> DataFrame:
    """Return pieces covering each window's first occurrence, at most ``BUCKET_PIECES`` per anchor.

    The last anchor is the whole window, so any bucket still oversized by then holds equal windows.
    """

    def split_into_pieces(
        batches: Batches, anchor_length: int, with_bytes: bool
    ) -> Batches:
        for block in text.split_into_blocks(batches, "bytes"):
            pieces = _AnchoredPieces(block, length, anchor_length)
            yield (
                pieces.contents() if with_bytes else pieces.places().select(["anchor"])
            )

    bounded_dfs = []
    schema = f"{_CHUNK_SCHEMA}, anchor bigint"
    for anchor_length in anchor_lengths:
        kernel = partial(split_into_pieces, anchor_length=anchor_length)
        anchors = map_batches(
            chunks, partial(kernel, with_bytes=False), "anchor bigint"
        )
        skewed_anchors = stage(
            anchors.groupBy("anchor").count().where(col("count") > BUCKET_PIECES)
        )
        pieces = map_batches(chunks, partial(kernel, with_bytes=True), schema)
        if skewed_anchors.n_rows == 0:
            return reduce(DataFrame.unionByName, bounded_dfs, pieces)
        bounded_dfs.append(lookup_join(pieces, skewed_anchors, ["anchor"], "left_anti"))
        chunks = _deduplicate_chunks(
            selective_join(pieces, skewed_anchors, ["anchor"], "left_semi")
        )
    return reduce(DataFrame.unionByName, bounded_dfs, chunks)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    location_cols = [*DOCUMENT_KEY_COLUMNS, "start"]
    content_cols = chunks.drop(*location_cols).columns
    earliest = chunks.groupBy(content_cols).agg(
        F.min(struct(*location_cols)).alias("place")
    )
    return stage_as_table(earliest.select("place.*", *content_cols)).frame


def _subtract_ranges(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Subtract the inner ranges from the outer ones. Boundaries that appear twice cancel out."""
    borders = col("borders")

    def is_unique(border: Column, i: Column) -> Column:
        prev_border = get(borders, i - 1)
        next_border = get(borders, i + 1)
        return ~border.eqNullSafe(prev_border) & ~border.eqNullSafe(next_border)

    combined = outer.union(inner.select(*DOCUMENT_KEY_COLUMNS, F.array("start", "end")))
    sorted_borders = sort_array(flatten(collect_list(borders))).alias("borders")
    return (
        combined.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sorted_borders)
        .withColumn("borders", F.filter(borders, is_unique))
    )


def _boundaries_to_ranges(
    borders: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each range."""
    start, end = borders.flatten().to_numpy().astype(np.int64).reshape(-1, 2).T
    return pc.list_parent_indices(borders).to_numpy()[::2], start, end


def _extract_range_bytes(batches: Batches, length: int) -> Batches:
    """Yield the ``bytes`` covered by each range of windows, splitting long ranges into segments."""
    for block in text.split_into_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        row, start, end = _boundaries_to_ranges(block["borders"])
        range_idx, segment_idx = expand_counts(-((start - end) // text.BLOCK_BYTES))
        row = row[range_idx]
        start = start[range_idx] + segment_idx * text.BLOCK_BYTES
        stop = np.minimum(start + text.BLOCK_BYTES, end[range_idx]) + length - 1
        slices = text.iter_slices(
            data.tobytes(), offsets[row] + start, offsets[row] + stop
        )
        segments = _build_document_batch(
            block, row, start=start, bytes=pa.array(slices, pa.binary())
        )
        yield from text.split_into_blocks([segments], "bytes")


class _AnchoredPieces:
    """A block of text segments, split into pieces wherever the window anchor changes."""

    def __init__(self, segments: pa.RecordBatch, length: int, anchor_length: int):
        self.stretches, self.length = segments, length
        self.data, offsets = flatten_bytes(segments["bytes"])
        hashes = (
            text.rolling_hashes(self.data.astype(np.uint64), anchor_length)
            * _HASH_MULTIPLIER
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = text.rolling_min(indexed_hashes, length - anchor_length + 1)
        is_boundary = run_starts(minimizers)
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:-1] - length + 1] = True
        start = np.flatnonzero(is_boundary)
        end = np.append(start[1:], len(is_boundary))
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start + length <= offsets[row + 1]
        start = start[in_bounds]
        end = end[in_bounds]
        row = row[in_bounds]
        anchor = hashes[minimizers[start] & _POSITION_MASK].view(np.int64)

        # In periodic text the same anchor recurs every few bytes; merge those pieces.
        is_run_start = run_starts(anchor) | run_starts(row)
        offset_in_run = start - np.maximum.accumulate(start * is_run_start)
        first = np.flatnonzero(is_run_start | run_starts(offset_in_run // length))
        self.n_places = np.diff(first, append=len(start))
        self.row, self.anchor = row[first], anchor[first]
        self.start, self.end = start[first], end[first + self.n_places - 1]
        self.place = (
            self.start + (segments["start"].to_numpy() - offsets[:-1])[self.row]
        )

    def places(self) -> pa.RecordBatch:
        counts = {"n_windows": self.end - self.start, "n_places": self.n_places}
        locations = _build_document_batch(
            self.stretches, self.row, start=self.place, **counts
        )
        return locations.append_column("anchor", pa.array(self.anchor))

    def contents(self) -> pa.RecordBatch:
        return self._runs(np.arange(len(self.row))).append_column(
            "anchor", pa.array(self.anchor)
        )

    def chunks(self) -> pa.RecordBatch:
        """Group pieces into content-defined chunks, so repeated text splits at the same anchors."""
        is_chunk_start = run_starts(self.row) | (
            splitmix64(self.anchor) % _PIECES_PER_CHUNK == 0
        )
        return self._runs(np.flatnonzero(is_chunk_start))

    def _runs(self, first_piece: np.ndarray) -> pa.RecordBatch:
        stop = self.end[np.append(first_piece[1:], len(self.row)) - 1] + self.length - 1
        slices = pa.array(
            text.iter_slices(self.data.tobytes(), self.start[first_piece], stop),
            pa.binary(),
        )
        return _build_document_batch(
            self.stretches,
            self.row[first_piece],
            start=self.place[first_piece],
            bytes=slices,
        )


def _find_first_occurrences(batches: Batches, length: int) -> Batches:
    """Yield ranges of first-occurrence windows. Pieces must be sorted by anchor and location."""
    for pieces in rebatch_by_key(text.split_into_blocks(batches, "bytes"), "anchor"):
        pieces = pieces.take(pc.index_in(pieces["bytes"].unique(), pieces["bytes"]))
        data, offsets = flatten_bytes(pieces["bytes"])
        piece_idx, window_idx = expand_counts(np.diff(offsets) - length + 1)
        is_bucket_start = run_starts(pieces["anchor"].to_numpy()[piece_idx])
        order, is_group_start = sort_suffixes(
            data.tobytes(), offsets[piece_idx] + window_idx, is_bucket_start, length
        )
        is_first = np.zeros(len(order), bool)
        is_first[order[is_group_start]] = True
        runs = np.flatnonzero(run_starts(is_first) | (window_idx == 0))
        run_start = runs[is_first[runs]]
        run_length = np.diff(runs, append=len(order))[is_first[runs]]
        start = pieces["start"].to_numpy()[piece_idx[run_start]] + window_idx[run_start]
        yield _build_document_batch(
            pieces, piece_idx[run_start], start=start, end=start + run_length
        )


def _build_document_batch(
    source: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Take the given rows' document keys and append ``columns``, casting NumPy arrays to int32."""
    batch = source.select(DOCUMENT_KEY_COLUMNS).take(row_indices)
    for name, values in columns.items():
        array = values if isinstance(values, pa.Array) else pa.array(values, pa.int32())
        batch = batch.append_column(name, array)
    return batch


def _remove_windows(
    texts: pa.Array, borders: pa.ListArray, length: int
) -> pa.StructArray:
    data, offsets = flatten_bytes(texts.fill_null(""))
    row, start, end = _boundaries_to_ranges(borders)
    end = end + length - 1
    is_span_start = run_starts(row) | (start > np.roll(end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    toggles = np.zeros(len(data) + 1, bool)
    toggles[offsets[row] + start] ^= True
    toggles[offsets[row] + end] ^= True
    kept_bytes = data[~np.logical_xor.accumulate(toggles[:-1])]
    n_removed = counts_to_offsets(end - start)[
        np.searchsorted(row, np.arange(len(offsets)))
    ]
    buffers = [
        None,
        pa.py_buffer((offsets - n_removed).astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return text.to_struct_array(
        spans=to_list_array(
            row, text.to_struct_array(start=start, end=end), len(texts)
        ),
        kept=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    )
