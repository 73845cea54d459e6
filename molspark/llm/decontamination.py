"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their offsets. A
document span matches the window if it contains a given fraction of those shingles. With a window's
n shingles sorted by ascending corpus frequency, any span that contains k of them must contain one
of the first n - k + 1, so only that prefix is joined with the corpus. Each join match determines a
candidate alignment. Candidates are pruned by length and position, then verified word by word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    zeroifnull,
    zip_with,
)

from molspark.functions.batches import Batches, prevent_filter_pushdown, map_batches
from molspark.kernels.arrays import to_list_array, splitmix64
from molspark.llm import text
from molspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    Annotator,
    document_key,
    text_or_empty,
)
from molspark.operators.joins import lookup_join
from molspark.operators.ordering import require_positive
from molspark.runtime import MaterializedFrame, materialize, stage

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = text.byte_class(f"{_WORD_PATTERN}|[A-Z]")
# The pre-join Bloom filter uses one 64-bit word per token, clamped to between 128 KB and 32 MB.
_FILTER_BITS = range(14, 23)
_PROBE_SHIFTS = (40, 46, 52)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Annotate each document with the spans that match ``benchmark(item_id, text)``.

    Matching lowercases A-Z and ignores punctuation. A window is ``window_words`` consecutive words
    of an item, or the whole item if it is shorter. It matches a span of equal length that has at
    least ``min_containment`` of its shingles at the same offsets; 1 requires an exact match. Adds
    ``n_words``, ``hit_spans`` (merged ranges of matched words, zero-based and end-exclusive),
    ``n_hit`` (their total length), the sorted ``item_ids``, and ``contaminated``.

    Null and empty texts in either input have no words. Duplicate items count once. An item with a
    null id still produces matches but is omitted from ``item_ids``. Each row is evaluated on its
    own text, regardless of its id.
    """
    annotator = Annotator(docs)
    hits = _find_contaminated_spans(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    spans, item_ids = annotator.look_up(document_key(), hits, sparse=True)
    n_words = annotator.compute(text.word_count("text", _WORD_BYTES))
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotator.finish(
        n_words=n_words,
        hit_spans=coalesce(spans, array().cast(_SPANS_TYPE)),
        n_hit=zeroifnull(n_hit),
        item_ids=coalesce(item_ids, array().cast(hits.schema["item_ids"].dataType)),
        contaminated=spans.isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    annotator = Annotator(docs)
    hits = _find_contaminated_spans(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    hit_flags = hits.select(*DOCUMENT_KEY_COLUMNS, lit(True).alias("hit"))
    (hit,) = annotator.look_up(document_key(), hit_flags, sparse=True)
    return annotator.where(hit.isNull())


def _find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Return the matched ``spans`` and ``item_ids`` for each contaminated document."""
    require_positive(window_words=window_words, shingle_words=shingle_words)
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    texts = docs.select(*document_key(), "text")
    windows = _build_benchmark_windows(
        benchmark, window_words, min(shingle_words, window_words)
    )
    n_needed = greatest(ceil(F.size("tokens") * min_containment - 1e-9), lit(1))
    windows = materialize(windows.withColumn("n_needed", n_needed.cast("int")))

    prefixes = stage(
        _select_prefix_tokens(windows, _count_corpus_tokens(texts, windows))
    )
    probe_fn = partial(
        _generate_probes,
        wanted=_TokenBloomFilter.of(prefixes),
        window_words=window_words,
    )
    schema = "token bigint, position bigint, n_words bigint, context_start bigint, context string"
    probes = map_batches(texts, probe_fn, f"{DOCUMENT_KEY_SCHEMA}, {schema}")
    matches = _verify_matches(lookup_join(probes, prefixes, ["token"]))

    per_window = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "window").agg(
        collect_set("span").alias("spans")
    )
    with_item_ids = lookup_join(
        per_window, windows.select("window", "item_ids"), ["window"]
    )
    aggregations = (
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        sort_array(flatten(collect_list("spans"))).alias("spans"),
    )
    per_document = with_item_ids.groupBy(*DOCUMENT_KEY_COLUMNS).agg(*aggregations)
    return _merge_overlapping_spans(per_document).select(
        *DOCUMENT_KEY_COLUMNS, "spans", "item_ids"
    )


def _words(column: Column) -> Column:
    lowercased = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each distinct ``window`` with its item ids, shingle ``width`` and hashed ``tokens``."""
    kernel = partial(_hash_item_shingles, shingle_words=shingle_words)
    tokens = text.make_text_udf("shingle_tokens", kernel, "array<bigint>")("text")
    items = benchmark.select(
        "item_id", "text", prevent_filter_pushdown(tokens).alias("tokens")
    )
    items = items.where(F.size("tokens") > 0)
    items = items.withColumn("words", prevent_filter_pushdown(_words(text_or_empty())))

    def build_window(start: Column) -> Column:
        return struct(
            array_join(F.slice("words", start, window_words), " ").alias("window"),
            F.slice("tokens", start, window_words - shingle_words + 1).alias("tokens"),
            least(F.size("words"), lit(shingle_words)).alias("width"),
        )

    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = items.select("item_id", inline(transform(starts, build_window)))
    return windows.groupBy("window", "tokens", "width").agg(
        collect_set("item_id").alias("item_ids")
    )


def _count_corpus_tokens(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the corpus frequency of each benchmark token, omitting tokens that never occur."""
    tokens = stage(windows.select(explode("tokens").alias("token"), "width").distinct())
    bloom_filter = _TokenBloomFilter.of(tokens)

    def count_tokens(batches: Batches) -> Batches:
        for batch in text.split_into_blocks(batches):
            block = text.TextBlock(batch["text"], lower_case=True)
            for _, _, candidates in bloom_filter.search(
                block, block.words(_WORD_BYTES)
            ):
                yield pa.record_batch(
                    list(np.unique(candidates, return_counts=True)), ["token", "n"]
                )

    partial_counts = map_batches(
        texts.select("text"), count_tokens, "token bigint, n bigint"
    )
    true_positives = lookup_join(partial_counts, tokens, ["token"], "left_semi")
    return true_positives.groupBy("token").agg(F.sum("n").alias("frequency"))


def _select_prefix_tokens(windows: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Select each window's rarest tokens as its prefix.

    Tokens absent from the corpus count toward the prefix length but are dropped before the join.
    """
    window_columns = ["window", "width", "n_needed"]
    shingles = windows.select(
        *window_columns, posexplode("tokens").alias("offset", "token")
    )
    with_frequency = lookup_join(shingles, token_counts, ["token"], "left").fillna(
        {"frequency": 0}
    )
    by_frequency = sort_array(collect_list(struct("frequency", "token", "offset")))
    prefix = F.slice(by_frequency, 1, count("*").cast("int") - col("n_needed") + 1)
    prefixes = (
        with_frequency.groupBy(*window_columns)
        .agg(prefix.alias("prefix"))
        .select(*window_columns, inline("prefix"))
    )
    return prefixes.where(col("frequency") > 0).drop("frequency")


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Keep in-bounds candidates that meet the containment threshold, and add their ``span``."""
    expected_words = split("window", " ")
    size = F.size(expected_words)
    start = col("position") - col("offset")
    in_bounds = (
        (size <= col("n_words")) & (start >= 0) & (start + size <= col("n_words"))
    )
    slice_start = greatest(start - col("context_start"), lit(0)).cast("int") + 1
    word_matches = zip_with(
        F.slice(_words(col("context")), slice_start, size),
        expected_words,
        lambda a, b: a == b,
    )
    shingle_starts = sequence(lit(1), size - col("width") + 1)
    matched_shingles = F.filter(
        shingle_starts, lambda i: array_min(F.slice("same", i, col("width")))
    )
    return (
        candidates.where(in_bounds)
        .withColumn("same", prevent_filter_pushdown(word_matches))
        .where(F.size(matched_shingles) >= col("n_needed"))
        .withColumn("span", struct(start.alias("start"), (start + size).alias("end")))
    )


def _merge_overlapping_spans(hits: DataFrame) -> DataFrame:
    covered = flatten(
        transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
    )
    positions = col("covered")
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    merged_spans = zip_with(
        starts, inclusive_ends, lambda start, end: struct(start, end + 1)
    )
    hits = hits.withColumn(
        "covered", prevent_filter_pushdown(sort_array(array_distinct(covered)))
    )
    return hits.withColumn("spans", merged_spans.cast(_SPANS_TYPE))


@dataclass(frozen=True)
class _TokenBloomFilter:
    """A bounded-size Bloom filter that prunes most corpus shingles before the join."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, tokens: MaterializedFrame) -> _TokenBloomFilter:
        n_slots = 1 << int(
            np.clip(tokens.n_rows.bit_length(), _FILTER_BITS[0], _FILTER_BITS[-1])
        )
        mask = " | ".join(
            f"shiftleft(1L, int((token >> {shift}) & 63))" for shift in _PROBE_SHIFTS
        )
        slot = col("token").bitwiseAND(n_slots - 1).alias("slot")
        slot_masks = (
            tokens.frame.groupBy(slot).agg(bit_or(expr(mask)).alias("bits")).toArrow()
        )
        bits = np.zeros(n_slots, np.int64)
        bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(bits, sorted(tokens.frame.agg(collect_set("width")).first()[0]))

    def search(
        self, block: text.TextBlock, words: text.Spans
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start word indices and tokens of shingles passing the filter."""
        hashes = block.hashes(words)
        for width in self.widths:
            starts = words.window_starts(width)
            tokens = _hash_shingles(hashes, width)[starts]
            for shift in _PROBE_SHIFTS:
                slots = self.bits[tokens & (len(self.bits) - 1)]
                hit_indices = np.flatnonzero(slots >> (tokens >> shift & 63) & 1)
                starts = starts[hit_indices]
                tokens = tokens[hit_indices]
            yield width, starts, tokens


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    return splitmix64(text.rolling_hashes(word_hashes, width)).view(np.int64)


def _hash_item_shingles(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    block = text.TextBlock(texts, lower_case=True)
    words = block.words(_WORD_BYTES)
    hashes = block.hashes(words)
    widths = np.minimum(words.counts, shingle_words)[words.row]
    tokens = np.zeros(len(hashes), np.int64)
    is_start = np.zeros(len(hashes), bool)
    for width in np.unique(widths):
        starts = words.window_starts(width)
        starts = starts[widths[starts] == width]
        tokens[starts], is_start[starts] = _hash_shingles(hashes, width)[starts], True
    return to_list_array(words.row[is_start], tokens[is_start], len(texts))


def _generate_probes(
    batches: Batches, wanted: _TokenBloomFilter, window_words: int
) -> Batches:
    """Yield candidate prefix shingles with enough context to verify any window containing them."""
    for batch in text.split_into_blocks(batches):
        block = text.TextBlock(batch["text"], lower_case=True)
        words = block.words(_WORD_BYTES)
        for width, starts, tokens in wanted.search(block, words):
            row = words.row[starts]
            context_start = np.maximum(
                starts + width - window_words, words.offsets[row]
            )
            context_end = np.minimum(starts + window_words, words.offsets[row + 1])
            context = text.iter_slices(
                block.raw, words.start[context_start], words.end[context_end - 1]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row) for name in DOCUMENT_KEY_COLUMNS},
                    "token": tokens,
                    "position": starts - words.offsets[row],
                    "n_words": words.counts[row],
                    "context_start": context_start - words.offsets[row],
                    "context": pa.array(context, pa.binary()).view(pa.string()),
                }
            )
