"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated, ``pigeonhole`` finds all pairs within the Hamming distance threshold,
and each connected component forms a duplicate group. Grouping never shuffles the document text.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from molspark.functions.keys import ColumnOrName
from molspark.kernels.arrays import expand_counts, counts_to_offsets
from molspark.llm import text
from molspark.llm.frames import DOCUMENT_KEY_COLUMNS, Annotator, document_key
from molspark.llm.pigeonhole import find_hamming_pairs
from molspark.operators.graphs import connected_components, sparsify_edges
from molspark.operators.joins import lookup_join
from molspark.operators.ordering import require_positive
from molspark.runtime import materialize, stage

_HASH_SEED = 42
# Eight counters are packed into one 64-bit integer, so each can count at most this many hashes.
_COUNTER_LIMIT = 255
_LOWEST_BITS = np.uint64(0x0101010101010101)


def simhash(column: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a bigint: the bits set in over half the XXH64 shingle hashes.

    A-Z are lowercased, and a shingle's words are joined by one space. Repeated shingles count every
    time, a text shorter than ``shingle_words`` is one shingle, and a text with no words gives 0.
    """
    require_positive(shingle_words=shingle_words)
    kernel = partial(_compute_simhashes, shingle_words=shingle_words)
    return text.make_text_udf("simhash", kernel, "bigint")(column)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts
    have fingerprint 0 and are linked as usual. Duplicate rows are kept and count towards the size.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group: the earliest document.

    If that document has several rows, keep the one whose JSON representation sorts first.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance).where(
        col("group_size") > 1
    )
    is_first = bool_and(struct(*DOCUMENT_KEY_COLUMNS) == col("first")).alias("is_first")
    doc_counts = members.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        is_first, count("*").alias("n_rows")
    )
    duplicates = stage(
        doc_counts.where(~col("is_first") | (col("n_rows") > 1)).drop("n_rows")
    )

    annotator = Annotator(docs)
    (is_tied_first,) = annotator.look_up(document_key(), duplicates, sparse=True)
    unique_rows = annotator.where(is_tied_first.isNull())
    if duplicates.frame.where("is_first").isEmpty():
        return unique_rows
    tied_rows = annotator.where(is_tied_first).select(
        *document_key(), struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and group aggregates (null for singleton groups)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select("doc_id", *document_key(), fingerprint))
    fingerprints = stage(hashed_docs.select("fingerprint").distinct())
    components = connected_components(
        sparsify_edges(find_hamming_pairs(fingerprints, max_distance))
    )
    hashed_docs = lookup_join(
        hashed_docs, components.renamed("fingerprint", "group"), ["fingerprint"], "left"
    )
    hashed_docs = hashed_docs.withColumn("group", coalesce("group", "fingerprint"))
    groups = hashed_docs.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
        count("*").alias("group_size"),
    )
    return lookup_join(
        hashed_docs, groups.where(col("group_size") > 1), ["group"], "left"
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    block = text.TextBlock(texts, lower_case=True)
    words = block.words()
    # Normalize separators to one space after each word, so every shingle is a contiguous slice.
    keep_mask = block.marks(text.WORD_BYTES).copy()
    normalized = block.data.copy()
    keep_mask[words.end], normalized[words.end] = True, ord(" ")
    word_starts = counts_to_offsets(words.end - words.start + 1)

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row, shingle_idx = expand_counts(n_shingles)
    first_word = words.offsets[row] + shingle_idx
    end_word = np.minimum(first_word + shingle_words, words.offsets[row + 1])
    shingles = text.iter_slices(
        normalized[keep_mask].tobytes(),
        word_starts[first_word],
        word_starts[end_word] - 1,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(row)
    )

    chunk_starts = np.flatnonzero(shingle_idx % _COUNTER_LIMIT == 0)
    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for bit in range(8):
        counters = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOWEST_BITS, chunk_starts
        )
        np.add.at(
            bit_counts[:, :, bit],
            row[chunk_starts],
            counters.view(np.uint8).reshape(-1, 8),
        )
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
