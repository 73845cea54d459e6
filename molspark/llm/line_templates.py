"""Remove boilerplate lines shared by many documents, even if they differ by a name or number.

As in the Drain log parser (He et al., 2017), tokens containing a digit are masked, and a
fixed-depth tree assigns each line to a leaf by its token count and leading tokens. Drain then
merges a leaf's lines sequentially, so its result depends on input order. This module instead counts
tokens by position across a leaf's distinct lines: a token is a variable field if it is much less
frequent than most other tokens in its line. This needs only counts and scales to any leaf size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from molspark.functions.batches import (
    Batches,
    prevent_filter_pushdown,
    map_batches,
    rebatch_by_key,
)
from molspark.kernels.arrays import (
    to_list_array,
    factorize_hashes,
    expand_counts,
    splitmix64,
)
from molspark.llm import text
from molspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Annotator,
    content_key,
    document_key,
)
from molspark.operators.joins import lookup_join, selective_join
from molspark.operators.ordering import require_positive
from molspark.runtime import MaterializedFrame, stage, stage_as_table

WILDCARD = "<*>"
# Maximum leaf size, in words, to count in a single task. Larger leaves use a shuffle aggregation.
LEAF_WORDS = 500_000
_NUMBERED_TOKEN = r"(?<!\S)[^\s\d]*+\d\S*+"
_PLAIN_TOKEN = r"(?<!\S)[^\s\d]++(?!\S)"


def remove_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = True,
) -> DataFrame:
    """Remove ``text`` lines whose template occurs in at least ``min_documents`` distinct texts.

    ``similarity`` is the minimum fraction of a line's tokens that stay fixed in its template. With
    ``keep_first``, the earliest document containing a template keeps it, so no template is removed
    from the corpus entirely. Adds ``dropped_lines``, the zero-based numbers of the removed lines.
    All other lines are unchanged.

    Blank lines are always kept, and lines consisting only of numbers are not masked. Null text
    stays null, and null ids sort last. Exact duplicates of a text count once toward
    ``min_documents`` and all produce the same output, so they remain duplicates.
    """
    annotator, dropped_lines, cleaned_text = _plan_line_removal(
        docs, min_documents, leading_tokens, similarity, keep_first
    )
    return annotator.finish(
        text=cleaned_text,
        dropped_lines=coalesce(dropped_lines, array().cast("array<int>")),
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = True,
) -> DataFrame:
    """Like ``remove_recurring_lines``, but omit ``dropped_lines`` and drop rows that lose all words."""
    annotator, dropped_lines, cleaned_text = _plan_line_removal(
        docs, min_documents, leading_tokens, similarity, keep_first
    )
    return annotator.where(
        dropped_lines.isNull() | cleaned_text.rlike(text.WORD_PATTERN),
        text=cleaned_text,
    )


def _plan_line_removal(
    docs: DataFrame,
    min_documents: int,
    leading_tokens: int,
    similarity: float,
    keep_first: bool,
) -> tuple[Annotator, Column, Column]:
    """Return the annotator, the dropped line numbers (null if none) and the cleaned text."""
    require_positive(min_documents=min_documents, leading_tokens=leading_tokens)
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    lines = _parse_lines(docs, leading_tokens)
    occurrences = stage_as_table(lines.withColumn("shape", xxhash64("shape"))).frame
    templates = _learn_templates(lines, occurrences, min_documents, similarity)
    occurrences = lookup_join(occurrences, templates, ["shape"], "left").select(
        *DOCUMENT_KEY_COLUMNS,
        "line_no",
        coalesce("template", "shape").alias("template"),
    )

    per_text = occurrences.groupBy("template", "content").agg(F.min("doc").alias("doc"))
    template_stats = per_text.groupBy("template").agg(
        F.count("*").alias("n_texts"),
        F.min(struct(*DOCUMENT_KEY_COLUMNS))["content"].alias("first"),
    )
    lines_to_drop = selective_join(
        occurrences, template_stats.where(col("n_texts") >= min_documents), ["template"]
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(col("content") != col("first"))
    dropped_indices = sort_array(collect_set("line_no")).alias("numbers")

    annotator = Annotator(docs)
    (dropped_indices,) = annotator.look_up(
        [content_key()],
        lines_to_drop.groupBy("content").agg(dropped_indices),
        sparse=True,
    )
    text_lines = annotator.compute(
        prevent_filter_pushdown(when(dropped_indices.isNotNull(), split("text", "\n")))
    )
    retained_indices = array_except(
        sequence(lit(0), size(text_lines) - 1), dropped_indices
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda i: text_lines[i]), "\n"
    )
    return (
        annotator,
        dropped_indices,
        annotator.compute(prevent_filter_pushdown(coalesce(cleaned_text, col("text")))),
    )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its masked tokens (``shape``) and ``leaf`` key."""
    keyed = docs.select(
        prevent_filter_pushdown(struct(*document_key())).alias("key"), "text"
    )
    lines = keyed.select(
        "key.*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    masked = regexp_replace(line, _NUMBERED_TOKEN, WILDCARD)
    masked = when(line.rlike(r"\d") & line.rlike(_PLAIN_TOKEN), masked).otherwise(line)
    shape = trim(regexp_replace(masked, r"\s(?:\s+|(?<! ))", " "))
    shapes = lines.select(
        *DOCUMENT_KEY_COLUMNS, "line_no", prevent_filter_pushdown(shape).alias("shape")
    )
    n_tokens = octet_length("shape") - octet_length(replace("shape", lit(" "))) + 1
    return (
        shapes.where(col("shape") != "")
        .withColumn("n_tokens", n_tokens)
        .withColumn(
            "leaf", xxhash64("n_tokens", substring_index("shape", " ", leading_tokens))
        )
    )


def _learn_templates(
    lines: DataFrame, occurrences: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Map the hash of each shape that has variable fields to the hash of its ``template``."""
    leaves = occurrences.groupBy("leaf").agg(
        (F.count("*") >= min_documents).alias("frequent"),
        (F.min("shape") != F.max("shape")).alias("varied"),
        (F.sum("n_tokens") > LEAF_WORDS).alias("crowded"),
    )
    leaves = stage(leaves.where("frequent AND varied").select("leaf", "crowded"))
    shapes = selective_join(lines.select("leaf", "shape"), leaves, ["leaf"]).distinct()

    n_fixed = greatest(ceil(size("votes") * similarity - 1e-9), lit(1)).cast("int")
    reference_count = element_at(sort_array("votes", asc=False), n_fixed)
    with_counts = _with_token_counts(shapes, leaves).withColumn(
        "typical", prevent_filter_pushdown(reference_count)
    )

    def is_variable(count: Column) -> Column:
        return 2 * count <= col("typical")

    def mask_if_variable(token: Column, count: Column) -> Column:
        return when(is_variable(count), WILDCARD).otherwise(token)

    template_tokens = zip_with(split("shape", " "), "votes", mask_if_variable)
    return with_counts.where(is_variable(array_min("votes"))).select(
        xxhash64("shape").alias("shape"),
        xxhash64(array_join(template_tokens, " ")).alias("template"),
    )


def _with_token_counts(shapes: DataFrame, leaves: MaterializedFrame) -> DataFrame:
    """For each token of each shape, count the leaf's shapes with that token at that position."""
    has_large_leaves = not leaves.frame.where("crowded").isEmpty()
    if has_large_leaves:
        shapes = stage_as_table(shapes).frame
    by_leaf = (
        shapes.where("NOT crowded").repartition("leaf").sortWithinPartitions("leaf")
    )
    counts = map_batches(
        by_leaf, _count_tokens_by_position, "shape string, votes array<bigint>"
    )
    return (
        counts.union(_count_tokens_with_shuffle(shapes.where("crowded")))
        if has_large_leaves
        else counts
    )


def _count_tokens_by_position(batches: Batches) -> Batches:
    for shapes in rebatch_by_key(text.split_into_blocks(batches, "shape"), "leaf"):
        block = text.TextBlock(shapes["shape"])
        tokens = block.words()
        row, position = expand_counts(tokens.counts)
        field_ids, _ = factorize_hashes(
            block.hashes(tokens) ^ splitmix64(shapes["leaf"].to_numpy()[row] + position)
        )
        counts = to_list_array(row, np.bincount(field_ids)[field_ids], shapes.num_rows)
        yield shapes.select(["shape"]).append_column("votes", counts)


def _count_tokens_with_shuffle(shapes: DataFrame) -> DataFrame:
    keyed = shapes.select(
        "leaf", "shape", prevent_filter_pushdown(xxhash64("shape")).alias("key")
    )
    tokens = keyed.select(
        "key", "leaf", posexplode(split("shape", " ")).alias("nth", "token")
    )
    fields = tokens.select(
        "key", "nth", xxhash64("leaf", "nth", "token").alias("field")
    )
    repeated_fields = fields.groupBy("field").count().where(col("count") > 1)
    with_counts = lookup_join(fields, repeated_fields, ["field"], "left").fillna(
        {"count": 1}
    )
    ordered_counts = sort_array(collect_list(struct("nth", "count")))["count"]
    counts_by_shape = with_counts.groupBy("key").agg(ordered_counts.alias("votes"))
    return keyed.join(counts_by_shape, "key").select("shape", "votes")
