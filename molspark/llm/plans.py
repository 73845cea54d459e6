"""Run each operator on a data directory with production settings and report one row per input.

Reports contain digests instead of full texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from molspark.llm import chat
from molspark.llm.decontamination import find_contamination
from molspark.llm.frames import text_or_empty
from molspark.llm.line_templates import remove_recurring_lines
from molspark.llm.mixing import plan_mix, assign_round_robin_weights
from molspark.llm.pii import KINDS, find_pii, fit_pii_tagger
from molspark.llm.quality_classifier import fit_quality_model, score_quality
from molspark.llm.quality_rules import apply_quality_rules, fit_line_model
from molspark.llm.repeated_substrings import remove_repeated_substrings
from molspark.llm.secret_ledger import GENERIC_RULES, scan_for_secrets
from molspark.llm.simhash import near_duplicate_groups
from molspark.llm.tables import is_held_out, read_text_table, training_labels
from molspark.runtime import ensure_parallelism, work_folder

# Exclude language and source from the features so the model scores the text, not its origin.
QUALITY_METADATA = ("n_chars",)
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"budget_share": 1.5, "max_epochs": 2}
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
BENCHMARK_WINDOW_WORDS = 10


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, training_labels(spark, data_dir), QUALITY_METADATA)
    scored = score_quality(ensure_parallelism(docs), model, QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count, including repeats, and its source's target."""
    docs = _read_documents(spark, data_dir)
    mix_plan = plan_mix(
        ensure_parallelism(docs),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        **MIX_PARAMS,
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text under the loss mask."""

    def serialise_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    group_cols = ["conv_id", "in_order", "complete"]
    text_cols = ["transcript", "learned"]
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(col("formatted"))
    )
    parts = parts.withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "formatted_chars": length("formatted").cast("bigint"),
            "transcript": array_join(transform("turns", serialise_turn), ""),
            "learned": chat.extract_loss_text(col("segments")),
        }
    )
    sorted_parts = sort_array(collect_list(struct("part", *text_cols)))
    merged = (
        parts.where("n_parts > 1")
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
            *(array_join(sorted_parts[name], "").alias(name) for name in text_cols),
        )
    )
    return (
        parts.where("n_parts = 1")
        .select(merged.columns)
        .union(merged)
        .select(
            "conv_id",
            "n_turns",
            sha2("transcript", 256).alias("turns_sha256"),
            length("learned").cast("bigint").alias("loss_chars"),
            sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
            "in_order",
            "complete",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest ID among its near-duplicates."""
    groups = near_duplicate_groups(
        ensure_parallelism(_read_documents(spark, data_dir)), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, content share and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir)
    model = fit_line_model(docs, training_labels(spark, data_dir))
    annotated = apply_quality_rules(ensure_parallelism(docs), model)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return annotated.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report each document's removals and retained-text digest."""
    deduplicated = remove_repeated_substrings(
        ensure_parallelism(_read_documents(spark, data_dir)), length=100
    )
    sizes = transform("removed_spans", lambda span: span["end"] - span["start"])
    return deduplicated.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size).alias(
            "n_removed"
        ),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, using a new ledger in the shared work directory."""
    scanned = scan_for_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        work_folder(spark, "ledger"),
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("findings", lambda span: span["kind"].isin(kinds))
    return _span_report(scanned, kinds, generic_spans, col("findings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words fall in benchmark 10-grams, and from which items."""
    docs = ensure_parallelism(_read_documents(spark, data_dir))
    benchmark = read_text_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, found by regexes and a tagger trained on their matches."""
    docs = _read_documents(spark, data_dir)
    annotated = find_pii(ensure_parallelism(docs), fit_pii_tagger(docs))
    regex_spans = F.filter("pii_spans", lambda span: span["certain"])
    return _span_report(annotated, KINDS, regex_spans, col("pii_spans"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with recurring templates; report each document's cleaned text and drop count."""
    cleaned = remove_recurring_lines(
        ensure_parallelism(_read_documents(spark, data_dir))
    )
    return cleaned.select(
        "doc_id", F.size("dropped_lines").cast("bigint").alias("n_dropped"), "text"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def _span_report(
    docs: DataFrame, kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> DataFrame:
    """Report counts and a digest of ``base_spans``, plus ``all_spans`` as ``kind:start:end``."""

    def serialise_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    digest = sha2(serialise_spans(base_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialise_spans(all_spans).alias("spans"),
    )


# DuckDB reference implementation of ``benchmark_overlap``. Expects the input tables as views.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT side, row_no, id, len(words) AS n_words, generate_subscripts(words, 1) AS first,
           unnest(words) AS word
    FROM split
), grams AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY side, row_no ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS gram
    FROM placed
), windows AS (
    SELECT id AS item_id, gram FROM grams WHERE side = 'item' AND len(gram) = least(n_words, 10)
), stretches AS (
    SELECT row_no, first, gram[:size] AS gram
    FROM grams, (SELECT DISTINCT len(gram) AS size FROM windows) WHERE side = 'document'
), hits AS (
    SELECT row_no, item_id, unnest(range(first, first + len(gram))) AS word
    FROM stretches JOIN windows USING (gram)
), totals AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.row_no IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (row_no) WHERE side = 'document'
"""
