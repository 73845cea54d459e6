"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output and preserves its columns; the last one adds
``epoch``. ``run`` persists every stage's output to the shared work directory, which avoids
recomputation and lets intermediate results be inspected.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from molspark.llm import plans
from molspark.llm.decontamination import drop_contaminated
from molspark.llm.line_templates import drop_recurring_lines
from molspark.llm.mixing import mix_sources, assign_round_robin_weights
from molspark.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from molspark.llm.simhash import drop_near_duplicates
from molspark.llm.tables import read_text_table, training_labels
from molspark.runtime import build_session, ensure_parallelism, work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop low-scoring documents.

    Null and empty texts are scored normally. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, training_labels(spark, sf_dir), plans.QUALITY_METADATA
    )
    return filter_by_quality_score(
        ensure_parallelism(docs), model, plans.QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring lines only in the first document containing them and recompute ``n_chars``.

    Documents that lose all their words are dropped. Texts that were already null or empty are kept.
    """
    cleaned_df = drop_recurring_lines(ensure_parallelism(docs))
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Exact duplicates count as a group, and all texts with no words form a single group.
    """
    return drop_near_duplicates(ensure_parallelism(docs), **plans.SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word n-gram with a benchmark item. Texts with no words are kept."""
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        ensure_parallelism(docs), benchmark_df, plans.BENCHMARK_WINDOW_WORDS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, with one row per occurrence.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return mix_sources(
        ensure_parallelism(docs),
        assign_round_robin_weights(docs, plans.SOURCE_WEIGHTS),
        **plans.MIX_PARAMS,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``. Empty input yields an empty mix."""
    docs = read_text_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
