"""Readers for the text tables in a data directory, each a ``<name>.parquet`` file or directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality (0 or 1)
for a subset of documents; ``benchmark`` has item_id and text; ``conversations`` has conv_id, turn,
role and text. Any table may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids whose labels must not be trained on. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels outside the holdout set, as ``doc_id`` and ``label``."""
    labels = read_text_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))
