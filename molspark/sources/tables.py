"""Read and write a data directory's tables. Each ``<name>.parquet`` is a file or a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from molspark.sources.files import require_replaceable

SCHEMAS = {
    "vendor_library": (
        "line_no bigint, smiles string, id string, series string, mw double, logp double, "
        "remark string"
    ),
    "delivery_lines": "delivery_id bigint, line_no bigint, line string, received_at timestamp",
    "catalog_rows": "db_index string, id string, smiles string",
    "fingerprint_store": "db_index bigint, id string, smiles string, fingerprints binary",
    "index_entries": "db_index bigint, file_no bigint",
    "compound_changes": (
        "change_id bigint, id string, op string, smiles string, changed_at timestamp, "
        "received_at timestamp"
    ),
    "search_queries": (
        "query_id bigint, campaign_id bigint, query_smiles string, query_fingerprint binary"
    ),
    "search_requests": "request_id bigint, query_id bigint, k int, requested_at timestamp",
    "candidate_labels": "query_id bigint, file_no bigint, db_index bigint",
    "exported_hits": (
        "export_id bigint, query_smiles string, id string, smiles string, score double"
    ),
    "assay_results": (
        "result_id bigint, campaign_id bigint, db_index bigint, active boolean, "
        "measured_at timestamp"
    ),
}
# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 32 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream. The path is a glob so that single-file tables work too."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a plain Parquet table, overwriting any previous output, and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_split(
    df: DataFrame, path: str, accept_condition: Column, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write partitions ``outcome=accepted`` and ``outcome=rejected`` in one pass; return both."""
    labeled_df = df.withColumn(
        "outcome", when(accept_condition, "accepted").otherwise("rejected")
    )
    written_df = write_table(labeled_df, path, ["outcome", *partition_by])
    accepted_df, rejected_df = (
        written_df.where(col("outcome") == outcome).drop("outcome")
        for outcome in ("accepted", "rejected")
    )
    return accepted_df, rejected_df
