"""Incremental updates to a searchable library. Each plan first imports and re-encodes the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from molspark.functions.fingerprints import positions_text, to_hex
from molspark.jobs import upkeep
from molspark.jobs.index import rebalance_index
from molspark.runtime import work_folder
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.signature_index import SignatureIndex
from molspark.sources.tables import read_table


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the table and index; return both with each compound's action."""
    store = read_table(spark, data_dir, "fingerprint_store")
    table, index = upkeep.import_compounds(store, work_folder(spark, "apply_changes"))
    affected = upkeep.apply_changes(
        read_table(spark, data_dir, "compound_changes"), table, index
    )
    actions = affected.where(col("action") != "deleted").select("db_index", "action")
    joined = (
        _join_table_and_index(table, index)
        .join(actions, "db_index", "left")
        .fillna({"action": "kept"})
    )
    return joined.select(
        "db_index", "id", "smiles", "action", "bits", "shard", "signature"
    )


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivered compounds to the table and a rebalanced index, and return both joined."""
    store = read_table(spark, data_dir, "fingerprint_store")
    store = store.withColumn("delivery_id", lit(None).cast("bigint"))
    table, index = upkeep.import_compounds(
        store, work_folder(spark, "ingest_deliveries")
    )
    rebalance_index(index)
    upkeep.ingest_deliveries(
        read_table(spark, data_dir, "delivery_lines"), table, index
    )
    joined = _join_table_and_index(table, index)
    return joined.select(
        "db_index", "id", "smiles", "delivery_id", "bits", "shard", "signature"
    )


def _join_table_and_index(table: FingerprintTable, index: SignatureIndex) -> DataFrame:
    text_columns = {
        "bits": positions_text("fingerprints"),
        "signature": to_hex("signature"),
    }
    return (
        table.read()
        .join(index.signatures(), "db_index", "full")
        .withColumns(text_columns)
    )
