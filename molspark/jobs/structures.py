"""Jobs for validating and partitioning library records by chemical structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from molspark.functions.batches import prevent_filter_pushdown
from molspark.functions.structures import heavy_atom_count, structure_status
from molspark.sources.tables import write_split, write_table


def quarantine_invalid_structures(records: DataFrame, rejects_path: str) -> DataFrame:
    """Write the records whose structure is not 'ok', with their ``status``, and return them."""
    return write_table(_with_status(records).where(col("status") != "ok"), rejects_path)


def partition_by_heavy_atom_count(records: DataFrame, path: str) -> DataFrame:
    """Write and return valid records, partitioned by heavy-atom count; write rejects separately."""
    is_valid = col("status") == "ok"
    heavy_atoms = when(is_valid, heavy_atom_count("smiles"))
    annotated_df = (
        _with_status(records)
        .withColumn("heavy_atoms", heavy_atoms)
        .hint("rebalance", "heavy_atoms")
    )
    valid_df, _ = write_split(annotated_df, path, is_valid, ["heavy_atoms"])
    return valid_df.drop("status")


def _with_status(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "status", prevent_filter_pushdown(structure_status("smiles"))
    )
