"""Plans for ingesting, validating and updating vendor compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from molspark.jobs import catalog as catalog_jobs
from molspark.jobs.load import merge_changes
from molspark.operators import audits
from molspark.operators.catalog import find_key_violations
from molspark.runtime import work_folder
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import read_table
from molspark.sources.vendor_files import read_vendor_head


def subset_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library's first million records as a bzip2 vendor file, and read them back."""
    path = work_folder(spark, "subset_library")
    n_records = catalog_jobs.SUBSET_RECORDS
    catalog_jobs.write_subset(
        read_table(spark, data_dir, "vendor_library"), path, n_records
    )
    return read_vendor_head(spark, path, n_records).select("record_no", "id", "smiles")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, malformed, duplicate and conflicting keys that would break a load."""
    return find_key_violations(read_table(spark, data_dir, "catalog_rows"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each stage to show where compounds are dropped before reaching the index."""
    table_names = (
        "vendor_library",
        "catalog_rows",
        "fingerprint_store",
        "index_entries",
    )
    return audits.count_rows_by_stage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def parse_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vendor file using its header, storing valid records and quarantining bad lines."""
    lines = read_table(spark, data_dir, "delivery_lines")
    path = work_folder(spark, "parse_delivery_files")
    records, quarantine = catalog_jobs.write_deliveries(lines, path)
    return records.union(quarantine).select(
        "delivery_id", "line_no", "status", "id", "smiles"
    )


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly delivered ids to a copy of the catalog, and return the inserted rows."""
    catalog = StoredTable(spark, work_folder(spark, "append_deliveries"), ["db_index"])
    existing = read_table(spark, data_dir, "fingerprint_store").drop("fingerprints")
    catalog.replace(existing.withColumn("delivery_id", lit(None).cast("bigint")))
    catalog_jobs.append_deliveries(
        catalog, read_table(spark, data_dir, "delivery_lines")
    )
    return catalog.read().where(col("delivery_id").isNotNull())


def merge_compound_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the fingerprint table, and report each row's action."""
    table = StoredTable(
        spark, work_folder(spark, "merge_compound_changes"), ["db_index"]
    )
    table.replace(read_table(spark, data_dir, "fingerprint_store"))
    affected = merge_changes(table, read_table(spark, data_dir, "compound_changes"))
    merged = table.read().join(
        affected.select("db_index", "action"), "db_index", "left"
    )
    return merged.select("db_index", "id", "smiles", "action").fillna(
        {"action": "kept"}
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that were added, were removed or changed structure in the current library."""
    old, new = (
        read_table(spark, data_dir, name) for name in ("catalog_rows", "vendor_library")
    )
    return audits.compare_releases(old, new)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the fingerprint table by chunk, to find the chunks to reload."""
    catalog_rows = read_table(spark, data_dir, "catalog_rows")
    return audits.reconcile_chunks(
        catalog_rows, read_table(spark, data_dir, "fingerprint_store")
    )


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor ids that map to multiple structures and so cannot be used to purchase a hit."""
    return audits.find_ambiguous_ids(read_table(spark, data_dir, "vendor_library"))


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each synthesis series in a single pass, to assess the library before loading it."""
    return audits.profile_series(read_table(spark, data_dir, "vendor_library"))
