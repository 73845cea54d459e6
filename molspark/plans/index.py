"""Plans for building, auditing and maintaining the signature index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lit, row_number

from molspark.functions.fingerprints import to_hex
from molspark.functions.keys import block_id_for_key
from molspark.jobs import index as index_jobs
from molspark.operators import audits, probing
from molspark.operators.changes import get_withdrawn_keys
from molspark.operators.search import filter_usable_queries
from molspark.runtime import work_folder
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import read_table


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every usable compound's signature, partitioned by shard, and read the index back."""
    store = read_table(spark, data_dir, "fingerprint_store")
    index = index_jobs.build_index(store, work_folder(spark, "build_index"))
    return index.signatures().withColumn("signature", to_hex("signature"))


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy index, resume the build after its last key, and return the new entries."""
    store = read_table(spark, data_dir, "fingerprint_store")
    legacy_entries = read_table(spark, data_dir, "index_entries")
    path = work_folder(spark, "resume_index_build")
    settings = IndexSettings()
    last_key = index_jobs.migrate_legacy_index(
        legacy_entries, store, path, settings
    ).last_key
    index = SignatureIndex(spark, path, settings)
    index_jobs.resume_index(index, store)
    return index_jobs.after_key(index.signatures(), last_key).withColumns(
        {
            "signature": to_hex("signature"),
            "resumed_after": lit(last_key).cast("bigint"),
        }
    )


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and backfill the legacy index, and count retained and added entries per shard."""
    store = read_table(spark, data_dir, "fingerprint_store")
    legacy_entries = read_table(spark, data_dir, "index_entries")
    index = index_jobs.migrate_legacy_index(
        legacy_entries, store, work_folder(spark, "repair_index")
    )
    is_migrated = col("version") == index.table.version
    index_jobs.repair_index(index, store)
    shards = index.table.read(version_column="version").groupBy("shard")
    return shards.agg(
        count_if(is_migrated).alias("n_kept"), count_if(~is_migrated).alias("n_added")
    )


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-file statistics for the legacy index, with the file count and last indexed key."""
    return audits.describe_index(read_table(spark, data_dir, "index_entries"))


def audit_index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the compounds that are missing, duplicated or unexpected in the legacy index."""
    store = read_table(spark, data_dir, "fingerprint_store")
    return audits.find_coverage_problems(
        store, read_table(spark, data_dir, "index_entries")
    )


def rebalance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact shards left underfilled by key gaps, and return each compound's old and new shard."""
    store = read_table(spark, data_dir, "fingerprint_store")
    index = index_jobs.build_index(store, work_folder(spark, "rebalance_index"))
    index_jobs.rebalance_index(index)
    slot = row_number().over(Window.partitionBy("shard").orderBy("db_index")) - 1
    return index.signatures().select(
        "db_index",
        block_id_for_key("db_index", index.settings.shard_size).alias("old_shard"),
        col("shard").alias("new_shard"),
        slot.alias("slot"),
    )


def purge_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn compounds from a copy of the legacy index, and count deletions per file."""
    entries = read_table(spark, data_dir, "index_entries")
    table = StoredTable(
        spark, work_folder(spark, "purge_withdrawn"), ["db_index"], "file_no"
    )
    table.replace(entries.hint("rebalance", "file_no"))
    store = read_table(spark, data_dir, "fingerprint_store")
    changes = read_table(spark, data_dir, "compound_changes")
    index_jobs.purge_keys(table, get_withdrawn_keys(store, changes))
    return audits.count_removed(entries, table.read(), "file_no")


def index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure nearest-neighbour recall for several signature widths and candidate counts."""
    settings = IndexSettings()
    store = read_table(spark, data_dir, "fingerprint_store")
    queries = filter_usable_queries(read_table(spark, data_dir, "search_queries"))
    queries = queries.withColumn(
        "query_signature", settings.signature("query_fingerprint")
    )
    return probing.recall(store, index_jobs.with_signatures(store, settings), queries)
