"""Jobs for loading and maintaining the fingerprint table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from molspark.functions.fingerprints import (
    FINGERPRINT_BITS,
    OWN_KIND,
    corruption_reason,
    require_same_kind,
)
from molspark.functions.keys import KEYS_PER_BLOCK
from molspark.jobs.waves import split_into_waves
from molspark.operators.catalog import (
    deduplicate_by_key,
    get_rejected_rows,
    with_parsed_keys,
)
from molspark.operators.changes import plan_merge, rejected_changes
from molspark.operators.joins import drop_existing_keys
from molspark.operators.ordering import require_positive
from molspark.operators.search import filter_usable_compounds
from molspark.operators.structures import with_fingerprints
from molspark.runtime import (
    MaterializedFrame,
    run_concurrently,
    ensure_parallelism,
    stage,
    stage_as_table,
    task_count,
)
from molspark.sources.database import DatabaseTable
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import write_table

LoadTarget = FingerprintTable | DatabaseTable


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a catalog load. ``n_present`` counts rows that were already in the table."""

    n_input: int
    n_loaded: int
    n_rejected: int
    n_present: int = 0


def load_fingerprints(
    catalog_rows: DataFrame,
    table: LoadTarget,
    chunk_size: int = KEYS_PER_BLOCK,
    chunks_per_wave: int | None = None,
    resume: bool = False,
) -> LoadReport:
    """Drop and recreate the table, then fingerprint and append the catalog in waves of chunks.

    Each wave is committed before the next begins. With ``resume``, an existing table is kept and
    only missing keys are loaded, anywhere in the key range. Invalid structures load with a null
    fingerprint. Rows with an invalid or duplicate key are written to the table's rejects. Raises
    ``RuntimeError`` if the row counts do not reconcile with the input.
    """
    require_positive(chunk_size=chunk_size)
    deduplicated = _stage_sorted_table(
        deduplicate_by_key(with_parsed_keys(catalog_rows))
    )
    loadable_df = missing_df = deduplicated.frame.dropna(subset="db_index")
    n_input, n_loadable = deduplicated.frame.agg(
        F.sum("n_rows"), count("db_index")
    ).first()
    n_missing = n_loadable
    if resume and table.exists:
        require_same_kind(table=table.kind, load=OWN_KIND)
        new_rows = drop_existing_keys(deduplicated, table.read(), ["db_index"]).dropna(
            subset="db_index"
        )
        new_rows = _stage_sorted_table(new_rows)
        missing_df, n_missing = new_rows.frame, new_rows.n_rows
    else:
        table.create_empty(
            with_fingerprints(loadable_df.drop("n_rows")).schema, chunk_size
        )

    def load_missing_rows() -> int:
        n_before = table.count()
        waves = (
            split_into_waves(missing_df, n_missing, table.chunk_size, chunks_per_wave)
            if n_missing
            else []
        )
        n_cores = table.spark.sparkContext.defaultParallelism
        for wave in waves:
            n_tasks = max(task_count(wave) // len(waves), n_cores)
            table.append(fingerprint_in_key_ranges(wave.coalesce(n_tasks)))
        return table.count() - n_before

    def write_rejected_rows() -> int:
        rejects = table.store_rejects(get_rejected_rows(catalog_rows, loadable_df))
        return rejects.agg(zeroifnull(F.sum("n_rows"))).first()[0]

    n_loaded, n_rejected = run_concurrently(
        table.spark, load_missing_rows, write_rejected_rows
    )
    report = LoadReport(n_input or 0, n_loaded, n_rejected, n_loadable - n_missing)
    if report.n_loaded + report.n_rejected + report.n_present != report.n_input:
        raise RuntimeError(f"rows went missing while loading: {report}")
    return report


def plan_changes(table: StoredTable, changes: DataFrame) -> MaterializedFrame:
    """Return the rows affected by the change feed, with their merge action.

    Changes that cannot be applied are written to the table's ``rejected_changes`` directory.
    """
    affected, _ = run_concurrently(
        table.spark,
        lambda: stage(plan_merge(table.read(), changes)),
        lambda: write_table(
            rejected_changes(changes), f"{table.path}/rejected_changes"
        ),
    )
    return affected


def merge_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply the change feed in one atomic write, and return the affected rows with their action.

    Only affected rows are written, with null fingerprints for the table's toolkit to backfill.
    """
    affected = plan_changes(table, changes)
    if affected.n_rows:
        is_deleted = col("action") == "deleted"
        table.upsert(affected.frame.repartitionByRange("db_index"), delete=is_deleted)
    return affected.frame


def refresh_fingerprints(table: FingerprintTable) -> int:
    """Backfill null fingerprints of valid structures (e.g. after a merge); return the row count."""
    require_same_kind(table=table.kind, refresh=OWN_KIND)
    pending_df = stage(table.read().where(col("fingerprints").isNull())).frame
    refreshed = stage(
        filter_usable_compounds(with_fingerprints(ensure_parallelism(pending_df)))
    )
    if refreshed.n_rows:
        table.upsert(refreshed.frame.repartitionByRange("db_index"))
    return refreshed.n_rows


def write_key_ranges(compounds: DataFrame, path: str, n_ranges: int = 20) -> DataFrame:
    """Write sorted range partitions of similar size, and return their key bounds and row counts.

    Parquet statistics then let a lookup or a resumed scan skip irrelevant ranges.
    """
    require_positive(n_ranges=n_ranges)
    partitioned_df = (
        compounds.repartitionByRange(n_ranges, "db_index")
        .withColumn("range_no", spark_partition_id() + 1)
        .sortWithinPartitions("range_no", "db_index")
    )
    return (
        write_table(partitioned_df, path, ["range_no"])
        .groupBy("range_no")
        .agg(
            F.min("db_index").alias("first_key"),
            F.max("db_index").alias("last_key"),
            count("*").alias("n_rows"),
        )
    )


def find_corrupt_compounds(
    compounds: DataFrame, n_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return rows whose fingerprint has the wrong length, with ``reason`` and ``n_bytes``."""
    diagnostic_cols = {
        "reason": corruption_reason("fingerprints", n_bits),
        "n_bytes": octet_length("fingerprints"),
    }
    return compounds.withColumns(diagnostic_cols).where(col("reason").isNotNull())


def quarantine_corrupt_compounds(compounds: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``indexable`` and ``quarantine`` tables, and return the quarantined rows."""
    _, quarantined_df = run_concurrently(
        compounds.sparkSession,
        lambda: write_table(
            filter_usable_compounds(compounds), f"{output_dir}/indexable"
        ),
        lambda: write_table(
            find_corrupt_compounds(compounds), f"{output_dir}/quarantine"
        ),
    )
    return quarantined_df


def fingerprint_in_key_ranges(df: DataFrame) -> DataFrame:
    """Recompute ``fingerprints``, range-partitioning first to keep the shuffled rows narrow."""
    partitioned_df = df.drop("fingerprints").repartitionByRange(
        task_count(df), "db_index"
    )
    return with_fingerprints(partitioned_df)


def _stage_sorted_table(df: DataFrame) -> MaterializedFrame:
    return stage_as_table(df.sortWithinPartitions("db_index"))
