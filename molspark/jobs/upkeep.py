"""Jobs that apply vendor updates to both the fingerprint table and its index.

The two cannot be updated atomically, so an update has three steps. First, delete the affected keys
from the index and record the table version. Next, write the new rows to the table. Finally, index
the rows written since the recorded version. An interrupted job never leaves a stale signature, and
rerunning it completes the update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from molspark.functions.fingerprints import OWN_KIND, require_same_kind
from molspark.jobs.catalog import write_deliveries
from molspark.jobs.index import build_index, extend_index, remove_from_index
from molspark.jobs.load import fingerprint_in_key_ranges, plan_changes
from molspark.operators.deliveries import find_new_compounds
from molspark.operators.joins import drop_existing_keys
from molspark.runtime import MaterializedFrame, materialize, stage
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex

_PENDING_SYNC_PROPERTY = "lags_after_table_version"


def import_compounds(
    compounds: DataFrame, output_dir: str, settings: IndexSettings = IndexSettings()
) -> tuple[FingerprintTable, SignatureIndex]:
    """Store and index keyed compounds, recomputing their fingerprints with this package."""
    table = FingerprintTable(compounds.sparkSession, f"{output_dir}/fingerprints")
    table.recreate(fingerprint_in_key_ranges(compounds))
    return table, build_index(table.read(), f"{output_dir}/index", settings)


def apply_changes(
    changes: DataFrame, table: FingerprintTable, index: SignatureIndex
) -> DataFrame:
    """Apply inserts, updates and deletes; return the affected rows with their action."""
    require_same_kind(table=table.kind, index=index.kind, changes=OWN_KIND)
    affected = plan_changes(table, changes)
    if affected.n_rows:
        _invalidate_index_entries(index, table, affected)
        table.upsert(
            fingerprint_in_key_ranges(affected.frame), delete=col("action") == "deleted"
        )
    _sync_index(index, table)
    return affected.frame


def ingest_deliveries(
    lines: DataFrame, table: FingerprintTable, index: SignatureIndex | None = None
) -> int:
    """Assign keys to new ids, append them to the table and optional index, and return the count.

    Valid records and rejected lines are written separately to the table's ``deliveries`` directory.
    """
    require_same_kind(
        table=table.kind, index=(index or table).kind, deliveries=OWN_KIND
    )
    records, _ = write_deliveries(lines, f"{table.path}/deliveries")
    new_compounds = stage(find_new_compounds(records, table.read()))
    if new_compounds.n_rows:
        if index:
            _invalidate_index_entries(index, table, new_compounds)
        table.append(fingerprint_in_key_ranges(new_compounds.frame))
    if index:
        _sync_index(index, table)
    return new_compounds.n_rows


def _invalidate_index_entries(
    index: SignatureIndex, table: FingerprintTable, affected: MaterializedFrame
) -> None:
    synced_version = index.table.properties.get(_PENDING_SYNC_PROPERTY) or table.version
    remove_from_index(
        index,
        affected.frame.select("db_index"),
        {_PENDING_SYNC_PROPERTY: synced_version},
    )


def _sync_index(index: SignatureIndex, table: FingerprintTable) -> None:
    if synced_version := index.table.properties.get(_PENDING_SYNC_PROPERTY):
        changed_df = table.read(after_version=synced_version).select(
            "db_index", "fingerprints"
        )
        missing_df = materialize(
            drop_existing_keys(changed_df, index.signatures(), ["db_index"])
        )
        extend_index(index, missing_df, {_PENDING_SYNC_PROPERTY: None})
