"""Jobs for building and maintaining the signature index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from molspark.functions.fingerprints import (
    is_valid_fingerprint,
    get_fingerprint_kind,
    with_fingerprint_kind,
)
from molspark.functions.keys import block_id_for_key
from molspark.jobs.load import find_corrupt_compounds
from molspark.jobs.waves import split_into_waves
from molspark.operators.catalog import get_max_key
from molspark.operators.joins import lookup_join, selective_join
from molspark.operators.ordering import number_rows
from molspark.runtime import MaterializedFrame, materialize, stage, task_count
from molspark.sources.database import DatabaseTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.sources.stored_table import Properties, StoredTable

Compounds = DataFrame | DatabaseTable


def with_signatures(compounds: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return valid compounds with ``shard`` and ``signature`` columns, co-located by shard.

    Input partitioned by ``chunk`` is already co-located and is not shuffled. Other input is
    repartitioned by shard. Keys are unique, so no shard can exceed the shard size.
    """
    valid_df = compounds.where(
        is_valid_fingerprint("fingerprints", settings.fingerprint_bits)
    )
    shard = block_id_for_key("db_index", settings.shard_size).alias("shard")
    entries = valid_df.select("db_index", shard, "fingerprints")
    if "chunk" not in compounds.columns:
        n_tasks = task_count(compounds)
        entries = entries.repartitionById(
            n_tasks, pmod("shard", lit(n_tasks)).cast("int")
        )
    entries = entries.withColumn("signature", settings.signature("fingerprints"))
    return with_fingerprint_kind(
        entries, get_fingerprint_kind(compounds.schema), "signature"
    )


def build_index(
    compounds: Compounds,
    path: str,
    settings: IndexSettings = IndexSettings(),
    shards_per_wave: int | None = None,
) -> SignatureIndex:
    """Index all valid compounds, overwriting any existing index, and report the corrupt ones."""
    source_df = compounds.read() if isinstance(compounds, DatabaseTable) else compounds
    index = SignatureIndex(source_df.sparkSession, path)
    index.create_empty(_build_index_entries(source_df, settings).schema, settings)
    resume_index(index, compounds, shards_per_wave)
    return index


def resume_index(
    index: SignatureIndex, compounds: Compounds, shards_per_wave: int | None = None
) -> None:
    """Index compounds above the high-water mark, committing shards and the mark after each wave.

    Use ``repair_index`` to backfill missing keys below the high-water mark.
    """
    is_database = isinstance(compounds, DatabaseTable)
    pending_df = (
        compounds.read(index.last_key)
        if is_database
        else after_key(compounds, index.last_key)
    )
    pending_df = pending_df.drop("id", "smiles")
    index.require_kind(compounds=get_fingerprint_kind(pending_df.schema))
    n_pending = pending_df.count()
    if n_pending or not index.damage_report.exists:
        for wave in split_into_waves(
            pending_df, n_pending, index.settings.shard_size, shards_per_wave
        ):
            extend_index(index, materialize(wave) if is_database else wave)


def migrate_legacy_index(
    labels: DataFrame,
    compounds: DataFrame,
    path: str,
    settings: IndexSettings = IndexSettings(),
) -> SignatureIndex:
    """Migrate a legacy index by re-encoding its compounds and preserving its high-water mark."""
    legacy_keys = labels.select("db_index").distinct()
    legacy_compounds = materialize(
        compounds.select("db_index", "fingerprints").join(legacy_keys, "db_index")
    )
    index = build_index(legacy_compounds, path, settings)
    index.table.note({"last_key": get_max_key(labels).first().last_key})
    return index


def extend_index(
    index: SignatureIndex, compounds: DataFrame, properties: Properties = None
) -> None:
    """Add compounds that are not yet indexed. The idempotent corruption report is written first.

    A packed index stays packed. If all new keys are above the high-water mark, they fill the last
    shard and then start new ones. Otherwise the whole index is repacked.
    """
    index.require_kind(compounds=get_fingerprint_kind(compounds.schema))
    corrupt_df = find_corrupt_compounds(compounds, index.settings.fingerprint_bits)
    index.damage_report.upsert(corrupt_df.select("db_index", "reason", "n_bytes"))
    entries = _build_index_entries(compounds, index.settings)
    if not index.is_packed:
        index.append(entries, properties)
        return
    entries = materialize(entries)
    if entries.where(col("db_index") <= index.last_key).isEmpty():
        index.append(
            _pack_into_shards(entries, index.settings, _next_position(index)),
            properties,
        )
    else:
        index.replace_packed(
            _pack_into_shards(index.signatures().union(entries), index.settings),
            properties,
        )


def after_key(compounds: DataFrame, last_key: int | None) -> DataFrame:
    """Return compounds with keys above ``last_key``. Predicate pushdown skips whole files."""
    return (
        compounds if last_key is None else compounds.where(col("db_index") > last_key)
    )


def repair_index(index: SignatureIndex, compounds: DataFrame) -> None:
    """Reconcile the index with the table: delete orphaned entries and backfill missing ones."""
    index.require_kind(compounds=get_fingerprint_kind(compounds.schema))
    valid_df = compounds.where(
        is_valid_fingerprint("fingerprints", index.settings.fingerprint_bits)
    )
    indexed_keys = index.signatures().select("db_index")
    missing = stage(
        valid_df.select("db_index", "fingerprints").join(
            indexed_keys, "db_index", "left_anti"
        )
    )
    remove_from_index(index, indexed_keys.join(valid_df, "db_index", "left_anti"))
    if missing.n_rows:
        extend_index(index, missing.frame)


def rebalance_index(index: SignatureIndex) -> None:
    """Repack the signatures, in key order, into full shards; only the last may be partial.

    A search takes the same number of candidates per shard, so underfilled shards waste probes.
    """
    index.replace_packed(_pack_into_shards(index.signatures(), index.settings))


def purge_keys(
    table: StoredTable,
    keys: DataFrame | MaterializedFrame,
    properties: Properties = None,
) -> None:
    """Delete all entries with the given keys by writing tombstones, without rewriting files."""
    to_delete = selective_join(table.read(), keys, ["db_index"], "left_semi")
    to_delete = stage(
        to_delete.groupBy("db_index").min(table.partition_by).toDF("key", "part")
    )
    if to_delete.n_rows:
        deletions = to_delete.frame.repartitionByRange("part", "key")
        table.upsert(
            deletions.toDF("db_index", table.partition_by), properties, lit(True)
        )
    else:
        table.note(properties)


def remove_from_index(
    index: SignatureIndex, keys: DataFrame, properties: Properties = None
) -> None:
    """Delete keys and reset the high-water mark to the max remaining key, as keys are reused."""
    keys = stage(keys)
    remaining_keys = lookup_join(
        index.signatures().select("db_index"), keys, ["db_index"], "left_anti"
    )
    last_key = remaining_keys.agg(F.max("db_index")).first()[0]
    purge_keys(index.table, keys, {**(properties or {}), "last_key": last_key})


def _build_index_entries(compounds: DataFrame, settings: IndexSettings) -> DataFrame:
    return with_signatures(compounds, settings).drop("fingerprints")


def _pack_into_shards(
    entries: DataFrame, settings: IndexSettings, first_position: int = 0
) -> DataFrame:
    numbered_df = number_rows(
        entries.drop("shard"), ["db_index"], "position", first_position
    )
    shard = block_id_for_key("position", settings.shard_size).alias("shard")
    return numbered_df.select("db_index", shard, "signature")


def _next_position(index: SignatureIndex) -> int:
    last_shard = index.signatures().agg(F.max("shard")).first()[0] or 1
    return (last_shard - 1) * index.settings.shard_size + index.signatures(
        last_shard
    ).count()
