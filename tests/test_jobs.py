"""Tests for job outputs, input validation, failure recovery and idempotency."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, raise_error, size, when
from molspark.functions.structures import atom_features
from molspark.jobs import catalog, index, load, structures, training
from molspark.jobs.cell_index import CellIndex
from molspark.models.activity import predict_activity
from molspark.models.lipophilicity import LogpModel
from molspark.operators.search import top_k, tversky
from molspark.plans import sql
from molspark.sources.database import DatabaseTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.sources.tables import read_table
from tests import plain_chemistry as plain
from tests.support import Stopped, assert_same_rows, frame, stopping_at, to_tuples

STATEMENTS = sql.load_statements()
SHORT_SIGNATURE_SETTINGS = IndexSettings(seed=7, signature_bits=64, shard_size=30_000)


@pytest.fixture
def read(spark, awkward):
    return lambda name: read_table(spark, awkward.folder, name)


def loaded(tables, chunk_size=100_000):
    rows = to_tuples(tables.sql(STATEMENTS["assign_chunks"]))
    return [
        (k, name, smi, plain.fingerprint(smi), k // chunk_size + 1)
        for k, name, smi, _ in rows
    ]


def get_stored_keys(sig_index: SignatureIndex) -> list[int]:
    return sorted(
        key for (key,) in to_tuples(sig_index.signatures().select("db_index"))
    )


def test_task_failure_preserves_committed_shards_and_high_water_mark(
    spark, awkward, read, tmp_path
):
    store = read("fingerprint_store")
    valid = when(col("db_index") < 300_000, col("fingerprints"))
    with pytest.raises(Exception, match="lost task"):
        failing_df = store.withColumn(
            "fingerprints", valid.otherwise(raise_error("lost task"))
        )
        index.build_index(
            failing_df, tmp_path, IndexSettings(signature_bits=64), shards_per_wave=3
        )
    partial = SignatureIndex(spark, tmp_path)
    saved = [k for k in awkward.compounds if k < 200_000]
    assert (get_stored_keys(partial), partial.last_key) == (saved, saved[-1])
    version = partial.table.version
    index.resume_index(partial, store)
    added_keys = partial.table.read(after_version=version).select("db_index")
    assert_same_rows(added_keys, zip(awkward.compounds.keys() - saved))


def test_interrupted_index_build_resumes_without_duplicates(
    spark, awkward, read, tmp_path
):
    store = read("fingerprint_store")
    partial = index.build_index(
        store.where("db_index < 50000"), tmp_path, SHORT_SIGNATURE_SETTINGS
    )
    assert partial.last_key == max(key for key in awkward.compounds if key < 50_000)
    with stopping_at("signatures"), pytest.raises(Stopped):
        index.resume_index(SignatureIndex(spark, tmp_path), store)
    resumed = SignatureIndex(spark, tmp_path, SHORT_SIGNATURE_SETTINGS)
    assert resumed.last_key == partial.last_key
    for _ in range(2):
        index.resume_index(resumed, store)
    rebuilt = index.build_index(store, tmp_path / "whole", SHORT_SIGNATURE_SETTINGS)
    assert_same_rows(resumed.signatures(), rebuilt.signatures())
    assert_same_rows(resumed.damage_report.read(), rebuilt.damage_report.read())
    assert rebuilt.damage_report.read().count() == 4
    assert (
        get_stored_keys(resumed) == list(awkward.compounds)
        and resumed.last_key == 6_700_000_001
    )
    assert_same_rows(
        resumed.signatures(shard=223_334).select("db_index"), [(6_700_000_001,)]
    )


@pytest.mark.parametrize(
    "other", [IndexSettings(signature_bits=64), IndexSettings(seed=7)]
)
def test_index_rejects_mismatched_seed_or_signature_bits(spark, read, tmp_path, other):
    index.build_index(
        read("fingerprint_store").limit(0), tmp_path, SHORT_SIGNATURE_SETTINGS
    )
    with pytest.raises(ValueError, match="seed=7"):
        SignatureIndex(spark, tmp_path, other)


def test_rebalance_purge_and_repair(spark, awkward, read, tmp_path):
    store = read("fingerprint_store").withColumn("db_index", col("db_index") % 400)
    store = frame(
        spark, {row[0]: row for row in to_tuples(store)}.values(), "fingerprint_store"
    )
    sig_index = index.build_index(
        store, tmp_path, IndexSettings(7, signature_bits=64, shard_size=50)
    )
    original_signatures = sig_index.signatures().drop("shard")
    keys = get_stored_keys(sig_index)
    index.rebalance_index(sig_index)
    assert_same_rows(sig_index.signatures().drop("shard"), original_signatures)
    shard_assignments = [(key, position // 50 + 1) for position, key in enumerate(keys)]
    assert_same_rows(sig_index.signatures().drop("signature"), shard_assignments)

    files = set(sig_index.signatures().inputFiles())
    version = sig_index.table.version
    for _ in range(2):
        index.purge_keys(
            sig_index.table, frame(spark, zip(keys[:60]), "db_index bigint")
        )
    assert get_stored_keys(sig_index) == keys[60:]
    assert (
        files < set(sig_index.signatures().inputFiles())
        and sig_index.table.version == version + 1
    )

    index.rebalance_index(sig_index)
    index.repair_index(sig_index, store.where(col("db_index") < keys[-30]))
    assert_same_rows(sig_index.signatures().drop("signature"), shard_assignments[:-30])
    index.resume_index(sig_index, store)
    assert_same_rows(sig_index.signatures().drop("signature"), shard_assignments)


def test_cell_index_supports_appends_and_is_exact_when_probing_all_cells(
    spark, read, tmp_path
):
    store = read("fingerprint_store").drop("id", "smiles")
    queries = read("search_queries")
    CellIndex.build(store.where("db_index < 90000"), str(tmp_path), n_cells=6)
    reopened = CellIndex(spark, str(tmp_path))
    reopened.add(store.where("db_index >= 90000"))
    assert_same_rows(
        reopened.search(queries, 7, min_score=0, n_probes=6), top_k(store, queries, 7)
    )
    n_probed = size(
        reopened.cells.nearest_cells("query_fingerprint", n=1, min_compounds=1)
    )
    n_expanded = size(
        reopened.cells.nearest_cells("query_fingerprint", n=1, min_compounds=1000)
    )
    assert set(
        to_tuples(queries.where("query_id < 509").select(n_probed, n_expanded))
    ) == {(1, 6)}


def test_quarantine_and_heavy_atom_partitioning_preserve_rows(
    spark, awkward, read, tmp_path
):
    store = read("fingerprint_store")
    library = read("vendor_library")
    corrupt_df = load.quarantine_corrupt_compounds(store, str(tmp_path)).select(
        store.columns
    )
    combined_df = spark.read.parquet(f"{tmp_path}/indexable").union(corrupt_df)
    assert_same_rows(combined_df, store.where("fingerprints IS NOT NULL"))

    structures.partition_by_heavy_atom_count(library, f"{tmp_path}/sizes")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sizes").select(library.columns), library
    )
    hydrogen_df = spark.read.parquet(f"{tmp_path}/sizes/outcome=accepted/heavy_atoms=0")
    assert set(to_tuples(hydrogen_df.select("smiles"))) == {("[H][H]",)}


def test_saved_models_reproduce_their_predictions(spark, read, tmp_path):
    store = read("fingerprint_store")
    library = read("vendor_library")
    scored = training.model_activity(store, read("assay_results"), str(tmp_path))
    models = spark.read.parquet(f"{tmp_path}/models")
    assert_same_rows(predict_activity(store, models), scored.drop("role"))
    assert (
        spark.read.parquet(f"{tmp_path}/test_auc").where("auc BETWEEN 0 AND 1").count()
        == 3
    )

    predicted = training.model_logp(library, str(tmp_path))
    logp = LogpModel.load(spark, f"{tmp_path}/model.npz").predict(
        atom_features("smiles")
    )
    assert_same_rows(
        library.select("line_no", logp.alias("logp")).dropna(), predicted.drop("role")
    )
    assert np.isfinite(
        spark.read.parquet(f"{tmp_path}/test_error").first().median_absolute_error
    )


def test_logp_is_null_without_training_labels(read, tmp_path):
    unlabelled = read("vendor_library").withColumn("logp", lit(float("nan")))
    predicted = training.model_logp(unlabelled, str(tmp_path))
    assert set(to_tuples(predicted.drop("line_no"))) == {("unlabelled", None)}
