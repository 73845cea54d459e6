"""Plans that train models on the library and save them for use on new compounds and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from molspark.functions.fingerprints import to_hex
from molspark.functions.keys import block_id_for_key
from molspark.jobs.cell_index import CellIndex
from molspark.jobs.training import model_activity, model_logp
from molspark.models.projections import (
    Projection,
    fit_pca,
    fit_signature_projection,
)
from molspark.operators.search import filter_usable_compounds, filter_usable_queries
from molspark.runtime import ensure_parallelism, work_folder
from molspark.sources.tables import read_table, write_table


def learn_library_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster compounds by similarity and store them in 32 cells that can be read independently."""
    store = read_table(spark, data_dir, "fingerprint_store")
    index = CellIndex.build(
        store, work_folder(spark, "learn_library_cells"), 32, tolerance=0.001
    )
    return index.table.read().select("db_index", "cell")


def learn_compact_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of learned 128-bit signatures, and encode queries with the same projection."""
    output_dir = work_folder(spark, "learn_compact_signatures")
    compounds = _read_usable_compounds(spark, data_dir)
    fit_signature_projection(compounds).save(spark, f"{output_dir}/mapping.npz")
    projection = Projection.load(spark, f"{output_dir}/mapping.npz")

    index_columns = {
        "shard": block_id_for_key("db_index"),
        "signature": projection.signature("fingerprints"),
    }
    entries = (
        compounds.withColumns(index_columns)
        .drop("fingerprints")
        .hint("rebalance", "shard")
    )
    index = write_table(entries, f"{output_dir}/signatures", ["shard"])
    queries = filter_usable_queries(read_table(spark, data_dir, "search_queries"))
    queries = queries.withColumn("signature", projection.signature("query_fingerprint"))
    return (
        index.select(lit("compound"), "db_index", to_hex("signature"))
        .union(queries.select(lit("query"), "query_id", to_hex("signature")))
        .toDF("kind", "item_id", "signature")
    )


def chemical_space_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project compounds onto the library's first two principal components to show dense regions."""
    compounds = _read_usable_compounds(spark, data_dir)
    pca = fit_pca(compounds)
    pca.save(spark, f"{work_folder(spark, 'chemical_space_map')}/map.npz")
    coordinates = pca.coordinates("fingerprints")
    return compounds.select(
        "db_index", coordinates[0].alias("x"), coordinates[1].alias("y")
    )


def activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fingerprint activity model on each campaign's assay results and score the library."""
    store = read_table(spark, data_dir, "fingerprint_store")
    assay_results = read_table(spark, data_dir, "assay_results")
    return model_activity(store, assay_results, work_folder(spark, "activity_model"))


def predict_logp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lipophilicity model on reported logP, so records without a value can be filtered."""
    library = read_table(spark, data_dir, "vendor_library").select(
        "line_no", "smiles", "logp"
    )
    return model_logp(ensure_parallelism(library), work_folder(spark, "predict_logp"))


def _read_usable_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "fingerprint_store").select(
        "db_index", "fingerprints"
    )
    return ensure_parallelism(filter_usable_compounds(store))
