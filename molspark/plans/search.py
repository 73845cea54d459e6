"""Index-based and exact searches for saved queries, and post-processing of saved results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molspark.jobs import search as search_jobs
from molspark.jobs.cell_index import CellIndex
from molspark.jobs.index import build_index
from molspark.jobs.load import load_fingerprints
from molspark.operators import hits, listings, probing, search
from molspark.operators.joins import fetch_join
from molspark.operators.structures import with_fingerprints
from molspark.runtime import (
    materialize,
    run_concurrently,
    ensure_parallelism,
    work_folder,
)
from molspark.sources import text_files
from molspark.sources.database import DatabaseTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.sources.tables import read_table, write_table

# The structure that similar_compounds searches for: a quinoline sulfonyl piperazine urea.
EXAMPLE_QUERY = "Cc1cnc2c(cccc2c1)S(=O)(=O)N1CCN(CC1)C(=O)Nc1ccc(F)cc1"


def similar_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, fingerprint and index the vendor library, then export one query's top 20 hits."""
    folder = work_folder(spark, "similar_compounds")
    library = read_table(spark, data_dir, "vendor_library")
    table, index = search_jobs.make_searchable(library, folder)
    results = materialize(
        search_jobs.find_similar(table.read(), EXAMPLE_QUERY, index=index)
    )
    text_files.write_hits(results, f"{folder}/hits")
    return results.select("rank", "id", "smiles", "score")


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against a stored index and export the hits and skipped queries."""
    folder = work_folder(spark, "search_index")
    settings = IndexSettings()
    store, queries = _read_store_and_queries(spark, data_dir, "id", "smiles")
    run_concurrently(
        spark,
        lambda: build_index(store, f"{folder}/index", settings),
        lambda: write_table(
            search_jobs.unusable_queries(queries), f"{folder}/skipped_queries"
        ),
    )
    index = SignatureIndex(spark, f"{folder}/index", settings)
    results = materialize(search_jobs.search_index(index, store, queries))
    text_files.write_csv(results, f"{folder}/hits")
    return results


def search_through_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into the session's database, index it, and run the SMILES queries."""
    folder = work_folder(spark, "database_search")
    table = DatabaseTable(spark, "catalog_compounds")
    queries = read_table(spark, data_dir, "search_queries")
    write_table(search_jobs.invalid_queries(queries), f"{folder}/skipped_queries")
    load_fingerprints(read_table(spark, data_dir, "catalog_rows"), table)
    index = build_index(table, f"{folder}/index")
    return search_jobs.search_index(
        index, table, search_jobs.queries_from_structures(queries)
    )


def shard_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored index for each query's 20 nearest signatures per shard."""
    store, queries = _read_store_and_queries(spark, data_dir)
    index = build_index(store, work_folder(spark, "shard_candidates"))
    return search_jobs.probe_index(index, queries)


def lookup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the id and structure of each candidate from earlier index probes."""
    labels = read_table(spark, data_dir, "candidate_labels").select(
        "query_id", "db_index"
    )
    candidates = probing.fetch_candidates(
        labels, read_table(spark, data_dir, "fingerprint_store")
    )
    return candidates.select("query_id", "db_index", "id", "smiles")


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the candidates from earlier index probes and keep the top 20 per query and file."""
    labels = read_table(spark, data_dir, "candidate_labels")
    ranked = probing.rerank(
        labels, *_read_store_and_queries(spark, data_dir), within=["file_no"]
    )
    return ranked.select("query_id", "file_no", "rank", "db_index", "score")


def pruned_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against a trained cell index, scanning only the nearest cells."""
    store, queries = _read_store_and_queries(spark, data_dir)
    index = CellIndex.build(store, work_folder(spark, "pruned_search"))
    return index.search(queries).select("query_id", "db_index", "rank", "score")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each saved query's 20 most similar compounds by exact search."""
    return search_jobs.search_exactly(
        *_read_store_and_queries(spark, data_dir, "id", "smiles")
    )


def exact_search_by_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the raw library by structure, with no catalog or index, and report invalid queries."""
    queries = read_table(spark, data_dir, "search_queries")
    records = read_table(spark, data_dir, "vendor_library").select(
        "line_no", "id", "smiles"
    )
    encoded = search_jobs.queries_from_structures(queries)
    report_path = f"{work_folder(spark, 'exact_search_by_smiles')}/skipped_queries"
    write_table(search_jobs.invalid_queries(queries), report_path)
    fingerprints = with_fingerprints(ensure_parallelism(records.drop("id"))).drop(
        "smiles"
    )
    results = fetch_join(
        search.top_k(fingerprints, encoded, key="line_no"), records, ["line_no"]
    )
    return results.select("query_id", "rank", "line_no", "id", "smiles", "score")


def reencoding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hits each saved query would keep, lose and gain with recomputed fingerprints."""
    store, queries = _read_store_and_queries(spark, data_dir, "smiles")
    compounds = with_fingerprints(
        ensure_parallelism(store).withColumnRenamed("fingerprints", "old"), name="new"
    )
    queries = queries.withColumnRenamed("query_fingerprint", "old")
    return search.compare_encodings(
        compounds, with_fingerprints(queries, "query_smiles", "new")
    )


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every compound that scores at least 0.7 against a saved query."""
    return search.search_above_threshold(
        *_read_store_and_queries(spark, data_dir, "id"), threshold=0.7
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's similarity score histogram, to help choose a threshold or k."""
    return search.score_histogram(*_read_store_and_queries(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's background score quantiles, to help identify unusually high scores."""
    return search.score_quantiles(*_read_store_and_queries(spark, data_dir))


def campaign_fusion_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top 100 compounds by maximum score across its queries."""
    return search.fuse_by_campaign(*_read_store_and_queries(spark, data_dir))


def tversky_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the compounds that contain most of a query's features, for growing a small hit."""
    results = search.top_k(
        *_read_store_and_queries(spark, data_dir), measure=search.tversky(9, 1)
    )
    return results.select("query_id", "rank", "db_index", "score")


def property_filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top 20 listed compounds with molecular weight <= 500 and logP <= 5."""
    store, queries = _read_store_and_queries(spark, data_dir, "id", "smiles")
    eligible = listings.filter_by_properties(
        store, read_table(spark, data_dir, "vendor_library")
    )
    results = search.top_k(eligible.drop("smiles"), queries)
    return results.select("query_id", "rank", "db_index", "id", "score")


def best_hit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's best compound per series, so that no series dominates the results."""
    store, queries = _read_store_and_queries(spark, data_dir, "id", "smiles")
    members = listings.series_members(
        store, read_table(spark, data_dir, "vendor_library")
    )
    return search.best_per_series(members, queries)


def merge_exported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hit lists saved for the same query text and keep the overall top 20."""
    return hits.merge_hits(read_table(spark, data_dir, "exported_hits"))


def recheck_exported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which saved hits the vendor still offers, and under which id."""
    exported_hits = read_table(spark, data_dir, "exported_hits")
    return hits.recheck_hits(
        exported_hits, read_table(spark, data_dir, "vendor_library")
    )


def _read_store_and_queries(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    store = read_table(spark, data_dir, "fingerprint_store")
    queries = read_table(spark, data_dir, "search_queries")
    return store.select("db_index", *columns, "fingerprints"), queries
