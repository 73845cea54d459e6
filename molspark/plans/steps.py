"""Single steps of the prepare, load, index and search jobs, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from molspark.functions.fingerprints import (
    hamming,
    positions_text,
    similarity,
    tanimoto,
    to_hex,
)
from molspark.functions.keys import block_id_for_key
from molspark.functions.signatures import signature
from molspark.functions.structures import morgan_fingerprint
from molspark.jobs.index import after_key, build_index
from molspark.jobs.load import fingerprint_in_key_ranges
from molspark.jobs.search import probe_index, search_exactly
from molspark.operators import audits, catalog, probing
from molspark.operators.joins import drop_existing_keys
from molspark.operators.search import filter_usable_compounds
from molspark.operators.structures import structure_table
from molspark.runtime import materialize, ensure_parallelism, work_folder
from molspark.sources import text_files
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.tables import read_table


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two vendor columns used in a catalog."""
    return catalog.project_catalog(read_table(spark, data_dir, "vendor_library"))


def assign_db_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vendor record the key it would have in a new catalog."""
    return catalog.assign_catalog_keys(project_catalog(spark, data_dir))


def cast_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's key as a string and as a number (null if it cannot be parsed)."""
    return catalog.with_parsed_keys(read_table(spark, data_dir, "catalog_rows"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the fingerprint table."""
    return catalog.table_shape(_read_store(spark, data_dir))


def tail_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's last five rows by key."""
    return catalog.catalog_tail(read_table(spark, data_dir, "catalog_rows"))


def sink_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a gzip CSV catalog from the fingerprint table and read it back."""
    path = work_folder(spark, "sink_catalog_csv")
    text_files.write_catalog(_read_store(spark, data_dir).orderBy("db_index"), path)
    return text_files.read_catalog(spark, path)


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a chunk id to each loadable catalog row."""
    loadable = catalog.get_loadable_rows(read_table(spark, data_dir, "catalog_rows"))
    return loadable.select(
        "db_index", "id", "smiles", block_id_for_key("db_index").alias("chunk")
    )


def extract_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor record's parse status and molecular graph size."""
    records = read_table(spark, data_dir, "vendor_library").select("line_no", "smiles")
    return structure_table(ensure_parallelism(records))


def fingerprint_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hex-encoded fingerprint of the structure in each change event."""
    changes = read_table(spark, data_dir, "compound_changes").select(
        "change_id", "smiles"
    )
    fingerprint = to_hex(morgan_fingerprint("smiles")).alias("fingerprint_hex")
    return ensure_parallelism(changes).select("change_id", fingerprint)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the store with the fingerprinted catalog and count the rows per chunk."""
    table = FingerprintTable(spark, work_folder(spark, "replace_table"))
    table.recreate(_read_store(spark, data_dir))
    loadable = materialize(assign_chunks(spark, data_dir).drop("chunk"))
    table.recreate(fingerprint_in_key_ranges(loadable))
    return table.read().groupBy("chunk").agg(count("*").alias("n_rows"))


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog rows missing from the re-encoded store and read them back."""
    table = FingerprintTable(spark, work_folder(spark, "append_table"))
    table.recreate(fingerprint_in_key_ranges(_read_store(spark, data_dir)))
    new_rows = drop_existing_keys(
        assign_chunks(spark, data_dir), table.read(), ["db_index"]
    )
    table.append(fingerprint_in_key_ranges(materialize(new_rows)))
    bits = positions_text("fingerprints").alias("bits")
    appended = table.read(after_version=table.version - 1)
    return appended.select("db_index", "id", "smiles", "chunk", bits)


def filter_fingerprinted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compounds that can be indexed."""
    return filter_usable_compounds(_read_store(spark, data_dir)).drop("fingerprints")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shard to every stored key, whether or not its compound can be indexed."""
    return _read_store(spark, data_dir).select(
        "db_index", block_id_for_key("db_index").alias("shard")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum key in the existing index, or -1 if it is empty."""
    return catalog.get_max_key(read_table(spark, data_dir, "index_entries"))


def filter_after_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compounds above the high-water mark, for resuming an index build."""
    last_key = high_water_mark(spark, data_dir).first().last_key
    return after_key(_read_store(spark, data_dir), last_key).drop("fingerprints")


def lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable compound's hex-encoded LSH signature without writing an index."""
    compounds = filter_usable_compounds(
        ensure_parallelism(_read_store(spark, data_dir))
    )
    return compounds.select(
        "db_index", to_hex(signature("fingerprints")).alias("signature")
    )


def sink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index and report the size and key range of each shard."""
    index = build_index(_read_store(spark, data_dir), work_folder(spark, "sink_index"))
    return audits.describe_index(
        index.signatures(), "shard", index.settings.signature_bits
    )


def pair_with_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved probe candidates that can be scored against their query."""
    return _read_candidate_pairs(spark, data_dir).select("query_id", "db_index", "id")


def hamming_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signature Hamming distance between each saved candidate and its query."""
    distance = hamming(signature("fingerprints"), signature("query_fingerprint")).alias(
        "hamming"
    )
    return _read_candidate_pairs(spark, data_dir).select(
        "query_id", "db_index", distance
    )


def tanimoto_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded Tanimoto similarity between each saved candidate and its query."""
    raw_score = similarity("fingerprints", "query_fingerprint").alias("similarity")
    return _read_candidate_pairs(spark, data_dir).select(
        "query_id", "db_index", raw_score
    )


def round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved candidate's ranking score, rounded to four decimal places."""
    score = tanimoto("fingerprints", "query_fingerprint").alias("score")
    return _read_candidate_pairs(spark, data_dir).select("query_id", "db_index", score)


def global_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 20 candidates across all probed files."""
    labels = read_table(spark, data_dir, "candidate_labels")
    top_hits = probing.rerank(
        labels, _read_store(spark, data_dir), _read_queries(spark, data_dir)
    )
    return top_hits.select("query_id", "rank", "db_index", "id", "smiles", "score")


def union_shard_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored hits per query and shard, before merging across shards."""
    store = _read_store(spark, data_dir).drop("id", "smiles")
    queries = _read_queries(spark, data_dir)
    index = build_index(store, work_folder(spark, "union_shard_results"))
    hits = probing.rerank(probe_index(index, queries), store, queries, within=["shard"])
    return hits.select("query_id", "shard", "rank", "db_index", "score")


def shape_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the saved hits to the export schema."""
    return text_files.select_export_columns(
        read_table(spark, data_dir, "exported_hits")
    )


def sink_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved query's exact top 20 as a CSV file in rank order and read them back."""
    path = work_folder(spark, "sink_results_csv")
    hits = search_exactly(_read_store(spark, data_dir), _read_queries(spark, data_dir))
    text_files.write_hit_lists(hits, path)
    return text_files.read_hit_lists(spark, path)


def _read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fingerprint_store")


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")


def _read_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "candidate_labels").select(
        "query_id", "db_index"
    )
    return probing.pair_with_queries(
        labels, _read_store(spark, data_dir), _read_queries(spark, data_dir)
    )
