"""Jobs that build a keyed catalog from a vendor file and append later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from molspark.operators.catalog import catalog_tail, assign_catalog_keys
from molspark.operators.deliveries import find_new_compounds, parse_deliveries
from molspark.operators.ordering import take_first_rows, require_positive
from molspark.sources import files, text_files, vendor_files
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import write_split

SUBSET_RECORDS = 1_000_000


def write_subset(
    library_df: DataFrame,
    target_path: str,
    n_records: int = SUBSET_RECORDS,
    order_by: str = "line_no",
) -> None:
    """Write the first ``n_records`` rows of a library table as a vendor file for test runs."""
    require_positive(n_records=n_records)
    subset_df = take_first_rows(library_df, order_by, n_records, "_number")
    vendor_files.write_vendor_file(subset_df.drop("_number"), target_path)


def subset_vendor_file(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    n_records: int = SUBSET_RECORDS,
) -> None:
    """Copy a vendor file's header and first ``n_records`` records, preserving their order."""
    require_positive(n_records=n_records)
    files.require_disjoint_paths(spark, source_path, target_path)
    subset_df = vendor_files.read_vendor_head(spark, source_path, n_records)
    vendor_files.write_vendor_file(subset_df.drop("record_no"), target_path)


def prepare_catalog(
    spark: SparkSession, library_path: str, catalog_path: str, single_file: bool = False
) -> None:
    """Assign keys to vendor records and write them as a gzip CSV catalog sorted by key."""
    files.require_disjoint_paths(spark, library_path, catalog_path)
    vendor_df = vendor_files.read_vendor_file(spark, library_path, ["id", "smiles"])
    text_files.write_catalog(assign_catalog_keys(vendor_df), catalog_path, single_file)


def inspect_catalog(spark: SparkSession, catalog_path: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows of a catalog, annotated with its row and column counts."""
    catalog_df = text_files.read_catalog(spark, catalog_path)
    shape_cols = {
        "n_rows": lit(catalog_df.count()).cast("bigint"),
        "n_cols": lit(len(catalog_df.columns)),
    }
    return catalog_tail(catalog_df, n).withColumns(shape_cols)


def write_deliveries(lines_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records and raw rejected lines separately, and return both DataFrames."""
    is_valid = col("status") == "ok"
    parsed_df = parse_deliveries(lines_df).withColumn(
        "line", when(~is_valid, col("line"))
    )
    return write_split(parsed_df, path, is_valid)


def append_deliveries(catalog: StoredTable, lines_df: DataFrame) -> None:
    """Append compounds with unseen ids, assigning new keys. Existing rows are unchanged."""
    new_compounds_df = find_new_compounds(parse_deliveries(lines_df), catalog.read())
    if not new_compounds_df.isEmpty():
        catalog.append(new_compounds_df)
